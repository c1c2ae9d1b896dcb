"""Shared setup for job entry points: a fixed reference time and an isolated scratch warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from hazemart.operators.merge import get_unchanged_rows
from hazemart.plans.warehouse_setup import import_tables
from hazemart.sources.scratch import create_scratch_folder
from hazemart.sources.store import TableStore
from hazemart.tables import HOURLY_FACT, Table

# Default value of ``now`` for queries, fixed so that results are reproducible.
AS_OF = datetime(2025, 1, 4, 2, 0)


class SandboxWarehouse(TableStore):
    """A scratch warehouse with its own database, so that its views do not overwrite existing ones.

    The ``copy_on_write_tables`` are read from ``source`` until the first batch is merged into them.
    They are then copied with the changes applied, so that no partition is written twice.
    """

    def __init__(
        self,
        source: TableStore,
        purpose: str,
        copy_on_write_tables: Collection[Table] = (),
    ) -> None:
        root = create_scratch_folder(source.spark, purpose)
        super().__init__(source.spark, root, database=f"rehearsal_{uuid.uuid4().hex}")
        self._source = source
        self._borrowed = set(copy_on_write_tables)

    def exists(self, table: Table) -> bool:
        return table in self._borrowed or super().exists(table)

    def read(self, table: Table) -> DataFrame:
        return (self._source if table in self._borrowed else super()).read(table)

    def read_periods(self, table: Table, dates: Collection[str]) -> DataFrame:
        if table in self._borrowed:
            return self._source.read(table)
        return super().read_periods(table, dates)

    def apply_changes(self, table: Table, changes_df: DataFrame) -> None:
        if table not in self._borrowed:
            super().apply_changes(table, changes_df)
            return
        unchanged_df = get_unchanged_rows(table, self.read(table), changes_df)
        self.append(table, unchanged_df.union(changes_df.select(*table.columns)))
        self._borrowed.remove(table)
        self.keep_schema(table)


def create_scratch_store(
    source: TableStore, purpose: str, *tables: Table
) -> TableStore:
    """Create a scratch store on shared storage, seeded with the given tables from ``source``."""
    has_history = HOURLY_FACT in tables and source.read(HOURLY_FACT).inputFiles()
    copy_on_write_tables = [HOURLY_FACT] if has_history else []
    store = SandboxWarehouse(source, purpose, copy_on_write_tables)
    import_tables(
        store, source, [table for table in tables if table not in copy_on_write_tables]
    )
    return store
