"""Create, reset and import a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from hazemart.plans.catalog import drop_views
from hazemart.plans.loads import append_weather
from hazemart.session import run_in_parallel
from hazemart.sources.store import TableStore
from hazemart.tables import (
    DIMENSIONS,
    FACTS,
    REFRESH_LOG,
    WAREHOUSE_TABLES,
    WEATHER_HOURS,
    WEATHER_RESPONSES,
    Table,
)


def create_missing_tables(warehouse: TableStore) -> None:
    """Create any missing dimension, fact or run log table, empty and with its declared schema.

    Staging and quarantine tables are created on first write.
    """
    required_tables = (*DIMENSIONS, *FACTS, REFRESH_LOG)
    _create_tables(
        warehouse, [table for table in required_tables if not warehouse.exists(table)]
    )


def reset_warehouse(warehouse: TableStore) -> None:
    """Drop the views and truncate every table except the run log.

    Streaming jobs keep their checkpoints and resume with files that land after the reset.
    """
    drop_views(warehouse)
    existing_tables = [table for table in WAREHOUSE_TABLES if warehouse.exists(table)]
    _create_tables(
        warehouse, [table for table in existing_tables if table is not REFRESH_LOG]
    )
    create_missing_tables(warehouse)


def import_tables(
    warehouse: TableStore, source: TableStore, tables: Sequence[Table]
) -> None:
    """Copy tables from any source layout into the partitioned layout that loads can update.

    Raises if any of the tables already exists in the warehouse, so an import never overwrites data.
    """
    if existing_names := [table.name for table in tables if warehouse.exists(table)]:
        raise FileExistsError(
            f"{warehouse.root} already holds {', '.join(existing_names)}"
        )

    def copy_table(table: Table) -> None:
        warehouse.append(table, source.read(table))
        warehouse.keep_schema(table)

    run_in_parallel(warehouse.spark, *[partial(copy_table, table) for table in tables])


def import_warehouse(warehouse: TableStore, source: TableStore) -> None:
    """Run a one-time import of all warehouse tables present in ``source``.

    Raw weather is loaded rather than copied, so later readings have hourly weather to join to.
    """
    weather_tables = (WEATHER_RESPONSES, WEATHER_HOURS)
    tables_to_copy = [
        table
        for table in WAREHOUSE_TABLES
        if table not in weather_tables and source.exists(table)
    ]
    import_tables(warehouse, source, tables_to_copy)
    create_missing_tables(warehouse)
    if source.exists(WEATHER_RESPONSES):
        append_weather(warehouse, source)


def _create_tables(warehouse: TableStore, tables: list[Table]) -> None:
    run_in_parallel(
        warehouse.spark, *[partial(warehouse.create, table) for table in tables]
    )
