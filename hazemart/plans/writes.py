"""Validated, idempotent writes that enforce the integrity constraints file storage lacks."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.times import (
    collect_distinct_dates,
    timestamp_literal,
    format_iso_date,
    is_null_or_on_dates,
)
from hazemart.operators.merge import changed_rows, surrogate_id, get_new_rows, upsert
from hazemart.session import persisted
from hazemart.sources.scratch import materialize
from hazemart.sources.store import UNDATED_PARTITION, TableStore
from hazemart.tables import AUDIT_COLUMN, HOURLY_FACT, SERIES_WATERMARKS, Table

MAX_ID_ATTEMPTS = 3
# Maximum batch size for which the join keys are broadcast.
SMALL_BATCH_ROWS = 200_000


class IntegrityError(ValueError):
    """Raised when rows to be written contain a null value or a duplicate key."""


def validate_rows(table: Table, df: DataFrame, unique_key: Sequence[str]) -> list[str]:
    """Raise ``IntegrityError`` if any value is null or ``unique_key`` has duplicates.

    Returns the distinct dates of the rows, computed in the same pass, or an empty list for empty input.
    """
    day = (
        format_iso_date(table.time_column)
        if table.time_column
        else F.lit(UNDATED_PARTITION)
    )
    any_null = " OR ".join(f"{column} IS NULL" for column in table.columns)
    daily_stats = (
        df.groupBy(*unique_key)
        .agg(
            F.expr("count(*) - 1 AS repeats"),
            F.expr(f"count_if({any_null}) AS incomplete"),
        )
        .groupBy(day.alias("day"))
        .agg(F.expr("sum(repeats) AS repeats"), F.expr("sum(incomplete) AS incomplete"))
        .collect()
    )
    if incomplete_count := sum(row.incomplete for row in daily_stats):
        raise IntegrityError(
            f"{table.name}: {incomplete_count} rows lack a required value"
        )
    if duplicate_count := sum(row.repeats for row in daily_stats):
        raise IntegrityError(
            f"{table.name}: {duplicate_count} rows repeat ({', '.join(unique_key)})"
        )
    return [row.day for row in daily_stats]


def upsert_dimension(
    warehouse: TableStore, dimension: Table, members: DataFrame
) -> None:
    """Upsert dimension members by natural key, preserving existing surrogate ids.

    The write is skipped if nothing changed. Otherwise the merged rows are validated first, and on an
    id collision the new ids are regenerated with a different salt. A natural key that the batch
    changes twice produces a duplicate id on every attempt, so it always fails.
    """
    stored = warehouse.read_or_empty(dimension)
    id_column = dimension.id_column
    for salt in range(MAX_ID_ATTEMPTS):
        batch = members.withColumn(id_column, surrogate_id(dimension.key, salt))
        with persisted(
            changed_rows(stored, batch, dimension.key, [id_column])
        ) as changes:
            if changes.count() == 0 and warehouse.exists(dimension):
                return
            merged = upsert(stored, changes, dimension.key)
            try:
                validate_rows(dimension, merged, [id_column])
            except IntegrityError:
                if salt + 1 == MAX_ID_ATTEMPTS:
                    raise
            else:
                warehouse.rewrite(dimension, merged)
                return


def upsert_rows(
    store: TableStore,
    table: Table,
    batch: DataFrame,
    days: Collection[str],
    preserved_columns: Collection[str] = (),
) -> None:
    """Upsert a cached batch with one row per key. The cost scales with the amount of changed data.

    A replayed batch modifies no files, and an insert-only batch rewrites none.

    Args:
        days: all dates present in the batch. Only their partitions are read.
        preserved_columns: the columns that keep their stored values on update.
    """
    stored = store.read_periods(table, days)
    if not stored.inputFiles():
        store.append(table, batch)
        return
    changes = find_changes(table, stored, batch, days, batch.count(), preserved_columns)
    store.apply_changes(table, materialize(changes, "changes"))


def find_changes(
    table: Table,
    stored: DataFrame,
    batch: DataFrame,
    days: Collection[str],
    row_count: int,
    preserved_columns: Collection[str] = (),
    replaces: str = "true",
) -> DataFrame:
    """Return the batch's inserts and updates, with ``is_new`` set for inserts.

    Args:
        days: all dates present in the batch.
        row_count: the number of rows in the batch, used to decide whether to broadcast its keys.
        preserved_columns: the columns that keep their stored values on update.
        replaces: the SQL condition for updating a stored row, which is available as ``before``.
    """
    can_match = F.lit(True)
    if table.time_column in table.key:
        # Join only the dates present on both sides. All other batch rows are inserts.
        stored_on_batch_days = stored.filter(
            is_null_or_on_dates(table.time_column, days)
        )
        can_match = is_null_or_on_dates(
            table.time_column,
            collect_distinct_dates(stored_on_batch_days, table.time_column),
        )
    changes = changed_rows(
        stored.filter(can_match),
        batch.filter(can_match),
        table.key,
        preserved_columns,
        row_count <= SMALL_BATCH_ROWS,
    )
    direct_inserts = batch.filter(~can_match).selectExpr(
        *table.columns, "true AS is_new"
    )
    return (
        changes.filter(f"is_new OR {replaces}")
        .drop("before")
        .unionByName(direct_inserts)
    )


def with_insert_timestamp(fact: Table, df: DataFrame, now: datetime) -> DataFrame:
    """Set the insert timestamp to ``now`` and select the fact table's columns."""
    return df.withColumn(AUDIT_COLUMN, timestamp_literal(now)).select(*fact.columns)


def merge_facts(
    warehouse: TableStore, fact: Table, df: DataFrame, now: datetime
) -> None:
    """Validate and upsert facts. Inserts are timestamped ``now``; updates keep their insert time."""
    with persisted(with_insert_timestamp(fact, df, now)) as batch:
        upsert_rows(
            warehouse, fact, batch, validate_rows(fact, batch, fact.key), [AUDIT_COLUMN]
        )
        if fact is HOURLY_FACT:
            _advance_watermarks(warehouse, batch)


def append_new_rows(
    store: TableStore, table: Table, df: DataFrame, key: Sequence[str]
) -> None:
    """Append only the rows whose key is not yet in the table, making the load idempotent.

    If the key includes ``fetch_id``, only stored rows within the batch's ``fetch_id`` range are read.
    """
    if store.exists(table):
        stored = store.read(table)
        if "fetch_id" in key:
            min_fetch_id, max_fetch_id = df.agg(
                F.min("fetch_id"), F.max("fetch_id")
            ).first()
            if min_fetch_id is None:
                return
            stored = stored.filter(
                F.col("fetch_id").between(min_fetch_id, max_fetch_id)
            )
        df = get_new_rows(stored, df, key)
    store.append(table, df)


def read_watermark_rows(warehouse: TableStore) -> DataFrame:
    """Read each series' watermark, falling back to all hourly facts before the first merge."""
    table = SERIES_WATERMARKS if warehouse.periods(SERIES_WATERMARKS) else HOURLY_FACT
    return warehouse.read_or_empty(table).select(*SERIES_WATERMARKS.columns)


def _advance_watermarks(warehouse: TableStore, batch: DataFrame) -> None:
    """Record each series' latest hour. Runs after the fact write so watermarks never run ahead."""
    series_hours = read_watermark_rows(warehouse).union(
        batch.select(*SERIES_WATERMARKS.columns)
    )
    latest_hour = F.max("date_heure_utc").alias("date_heure_utc")
    warehouse.rewrite(
        SERIES_WATERMARKS, series_hours.groupBy(*SERIES_WATERMARKS.key).agg(latest_hour)
    )
