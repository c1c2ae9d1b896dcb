"""Maintenance jobs: schema migration, slim export, compaction and stale station deactivation."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import functions as F

from hazemart.functions.times import collect_distinct_dates, timestamp_literal
from hazemart.operators.stations import ACTIVITY_LOOKBACK, is_recently_seen
from hazemart.plans.catalog import refresh_published_table
from hazemart.session import run_in_parallel
from hazemart.sources.files import StoragePath
from hazemart.sources.store import TableStore
from hazemart.tables import (
    ANNUAL_FACT,
    AUDIT_COLUMN,
    COUNTRIES,
    FACTS,
    HOURLY_FACT,
    LOCATION_RESPONSES,
    READINGS,
    STATIONS,
    Table,
)

DESCRIPTIONS_FILE = "_column_descriptions.json"
TARGET_FILE_BYTES = 128 * 1024**2
# Sorting needs about 20x the on-disk size in memory, so larger partitions are compacted unsorted.
MAX_SORTED_BYTES = 4 * 1024**2

# Columns that no report uses. Some exist only in warehouses with an older schema.
UNUSED_COLUMNS = {
    LOCATION_RESPONSES: ("datetime_from", "datetime_to"),
    READINGS: ("location_id", "sensor_id"),
    STATIONS: ("location_id", "type_zone", "timezone_name"),
    HOURLY_FACT: ("charge_le_utc",),
    ANNUAL_FACT: ("charge_le_utc",),
}


def add_audit_column(warehouse: TableStore, now: datetime) -> None:
    """Backfill missing fact insert timestamps with ``now`` and write the column descriptions.

    The column reads as null from files that lack it, and only the affected partitions are
    rewritten, so the migration is resumable and idempotent. New files embed the description; it is
    also written to a sidecar file to cover older ones.
    """

    def migrate(fact_table: Table) -> None:
        missing_audit_df = warehouse.read(fact_table).filter(f"{AUDIT_COLUMN} IS NULL")
        if not missing_audit_df.isEmpty():
            dates = (
                collect_distinct_dates(missing_audit_df, fact_table.time_column)
                if fact_table.time_column
                else []
            )
            existing_df = warehouse.read_periods(fact_table, dates)
            inserted_at = F.coalesce(AUDIT_COLUMN, timestamp_literal(now))
            warehouse.rewrite(
                fact_table, existing_df.withColumn(AUDIT_COLUMN, inserted_at)
            )
        descriptions_path = StoragePath(
            warehouse.spark, f"{warehouse.path(fact_table)}/{DESCRIPTIONS_FILE}"
        )
        descriptions_path.write_text(json.dumps(fact_table.descriptions))
        refresh_published_table(warehouse, fact_table)

    warehouse.restore_lost_periods()
    run_in_parallel(
        warehouse.spark, *[partial(migrate, fact_table) for fact_table in FACTS]
    )


def export_slim_tables(warehouse: TableStore, export_store: TableStore) -> None:
    """Copy five tables to a new export directory, dropping their unused columns.

    The loads still need some of those columns, so the warehouse itself is not modified. Schemas
    are inferred from the Parquet files so that all other columns are preserved as they are.
    """

    def export_table(table: Table) -> None:
        df = warehouse.spark.read.parquet(
            warehouse.path(table), recursiveFileLookup=True
        )
        df.drop(*UNUSED_COLUMNS[table]).write.parquet(export_store.path(table))

    run_in_parallel(
        warehouse.spark, *[partial(export_table, table) for table in UNUSED_COLUMNS]
    )


def get_partition_file_sizes(store: TableStore, table: Table) -> dict[str, list[int]]:
    """Return the data file sizes for each partition of a table."""
    return {
        partition: StoragePath(
            store.spark, store.period_path(table, partition)
        ).data_file_sizes()
        for partition in store.periods(table)
    }


def compact_table(
    store: TableStore, table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, tuple[int, int]]:
    """Compact each partition to at most ``ceil(size / target_file_bytes)`` files.

    Rows are unchanged, and partitions that are already compact are skipped. Each partition is
    swapped as a whole, so an interrupted compaction is safe to rerun. Returns the file counts
    before and after compaction for each partition.
    """
    store.restore_lost_periods()
    initial_sizes = get_partition_file_sizes(store, table)
    previous_sizes, sizes = None, initial_sizes
    # Repeat until stable: compaction shrinks a partition, which can lower its target file count.
    while sizes != previous_sizes:
        target_counts = {
            name: math.ceil(sum(file_sizes) / target_file_bytes)
            for name, file_sizes in sizes.items()
        }
        fragmented = {
            name: max_files
            for name, max_files in target_counts.items()
            if len(sizes[name]) > max_files
        }
        large_partitions = [
            name for name in fragmented if sum(sizes[name]) > MAX_SORTED_BYTES
        ]
        if small_partitions := {
            name: max_files
            for name, max_files in fragmented.items()
            if name not in large_partitions
        }:
            store.rewrite(
                table,
                store.read_periods(table, small_partitions),
                files=small_partitions,
            )
        concat_jobs = [
            partial(store.concatenate, table, name, fragmented[name])
            for name in sorted(large_partitions)
        ]
        batch_size = store.spark.sparkContext.defaultParallelism
        for start in range(0, len(concat_jobs), batch_size):
            run_in_parallel(store.spark, *concat_jobs[start : start + batch_size])
        previous_sizes, sizes = sizes, get_partition_file_sizes(store, table)
    return {
        name: (len(initial_sizes[name]), len(file_sizes))
        for name, file_sizes in sizes.items()
    }


def deactivate_stale_stations(
    warehouse: TableStore, now: datetime, lookback: timedelta = ACTIVITY_LOOKBACK
) -> None:
    """Deactivate stations with no recent readings, then countries left with no active station.

    No rows are reactivated or deleted, and surrogate keys and facts are unchanged.
    """
    warehouse.restore_lost_periods()
    is_station_active = F.col("is_active") & is_recently_seen(now, lookback)
    warehouse.rewrite(
        STATIONS, warehouse.read(STATIONS).withColumn("is_active", is_station_active)
    )
    stations = warehouse.read(STATIONS)
    country_activity_df = stations.groupBy("id_pays").agg(
        F.bool_or("is_active").alias("is_monitored")
    )
    countries = warehouse.read(COUNTRIES).join(country_activity_df, "id_pays", "left")
    is_country_active = F.expr("source_active_station AND is_monitored IS TRUE")
    warehouse.rewrite(
        COUNTRIES, countries.withColumn("source_active_station", is_country_active)
    )
