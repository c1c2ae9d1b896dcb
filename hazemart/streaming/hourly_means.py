"""Hourly means, updated incrementally from the stream of typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hazemart.operators.readings import (
    SERIES_HOUR_KEY,
    filter_valid_readings,
    hourly_means,
    aggregate_hourly_means,
    with_hour_bucket,
)
from hazemart.session import run_in_parallel
from hazemart.sources.store import PARTITION_COLUMN, TableStore
from hazemart.streaming.history import AffectedHours, AffectedPartitions
from hazemart.streaming.landing import BATCH_BYTES, consume_stream, landed
from hazemart.tables import READING_COLUMNS, READINGS, Table

AVERAGED_READINGS = Table(
    "averaged_readings", READING_COLUMNS, time_column="date_heure_utc"
)
HOURLY_MEANS = Table(
    "hourly_means",
    {
        "station_code": "string",
        "bucket_utc": "timestamp_ntz",
        "parameter_code": "string",
        "valeur": "decimal(12,4)",
        "unite": "string",
        "readings": "bigint",
    },
    key=SERIES_HOUR_KEY,
    time_column="bucket_utc",
)


def update_hourly_means(
    target: TableStore, landing: TableStore, batch_bytes: int = BATCH_BYTES
) -> None:
    """Update the hourly means table with all newly landed readings.

    An hour can span batches, so each affected hour is recomputed from all of its readings. A
    retried batch appends its readings again, which is safe as they are deduplicated when averaged.
    """

    def apply_batch(readings: DataFrame) -> None:
        bucketed_readings = with_hour_bucket(readings)
        partitions, _ = run_in_parallel(
            target.spark,
            lambda: AffectedPartitions(target, HOURLY_MEANS, bucketed_readings),
            lambda: target.append(AVERAGED_READINGS, readings),
        )
        if partitions.busy:
            stored_readings = target.read_periods(AVERAGED_READINGS, partitions.busy)
            distinct_readings = partitions.dealt(
                with_hour_bucket(stored_readings), stored_readings.count()
            ).distinct()
            target.rewrite(
                HOURLY_MEANS,
                aggregate_hourly_means(distinct_readings, PARTITION_COLUMN),
            )
        if partitions.quiet or not target.exists(HOURLY_MEANS):
            affected_hours = AffectedHours(partitions.of_quiet(bucketed_readings))
            means = hourly_means(affected_hours.rows(target, AVERAGED_READINGS))
            affected_hours.merge(target, HOURLY_MEANS, means)

    stream = filter_valid_readings(landed(landing, READINGS, batch_bytes))
    consume_stream(stream, apply_batch, target, HOURLY_MEANS.name)
