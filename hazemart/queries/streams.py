"""Entry points that run the streaming jobs on a replay of the folder's landed tables.

All rows are replayed in arrival order, in several batches. The job is stopped after each batch and
restarted from its checkpoint for the next. Each entry point returns the job's output table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazemart.operators.views import denormalize_hourly_fact
from hazemart.queries.jobs import HOURLY_STAR_TABLES
from hazemart.queries.rehearsal import AS_OF, create_scratch_store
from hazemart.sources.store import TableStore
from hazemart.streaming import alerts, enrichment, hourly_means, refresh, sensor_status
from hazemart.streaming.landing import replay
from hazemart.tables import MEASUREMENT_RESPONSES, READINGS, WEATHER_RESPONSES, Table

NUM_DELIVERIES = 3


def streaming_refresh(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Update the hourly fact table as measurement and weather responses arrive."""
    job = partial(refresh.streaming_refresh, now=now)
    warehouse = _run_streaming_job(
        spark,
        folder,
        job,
        [MEASUREMENT_RESPONSES, WEATHER_RESPONSES],
        *HOURLY_STAR_TABLES,
    )
    return denormalize_hourly_fact(warehouse)


def stream_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly means, handling duplicate and late-arriving readings."""
    target = _run_streaming_job(
        spark, folder, hourly_means.update_hourly_means, [READINGS]
    )
    return target.read_or_empty(hourly_means.HOURLY_MEANS)


def stream_weather_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich readings with weather as both arrive, and show which readings are still unmatched."""
    target = _run_streaming_job(
        spark,
        folder,
        enrichment.update_enriched_readings,
        [READINGS, WEATHER_RESPONSES],
    )
    return target.read_or_empty(enrichment.ENRICHED_READINGS)


def stream_sensor_status(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Track each sensor's latest reading, and flag sensors that have stopped reporting."""
    target = _run_streaming_job(
        spark, folder, sensor_status.update_sensor_states, [READINGS]
    )
    return sensor_status.sensor_status(target, now)


def stream_exceedance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per episode of readings above a WHO threshold, without waiting for weather."""
    return alerts.read_current_alerts(
        _run_streaming_job(spark, folder, alerts.update_alerts, [READINGS])
    )


def _run_streaming_job(
    spark: SparkSession,
    folder: str,
    job: Callable[[TableStore, TableStore], None],
    input_tables: list[Table],
    *seed_tables: Table,
) -> TableStore:
    source = TableStore(spark, folder)
    target = create_scratch_store(source, "stream", *seed_tables)
    landing = create_scratch_store(source, "landing")
    for _ in replay(source, landing, input_tables, NUM_DELIVERIES):
        job(target, landing)
    return target
