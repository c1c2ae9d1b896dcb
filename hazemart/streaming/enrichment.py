"""Streaming enrichment of readings with weather, where either side may arrive arbitrarily late."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemart.operators.readings import filter_valid_readings, with_hour_bucket
from hazemart.operators.responses import get_valid_rows
from hazemart.operators.weather import STATION_HOUR_KEY, parse_weather
from hazemart.plans.staging import stage_weather_hours
from hazemart.session import run_in_parallel
from hazemart.sources.scratch import materialize
from hazemart.sources.store import PARTITION_COLUMN, TableStore
from hazemart.streaming.history import AffectedHours, AffectedPartitions
from hazemart.streaming.landing import BATCH_BYTES, consume_stream_pair, landed
from hazemart.tables import (
    READING_COLUMNS,
    READINGS,
    WEATHER_HOURS,
    WEATHER_MEASURES,
    WEATHER_RESPONSES,
    Table,
)

ENRICHED_READINGS = Table(
    "enriched_readings",
    {
        **READING_COLUMNS,
        "has_weather": "boolean",
        **WEATHER_MEASURES,
        "rain_flag": "boolean",
    },
    key=tuple(READING_COLUMNS),
    time_column="date_heure_utc",
)


def update_enriched_readings(
    target: TableStore, landing: TableStore, batch_bytes: int = BATCH_BYTES
) -> None:
    """Update the enriched readings table with all newly landed readings and weather.

    A reading is written immediately, even if its weather is missing. Whenever a batch has a reading
    or weather for a station-hour, that hour's readings are rejoined, so revised weather replaces
    earlier weather. A stream-stream join could do neither without unbounded state.
    """
    consume_stream_pair(
        filter_valid_readings(landed(landing, READINGS, batch_bytes)).select(
            *READING_COLUMNS
        ),
        landed(landing, WEATHER_RESPONSES, batch_bytes),
        partial(_apply_batch, target),
        target,
        ENRICHED_READINGS.name,
    )


def _apply_batch(target: TableStore, readings: DataFrame, responses: DataFrame) -> None:
    parsed_weather = materialize(parse_weather(responses), "weather")
    period = target.period_of(ENRICHED_READINGS, "bucket_utc")
    weather_updates = get_valid_rows(parsed_weather).filter(
        period.isin(target.periods(ENRICHED_READINGS))
    )
    bucketed_readings = with_hour_bucket(readings)
    partitions, _ = run_in_parallel(
        target.spark,
        lambda: AffectedPartitions(
            target, ENRICHED_READINGS, bucketed_readings, weather_updates
        ),
        lambda: stage_weather_hours(target, parsed_weather),
    )
    if partitions.busy:
        _reenrich_partitions(target, partitions.of_busy(bucketed_readings), partitions)
    if partitions.quiet or not target.exists(ENRICHED_READINGS):
        _reenrich_hours(
            target,
            partitions.of_quiet(bucketed_readings),
            partitions.of_quiet(weather_updates),
        )


def _reenrich_partitions(
    target: TableStore, bucketed_readings: DataFrame, partitions: AffectedPartitions
) -> None:
    """Rewrite the ``busy`` partitions from their stored and new readings and the latest weather.

    Within a station-hour the weather row sorts first, as its reading time is null, and duplicate
    readings are adjacent. A single sort is therefore enough to attach the weather and deduplicate.
    """
    weather_columns = [*WEATHER_MEASURES, "rain_flag"]
    stored_readings = target.read_periods(ENRICHED_READINGS, partitions.busy).select(
        *READING_COLUMNS
    )
    weather = target.read_periods(WEATHER_HOURS, partitions.busy).select(
        *STATION_HOUR_KEY, *weather_columns
    )
    readings = with_hour_bucket(stored_readings).unionByName(bucketed_readings)
    combined_df = readings.unionByName(
        weather.filter("station_code IS NOT NULL"), allowMissingColumns=True
    )
    hour_window = Window.partitionBy(*STATION_HOUR_KEY, PARTITION_COLUMN).orderBy(
        "date_heure_utc", *READING_COLUMNS
    )
    running_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weather_exprs = {
        name: F.first(name).over(running_window) for name in weather_columns
    }
    enriched_df = (
        partitions.dealt(
            combined_df,
            stored_readings.count() + weather.count() + partitions.busy_rows,
        )
        .withColumns(
            {
                **weather_exprs,
                "is_copy": F.row_number().over(hour_window)
                > F.rank().over(hour_window),
            }
        )
        .filter("date_heure_utc IS NOT NULL AND NOT is_copy")
        .withColumn("has_weather", F.isnotnull("temperature_c"))
    )
    target.rewrite(ENRICHED_READINGS, enriched_df)


def _reenrich_hours(
    target: TableStore, bucketed_readings: DataFrame, weather: DataFrame
) -> None:
    """Recompute and upsert only the station-hours that have new readings or weather."""
    affected_hours = AffectedHours(bucketed_readings, weather)
    new_readings = bucketed_readings.select(*READING_COLUMNS)
    stored_readings = affected_hours.rows(target, ENRICHED_READINGS).select(
        *READING_COLUMNS
    )
    enriched_df = (
        with_hour_bucket(stored_readings.unionByName(new_readings).distinct())
        .join(affected_hours.rows(target, WEATHER_HOURS), STATION_HOUR_KEY, "left")
        .withColumn("has_weather", F.isnotnull("temperature_c"))
    )
    affected_hours.merge(target, ENRICHED_READINGS, enriched_df)
