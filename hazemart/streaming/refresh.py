"""Automated streaming refresh of the hourly fact table from measurement and weather responses."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hazemart.operators.readings import parse_measurements, with_hour_bucket
from hazemart.operators.responses import get_valid_rows, get_rejected_rows
from hazemart.operators.stations import filter_by_active_stations
from hazemart.operators.weather import parse_weather
from hazemart.plans.loads import load_hourly_facts
from hazemart.plans.staging import (
    quarantine_rejects,
    stage_weather_hours,
    stage_weather_responses,
)
from hazemart.session import run_in_parallel, persisted
from hazemart.sources.scratch import materialize
from hazemart.sources.store import TableStore
from hazemart.streaming.history import AffectedHours
from hazemart.streaming.landing import BATCH_BYTES, consume_stream_pair, landed
from hazemart.tables import (
    MEASUREMENT_QUARANTINE,
    MEASUREMENT_RESPONSES,
    STATIONS,
    STREAMED_READINGS,
    WEATHER_HOURS,
    WEATHER_RESPONSES,
)


def streaming_refresh(
    warehouse: TableStore,
    landing: TableStore,
    now: datetime,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Merge newly landed measurement and weather responses into the hourly fact table, then return.

    Each station-hour affected by either stream is recomputed from all its readings and its latest
    weather. An hour that spans batches therefore gets the mean of all its readings, and readings
    that arrive before their weather are loaded once it lands. Stations are read, not refreshed.
    """
    consume_stream_pair(
        landed(landing, MEASUREMENT_RESPONSES, batch_bytes),
        landed(landing, WEATHER_RESPONSES, batch_bytes),
        partial(_apply_batch, warehouse, now),
        warehouse,
        "streaming_refresh",
    )


def _apply_batch(
    warehouse: TableStore,
    now: datetime,
    measurements: DataFrame,
    weather_responses: DataFrame,
) -> None:
    parsed_readings, parsed_weather = run_in_parallel(
        warehouse.spark,
        lambda: materialize(parse_measurements(measurements), "readings"),
        lambda: materialize(parse_weather(weather_responses), "weather"),
    )
    readings = filter_by_active_stations(
        get_valid_rows(parsed_readings), warehouse.read(STATIONS)
    )
    affected_hours, *_ = run_in_parallel(
        warehouse.spark,
        lambda: AffectedHours(
            with_hour_bucket(readings), get_valid_rows(parsed_weather)
        ),
        lambda: warehouse.append(STREAMED_READINGS, readings),
        lambda: quarantine_rejects(
            warehouse, MEASUREMENT_QUARANTINE, get_rejected_rows(parsed_readings)
        ),
        lambda: stage_weather_hours(warehouse, parsed_weather),
        lambda: stage_weather_responses(warehouse, weather_responses),
    )
    with (
        persisted(affected_hours.rows(warehouse, STREAMED_READINGS)) as all_readings,
        persisted(affected_hours.rows(warehouse, WEATHER_HOURS)) as weather,
    ):
        load_hourly_facts(warehouse, all_readings, weather, now)
