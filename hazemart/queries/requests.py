"""Queries that plan the API requests for the next refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazemart.operators import backlog, request_windows, stations
from hazemart.operators.weather import extract_valid_weather
from hazemart.queries.rehearsal import AS_OF
from hazemart.sources.store import TableStore
from hazemart.tables import (
    HOURLY_FACT,
    LOCATION_RESPONSES,
    POLLUTANTS,
    READINGS,
    STATIONS,
    WEATHER_RESPONSES,
)


def station_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the tracked stations from the staged location responses."""
    return stations.extract_registered_stations(
        TableStore(spark, folder).read(LOCATION_RESPONSES)
    )


def sensor_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sensors at active stations that measure a tracked pollutant."""
    store = TableStore(spark, folder)
    return stations.build_sensor_catalog(
        store.read_spread(LOCATION_RESPONSES), store.read(STATIONS)
    )


def measurement_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest loaded hour per station and pollutant, after which requests resume."""
    store = TableStore(spark, folder)
    return request_windows.get_measurement_watermarks(
        store.read(HOURLY_FACT), store.read(STATIONS), store.read(POLLUTANTS)
    )


def weather_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest staged weather date per station, after which requests resume."""
    return request_windows.get_weather_watermarks(
        TableStore(spark, folder).read(WEATHER_RESPONSES)
    )


def measurement_request_windows(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each sensor's next request window, capped at seven days."""
    pending_ranges_df = _get_pending_ranges(spark, folder, now)
    return request_windows.format_request_windows(
        request_windows.next_windows(pending_ranges_df)
    )


def backfill_request_windows(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return all the seven-day request windows needed to backfill each sensor in one run."""
    return request_windows.backfill_windows(_get_pending_ranges(spark, folder, now))


def weather_request_windows(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the date range of weather still to be requested for each active station."""
    store = TableStore(spark, folder)
    return request_windows.weather_windows(
        store.read(STATIONS), store.read(WEATHER_RESPONSES), now
    )


def backlog_catch_up(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Simulate repeated seven-day refreshes to find which backlogs clear or stall at a data gap."""
    store = TableStore(spark, folder)
    weather_df = extract_valid_weather(store.read_spread(WEATHER_RESPONSES))
    watermarks_df = measurement_watermarks(spark, folder)
    return backlog.simulate_catch_up(
        store.read(READINGS), weather_df, store.read(STATIONS), watermarks_df, now
    )


def _get_pending_ranges(spark: SparkSession, folder: str, now: datetime) -> DataFrame:
    return request_windows.with_pending_range(
        sensor_catalog(spark, folder),
        TableStore(spark, folder).read(STATIONS),
        measurement_watermarks(spark, folder),
        now,
    )
