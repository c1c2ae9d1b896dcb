"""Compute the next API request windows from the watermarks of the stored data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.parsing import ISO_DATE_PATTERN, cast_if_matches
from hazemart.functions.times import (
    HOUR,
    to_naive_utc,
    timestamp_literal,
    interval_literal,
)
from hazemart.operators.stations import SENSOR_KEY, is_recently_seen

SERIES_KEY = ["station_code", "parameter_code"]

# Maximum time range per readings request, and the initial lookback for a series with no facts.
WINDOW = timedelta(days=7)
LOOK_BACK = timedelta(days=7)
REQUEST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Earliest date to request from the weather archive, and how far the archive lags behind today.
WEATHER_START = date(2016, 1, 1)
WEATHER_LAG = timedelta(days=2)


def get_measurement_watermarks(
    facts: DataFrame, stations: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Return the latest loaded hour, ``mark_utc``, per station and pollutant that has facts."""
    return (
        facts.groupBy("id_station", "id_polluant")
        .agg(F.max("date_heure_utc").alias("mark_utc"))
        .join(stations, "id_station")
        .join(pollutants, "id_polluant")
        .groupBy(*SERIES_KEY)
        .agg(F.max("mark_utc").alias("mark_utc"))
    )


def with_pending_range(
    df: DataFrame,
    stations: DataFrame,
    watermarks: DataFrame,
    now: datetime,
    lookback: timedelta = LOOK_BACK,
) -> DataFrame:
    """Add the watermark (``mark_utc``) of each row's series and the time range still to be loaded.

    The range is ``start_utc`` to ``stop_utc`` inclusive, and is empty if nothing is pending.
    """
    default_start = F.greatest("datetime_first_utc", timestamp_literal(now - lookback))
    station_ranges = stations.select(
        "station_code", "datetime_first_utc", "datetime_last_utc"
    )
    return (
        df.join(station_ranges, "station_code")
        .join(watermarks, SERIES_KEY, "left")
        .select(
            *df.columns,
            "mark_utc",
            F.coalesce(F.col("mark_utc") + interval_literal(HOUR), default_start).alias(
                "start_utc"
            ),
            F.least("datetime_last_utc", timestamp_literal(now)).alias("stop_utc"),
        )
    )


def next_windows(pending_ranges: DataFrame) -> DataFrame:
    """Return the first window of each sensor's pending range, as ``from_utc`` and ``to_utc``.

    If that window has no data, the watermark does not advance and the window is requested again.
    """
    return pending_ranges.filter("start_utc <= stop_utc").select(
        *SENSOR_KEY,
        F.col("start_utc").alias("from_utc"),
        F.least(F.col("start_utc") + interval_literal(WINDOW), "stop_utc").alias(
            "to_utc"
        ),
    )


def backfill_windows(pending_ranges: DataFrame) -> DataFrame:
    """Return all windows of each sensor's pending range, so a long gap cannot stall ingestion."""
    window_starts = F.sequence("start_utc", "stop_utc", interval_literal(WINDOW))
    return (
        pending_ranges.filter("start_utc <= stop_utc")
        .select(
            *SENSOR_KEY,
            "stop_utc",
            F.posexplode(window_starts).alias("window_no", "from_utc"),
        )
        .withColumn(
            "to_utc", F.least(F.col("from_utc") + interval_literal(WINDOW), "stop_utc")
        )
        .drop("stop_utc")
    )


def format_request_windows(windows: DataFrame) -> DataFrame:
    """Format the window bounds as the timestamp strings that the API expects."""
    return windows.select(
        *SENSOR_KEY,
        F.date_format("from_utc", REQUEST_TIME_FORMAT).alias("datetime_from"),
        F.date_format("to_utc", REQUEST_TIME_FORMAT).alias("datetime_to"),
    )


def get_weather_watermarks(responses: DataFrame) -> DataFrame:
    """Return ``last_end_date``, the latest valid end date of each station's weather requests."""
    return responses.groupBy("station_code").agg(
        F.max(cast_if_matches("end_date", ISO_DATE_PATTERN, "date")).alias(
            "last_end_date"
        )
    )


def weather_windows(
    stations: DataFrame, responses: DataFrame, now: datetime
) -> DataFrame:
    """Return the date range still to be requested for each active, recently seen station."""
    latest_date = to_naive_utc(now).date() - WEATHER_LAG
    first_date_sql = f"greatest(to_date(datetime_first_utc), DATE '{WEATHER_START}')"
    return (
        stations.filter(
            f"is_active AND to_date(datetime_first_utc) <= DATE '{latest_date}'"
        )
        .filter(is_recently_seen(now))
        .join(get_weather_watermarks(responses), "station_code", "left")
        .selectExpr(
            "station_code",
            "latitude",
            "longitude",
            f"coalesce(date_add(last_end_date, 1), {first_date_sql}) AS start_date",
            f"least(DATE '{latest_date}', to_date(datetime_last_utc)) AS end_date",
        )
        .filter("start_date <= end_date")
        .withColumns(
            {
                column: F.col(column).cast("string")
                for column in ("start_date", "end_date")
            }
        )
    )
