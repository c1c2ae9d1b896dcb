"""Simulate how much of the staged backlog repeated seven-day refreshes would load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.times import truncate_to_hour
from hazemart.operators.readings import filter_valid_readings
from hazemart.operators.request_windows import SERIES_KEY, WINDOW, with_pending_range

_WINDOW_INTERVAL_SQL = f"INTERVAL {WINDOW.days} DAYS"

# Folds over a series' pending hours in order. An hour is loaded if it falls in the current window
# or in the next, which starts one hour after the watermark. After a miss, no later hour is loaded.
_SIMULATE_REFRESHES_SQL = f"""
    aggregate(
        filter(hours, hour -> hour >= start_utc AND hour <= stop_utc),
        named_struct(
            'window_end', start_utc + {_WINDOW_INTERVAL_SQL}, 'rounds', 0, 'loaded', 0L, 'mark', mark_utc),
        (state, hour) -> CASE
            WHEN hour <= state.window_end THEN named_struct(
                'window_end', state.window_end, 'rounds', greatest(state.rounds, 1),
                'loaded', state.loaded + 1, 'mark', hour)
            WHEN state.loaded > 0 AND hour <= state.mark + INTERVAL 1 HOUR + {_WINDOW_INTERVAL_SQL}
            THEN named_struct(
                'window_end', state.mark + INTERVAL 1 HOUR + {_WINDOW_INTERVAL_SQL}, 'rounds', state.rounds + 1,
                'loaded', state.loaded + 1, 'mark', hour)
            ELSE state END)"""

_UNPACK_HOURS_SQL = """
    flatten(transform(days, packed -> transform(
        filter(sequence(0, 23), hour -> bit_get(packed.hours, hour) = 1),
        hour -> CAST(packed.day AS timestamp_ntz) + make_dt_interval(0, hour))))"""


def simulate_catch_up(
    readings: DataFrame,
    weather: DataFrame,
    stations: DataFrame,
    watermarks: DataFrame,
    now: datetime,
) -> DataFrame:
    """Count, per series, the non-empty refreshes, the hours loaded and the hours left after a gap.

    An active station's hour is loadable if it has both a reading and weather data. Each refresh
    depends on the previous one, so all are simulated in a single fold instead of one job each. A
    series is collected as one 24-bit mask per day, so its size is bounded by the date range
    regardless of the number of readings.
    """
    reading_masks = _build_daily_hour_bitmasks(
        filter_valid_readings(readings), "date_heure_utc", SERIES_KEY
    )
    hour_aligned_weather = weather.filter(
        F.col("bucket_utc") == truncate_to_hour("bucket_utc")
    )
    weather_masks = _build_daily_hour_bitmasks(
        hour_aligned_weather, "bucket_utc", ["station_code"]
    )
    loadable_masks = (
        reading_masks.join(
            weather_masks.withColumnRenamed("hours", "weather_hours"),
            ["station_code", "day"],
        )
        .selectExpr(*SERIES_KEY, "day", "hours & weather_hours AS hours")
        .filter("hours <> 0")
    )
    series = loadable_masks.groupBy(*SERIES_KEY).agg(
        F.expr("sort_array(collect_list(struct(day, hours))) AS days")
    )
    return (
        with_pending_range(series, stations.filter("is_active"), watermarks, now)
        .withColumn("hours", F.expr(_UNPACK_HOURS_SQL))
        .withColumn("final", F.expr(_SIMULATE_REFRESHES_SQL))
        .selectExpr(
            *SERIES_KEY,
            "mark_utc AS start_mark_utc",
            "final.rounds",
            "final.loaded AS hours_loaded",
            "final.mark AS final_mark_utc",
            "bigint(size(filter(hours, hour -> final.mark IS NULL OR hour > final.mark)))"
            " AS hours_left",
        )
    )


def _build_daily_hour_bitmasks(
    df: DataFrame, time_column: str, key: list[str]
) -> DataFrame:
    return df.groupBy(*key, F.to_date(time_column).alias("day")).agg(
        F.expr(f"bit_or(shiftleft(1, hour({time_column}))) AS hours")
    )
