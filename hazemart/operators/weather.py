"""Parse and clean hourly weather from responses that contain one array per measure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.parsing import (
    all_plain_numeric_sql,
    to_clamped_decimal,
    first_matching_reason,
    parse_iso_timestamp,
    number,
)
from hazemart.functions.weather_bands import WEATHER_CLASS_SOURCE, weather_bands
from hazemart.operators.merge import deduplicate_by_key
from hazemart.operators.responses import (
    get_valid_rows,
    with_columns_once,
    with_body_field,
)
from hazemart.tables import WEATHER_BANDS, WEATHER_CLASSES, WEATHER_HOURS

# Maps the API's hourly variables to output column names.
WEATHER_VARIABLE_COLUMNS = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidite_relative_pct",
    "wind_speed_10m": "wind_speed_10m_kmh",
    "precipitation": "precipitation_mm",
}
# 1 / 3.6, rounded up so ties round the same way as with division. Multiplying is much cheaper.
KMH_TO_MS_FACTOR = 0.2777777778

STATION_HOUR_KEY = list(WEATHER_HOURS.key)
_ARRAY_FIELDS = ("time", *WEATHER_VARIABLE_COLUMNS)


def explode_weather(responses: DataFrame) -> DataFrame:
    """Explode the hourly arrays into one row per ``position``, with the five values as strings.

    The longest array determines the row count. ``has_measures`` is true if all four measure arrays
    have an element at that position, and ``has_time`` if the time array does. A response with no
    arrays produces a single row with its raw body in ``unreadable_body``.
    """

    def array_size_sql(field: str) -> str:
        return f"coalesce(array_size(hourly.{field}), 0)"

    hourly_schema = ", ".join(f"{field}: array<string>" for field in _ARRAY_FIELDS)
    array_columns_sql = ", ".join(f"hourly.{field}" for field in _ARRAY_FIELDS)
    return (
        with_body_field(responses, "hourly", f"struct<{hourly_schema}>")
        .selectExpr(
            "fetch_id",
            "station_code",
            "is_json",
            f"if(coalesce({array_columns_sql}) IS NULL, api_result, NULL) AS unreadable_body",
            f"least({', '.join(map(array_size_sql, WEATHER_VARIABLE_COLUMNS))}) AS measure_count",
            f"{array_size_sql('time')} AS time_count",
            f"{all_plain_numeric_sql(*[f'hourly.{variable}' for variable in WEATHER_VARIABLE_COLUMNS])} AS is_plain",
            *[
                f"coalesce(hourly.{field}, array()) AS {field}"
                for field in _ARRAY_FIELDS
            ],
        )
        .select(
            "*",
            F.posexplode_outer(F.arrays_zip(*_ARRAY_FIELDS)).alias(
                "position", "entries"
            ),
        )
        .filter("position IS NOT NULL OR unreadable_body IS NOT NULL")
        .selectExpr(
            "fetch_id",
            "station_code",
            "is_json",
            "unreadable_body",
            "is_plain",
            "position",
            "position < measure_count AS has_measures",
            "position < time_count AS has_time",
            "entries.*",
        )
    )


def parse_weather(responses: DataFrame, with_bands: bool = False) -> DataFrame:
    """Parse each array position into a typed row, setting a rejection ``reason`` on invalid rows.

    Time, temperature, humidity and wind are required. Null or empty precipitation is treated as
    zero, but positions past the end of a truncated precipitation array are rejected.

    Args:
        with_bands: also return the ``exact_bands`` column used by :func:`compute_seed_classes`.
    """
    exploded_df = explode_weather(responses)
    if with_bands:
        exploded_df = _with_unrounded_bands(exploded_df)
    measure_exprs = {
        column: number(variable, WEATHER_HOURS.columns[column], "is_plain")
        for variable, column in WEATHER_VARIABLE_COLUMNS.items()
    }
    reason = first_matching_reason(
        not_json="NOT is_json",
        no_hourly_arrays="unreadable_body IS NOT NULL",
        uneven_arrays="NOT (has_measures AND has_time)",
        bad_time="bucket_utc IS NULL",
        bad_temperature="temperature_c IS NULL",
        bad_humidity="humidite_relative_pct IS NULL",
        bad_wind="wind_speed_10m_kmh IS NULL",
        bad_precipitation="precipitation_mm IS NULL AND precipitation <> ''",
    )
    raw_json_sql = f"to_json(struct({', '.join(_ARRAY_FIELDS)}))"
    return (
        with_columns_once(
            exploded_df, {"bucket_utc": parse_iso_timestamp("time"), **measure_exprs}
        )
        .withColumn("reason", reason)
        .selectExpr(
            *STATION_HOUR_KEY,
            "temperature_c",
            "humidite_relative_pct",
            "wind_speed_10m_kmh",
            "coalesce(precipitation_mm, 0.00) AS precipitation_mm",
            "fetch_id",
            "position",
            "reason",
            f"if(reason IS NULL, NULL, coalesce(unreadable_body, {raw_json_sql})) AS content",
            *(["exact_bands"] if with_bands else []),
        )
    )


def deduplicate_weather(weather_df: DataFrame, *partition_columns: str) -> DataFrame:
    """Keep one row per station-hour: the last array position of the latest fetch.

    Args:
        partition_columns: additional columns to partition by. They must be functionally dependent
            on the station-hour key.
    """
    return deduplicate_by_key(
        weather_df, [*STATION_HOUR_KEY, *partition_columns], ["fetch_id", "position"]
    )


def clean_weather(parsed_df: DataFrame) -> DataFrame:
    """Keep valid rows and add wind speed in m/s and a rain flag. Does not deduplicate."""
    wind_type = WEATHER_HOURS.columns["vitesse_vent_10m_ms"]
    return (
        get_valid_rows(parsed_df)
        .selectExpr(
            "*",
            f"CAST(wind_speed_10m_kmh * {KMH_TO_MS_FACTOR} AS {wind_type})"
            " AS vitesse_vent_10m_ms",
            "precipitation_mm > 0 AS rain_flag",
        )
        .select(*WEATHER_HOURS.columns)
    )


def extract_valid_weather(responses: DataFrame) -> DataFrame:
    """Parse and clean raw responses, for callers that do not need the rejected rows."""
    return clean_weather(parse_weather(responses))


def weather_hours(responses: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Parse, clean and deduplicate raw responses into one row per station and hour.

    Args:
        num_partitions: number of partitions for the deduplication sort. Defaults to the session's
            shuffle partition count, in which case partition size grows with the input.
    """
    valid_df = extract_valid_weather(responses)
    return deduplicate_weather(
        valid_df.repartition(num_partitions, *STATION_HOUR_KEY)
        if num_partitions
        else valid_df
    )


def extract_weather_timestamps(responses: DataFrame) -> DataFrame:
    """Explode the time arrays into ``bucket_utc`` (null if unparseable), ignoring the measures."""
    hourly_df = with_body_field(responses, "hourly", "struct<time: array<string>>")
    exploded_df = hourly_df.select(
        "station_code", F.explode_outer("hourly.time").alias("time")
    )
    return with_columns_once(
        exploded_df, {"bucket_utc": parse_iso_timestamp("time")}
    ).drop("time")


def count_by_class(weather: DataFrame, count_column: str) -> DataFrame:
    """Count the rows in each weather class present in the data."""
    return (
        weather.withColumns(weather_bands())
        .groupBy(*WEATHER_BANDS)
        .agg(
            F.lit(WEATHER_CLASS_SOURCE).alias("source_classe"),
            F.count("*").alias(count_column),
        )
    )


def compute_seed_classes(
    responses: DataFrame, parsed_df: DataFrame | None = None
) -> DataFrame:
    """Return the weather classes that seed the dimension in a rebuild, with ``positions`` counts.

    Unlike the cleaning path, this ignores timestamps, does not round and assigns nulls to the last
    band, so it can return classes that no fact references. Each fetch is counted once. Duplicates
    of a fetch have identical positions, so counts are divided by the number of copies, which
    avoids shuffling the response bodies.

    Args:
        parsed_df: the responses already parsed with ``with_bands=True``, if available.
    """
    if parsed_df is None:
        parsed_df = parse_weather(responses, with_bands=True)
    copy_counts_df = responses.groupBy("fetch_id").agg(F.count("*").alias("copies"))
    return (
        parsed_df.filter("exact_bands IS NOT NULL")
        .select("fetch_id", "exact_bands.*")
        .groupBy("fetch_id", *WEATHER_BANDS)
        .agg(
            F.lit(WEATHER_CLASS_SOURCE).alias("source_classe"),
            F.count("*").alias("positions"),
        )
        .join(copy_counts_df, "fetch_id")
        .groupBy(*WEATHER_CLASSES.key)
        .agg(F.expr("sum(ceil(positions / copies)) AS positions"))
    )


def _with_unrounded_bands(exploded_df: DataFrame) -> DataFrame:
    """Add ``exact_bands`` from the unrounded measures; null if any is absent or unparseable."""
    measure_exprs = {
        column: to_clamped_decimal(variable, "is_plain")
        for variable, column in WEATHER_VARIABLE_COLUMNS.items()
    }
    is_parseable_sql = " AND ".join(
        f"({variable} IS NULL OR {column} IS NOT NULL)"
        for variable, column in WEATHER_VARIABLE_COLUMNS.items()
    )
    bands = F.struct(*[band.alias(name) for name, band in weather_bands().items()])
    exact_bands = F.when(F.expr(f"has_measures AND {is_parseable_sql}"), bands)
    return (
        with_columns_once(exploded_df, measure_exprs)
        .withColumn("exact_bands", exact_bands)
        .drop(*measure_exprs)
    )
