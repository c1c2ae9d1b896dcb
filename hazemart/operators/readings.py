"""Parse raw API responses into typed sensor readings and aggregate them into hourly means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.parsing import (
    first_non_empty,
    first_matching_reason,
    parse_iso_timestamp,
    number,
)
from hazemart.functions.pollutants import (
    TRACKED_POLLUTANTS,
    harmonized_value,
    is_tracked,
    standard_unit,
    standard_value,
)
from hazemart.functions.times import truncate_to_hour
from hazemart.operators.responses import (
    VARIANT_ARRAY_TYPE,
    get_valid_rows,
    with_columns_once,
    with_body_field,
)
from hazemart.operators.stations import filter_by_active_stations
from hazemart.tables import READING_COLUMNS, READINGS, WEATHER_HOURS

SERIES_HOUR_KEY = ("station_code", "bucket_utc", "parameter_code")
IS_COMPLETE = "date_heure_utc IS NOT NULL AND valeur IS NOT NULL"

# Maximum number of readings per API response.
PAGE_SIZE = 1000

# Candidate JSON paths for each attribute of a reading, in order of precedence.
TIME_PATHS = (
    "period.datetimeFrom.utc",
    "datetimeFrom.utc",
    "period.datetimeTo.utc",
    "datetimeTo.utc",
)
UNIT_PATHS = ("parameter.units", "unit")
_SPAN_FIELDS = "datetimeFrom: struct<utc: string>, datetimeTo: struct<utc: string>"
_READING_FIELDS = (
    "struct<value: string, unit: string, parameter: struct<name: string, units: string>, "
    f"period: struct<{_SPAN_FIELDS}>, {_SPAN_FIELDS}>"
)


def explode_measurements(responses: DataFrame) -> DataFrame:
    """Explode each response's ``results`` array into one row per ``reading``.

    A response without that array yields a single row with its raw text in ``unreadable_body``.
    """
    return (
        with_body_field(responses, "results", VARIANT_ARRAY_TYPE)
        .selectExpr(
            "fetch_id",
            "station_code",
            "location_id",
            "sensor_id",
            "parameter_code AS requested_code",
            "is_json",
            "if(results IS NULL, api_result, NULL) AS unreadable_body",
            "results",
        )
        .select("*", F.posexplode_outer("results").alias("position", "reading"))
        .drop("results")
        .filter("position IS NOT NULL OR unreadable_body IS NOT NULL")
    )


def parse_measurements(responses: DataFrame) -> DataFrame:
    """Parse readings of tracked pollutants, setting a rejection ``reason`` on invalid rows.

    Readings may be nested or flat, with numeric or string values. Untracked pollutants are not a
    data quality error, so they are filtered out instead of rejected.
    """

    def qualify_paths(paths: tuple[str, ...]) -> list[str]:
        return [f"fields.{path}" for path in paths]

    # Extract all fields in one cast. Per-field extraction is slow whenever a field is missing.
    readings = explode_measurements(responses).withColumn(
        "fields", F.try_variant_get("reading", "$", _READING_FIELDS)
    )
    flat_code_sql = (
        "try_variant_get(reading, '$', 'struct<parameter: string>').parameter"
    )
    unit = first_non_empty(*qualify_paths(UNIT_PATHS), "'unknown'")
    extracted = readings.withColumns(
        {
            "code_text": first_non_empty(
                "fields.parameter.name", flat_code_sql, "requested_code"
            ),
            "time_text": first_non_empty(*qualify_paths(TIME_PATHS)),
            "value_text": F.col("fields.value"),
        }
    )
    typed = with_columns_once(
        extracted,
        {
            "parameter_code": F.expr(
                f"if(code_text IN {TRACKED_POLLUTANTS}, code_text, lower(code_text))"
            ),
            "date_heure_utc": parse_iso_timestamp("time_text"),
            "valeur": number("value_text", READING_COLUMNS["valeur"]),
            "unite": F.substring(unit, 1, READINGS.max_lengths["unite"]),
        },
    )
    # If the parameter object has no name, the code falls back to the object's JSON text.
    is_unnamed = "startswith(parameter_code, '{')"
    reason = first_matching_reason(
        not_json="NOT is_json",
        no_results="unreadable_body IS NOT NULL",
        unnamed_pollutant=is_unnamed,
        bad_time="date_heure_utc IS NULL",
        bad_value="valeur IS NULL",
    )
    return (
        typed.filter(
            is_tracked() | F.expr(f"unreadable_body IS NOT NULL OR {is_unnamed}")
        )
        .withColumn("reason", reason)
        .selectExpr(
            *READING_COLUMNS,
            "fetch_id",
            "position",
            "reason",
            "if(reason IS NULL, NULL, coalesce(unreadable_body, to_json(reading))) AS content",
        )
    )


def flatten_measurements(parsed: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the distinct valid readings of active stations, deduplicated per sensor."""
    return filter_by_active_stations(
        get_valid_rows(parsed).select(*READING_COLUMNS), stations
    ).distinct()


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep the rows that have a timestamp, a value and a tracked pollutant."""
    return readings.filter(IS_COMPLETE).filter(is_tracked())


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings with exact duplicates removed.

    A corrected value counts as an additional reading and does not replace the original.
    """
    return filter_valid_readings(readings).select(*READING_COLUMNS).distinct()


def with_hour_bucket(readings: DataFrame) -> DataFrame:
    """Add ``bucket_utc``, the reading's timestamp truncated to the hour."""
    return readings.withColumn("bucket_utc", truncate_to_hour("date_heure_utc"))


def deduplicate_by_station_hour(
    readings: DataFrame,
    num_partitions: int | None = None,
    assume_distinct: bool = False,
) -> DataFrame:
    """Add the hour bucket to valid readings, repartition by station-hour and deduplicate.

    Downstream operations within a station-hour need no further shuffle. Duplicates are rare, so
    map-side deduplication would only use up memory in the scan tasks. The partition key includes
    the hour, so a high-volume station does not cause skew.

    Args:
        assume_distinct: skip deduplication, as for the output of :func:`flatten_measurements`.
    """
    hourly = with_hour_bucket(filter_valid_readings(readings).select(*READING_COLUMNS))
    key = WEATHER_HOURS.key
    partitioned = (
        hourly.repartition(num_partitions, *key)
        if num_partitions
        else hourly.repartition(*key)
    )
    return partitioned if assume_distinct else partitioned.distinct()


def hourly_means(
    readings: DataFrame,
    num_partitions: int | None = None,
    assume_distinct: bool = False,
) -> DataFrame:
    """Average all sensors' readings per station, hour and pollutant, in the standard unit.

    The readings are shuffled once. ``num_partitions`` defaults to the session's setting.
    """
    return aggregate_hourly_means(
        deduplicate_by_station_hour(readings, num_partitions, assume_distinct)
    )


def aggregate_hourly_means(hourly: DataFrame, *partition_columns: str) -> DataFrame:
    """Aggregate distinct, hour-bucketed readings into exact hourly means, rounding only once.

    Args:
        partition_columns: additional columns that the input is partitioned by. They must be
            functionally dependent on the station-hour.
    """
    # Most hours have a single reading, so skip the slow high-precision decimal division for those.
    single_value, mean = (
        F.expr(x).cast(READING_COLUMNS["valeur"]) for x in ("total", "total / readings")
    )
    return (
        hourly.groupBy(*SERIES_HOUR_KEY, *partition_columns)
        .agg(F.sum(standard_value()).alias("total"), F.count("*").alias("readings"))
        .select(
            *SERIES_HOUR_KEY,
            F.when(F.expr("readings = 1"), single_value)
            .otherwise(mean)
            .alias("valeur"),
            standard_unit().alias("unite"),
            "readings",
            *partition_columns,
        )
    )


def harmonized_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute hourly means after converting mass and volume units, which the load only relabels."""
    return (
        with_hour_bucket(distinct_readings(readings))
        .withColumn("value", harmonized_value())
        .groupBy(*SERIES_HOUR_KEY)
        .agg(
            standard_unit().alias("unite"),
            F.expr("count(value) AS converted"),
            F.expr("count(*) - count(value) AS unconvertible"),
            F.expr("avg(value) AS mean_value"),
        )
    )
