"""Data quality audits for records that the loads drop, relabel, miss or accept unchecked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazemart.functions.parsing import first_matching_reason
from hazemart.functions.pollutants import (
    needs_unit_conversion,
    is_tracked,
    standard_unit,
    standard_value,
)
from hazemart.functions.times import DAY, HOUR, epoch_micros, timedelta_to_micros
from hazemart.operators.readings import (
    IS_COMPLETE,
    PAGE_SIZE,
    SERIES_HOUR_KEY,
    deduplicate_by_station_hour,
    distinct_readings,
    parse_measurements,
    with_hour_bucket,
)
from hazemart.operators.request_windows import (
    SERIES_KEY,
    WINDOW,
    get_measurement_watermarks,
)
from hazemart.operators.responses import (
    body_array_size,
    force_shuffle_join,
    get_rejected_rows,
    with_parsed_body,
)
from hazemart.operators.series import find_gaps, find_runs, link_if_unchanged
from hazemart.operators.star import SERIES_ID_COLUMNS, Star
from hazemart.operators.stations import parse_locations
from hazemart.operators.weather import (
    STATION_HOUR_KEY,
    WEATHER_VARIABLE_COLUMNS,
    parse_weather,
    extract_valid_weather,
)
from hazemart.session import estimate_num_tasks
from hazemart.sources.scratch import materialize
from hazemart.sources.store import TableStore
from hazemart.tables import (
    LOCATION_RESPONSES,
    MEASUREMENT_RESPONSES,
    POLLUTANTS,
    READING_COLUMNS,
    READINGS,
    STATIONS,
    WEATHER_RESPONSES,
)

# Maps each response type to its table and the JSON path of its data array.
PAYLOAD_SOURCES = {
    "location": (LOCATION_RESPONSES, "results"),
    "measurement": (MEASUREMENT_RESPONSES, "results"),
    "weather": (WEATHER_RESPONSES, "hourly.time"),
}


def payload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each raw response as an error body, empty, truncated at the page limit, or OK."""
    store = TableStore(spark, folder)
    payload_stats = [
        with_parsed_body(store.read_spread(table))
        .withColumn("elements", body_array_size(path))
        .selectExpr(
            f"'{source}' AS source",
            "fetch_id",
            "station_code",
            "bigint(length(api_result)) AS body_chars",
            "bigint(elements) AS elements",
            "document IS NOT NULL AS is_json",
        )
        for source, (table, path) in PAYLOAD_SOURCES.items()
    ]
    verdict = first_matching_reason(
        not_json="NOT is_json",
        no_array="elements IS NULL",
        empty="elements = 0",
        page_full=f"source = 'measurement' AND elements >= {PAGE_SIZE}",
        ok="true",
    )
    responses = reduce(DataFrame.union, payload_stats)
    return (
        responses.groupBy(responses.columns)
        .agg(F.count("*").alias("deliveries"), verdict.alias("verdict"))
        .select(
            "source",
            "fetch_id",
            "station_code",
            "deliveries",
            "body_chars",
            "elements",
            "verdict",
        )
    )


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that loading the raw responses would quarantine, by source and reason."""
    store = TableStore(spark, folder)
    parsed_by_source = {
        "location": parse_locations(store.read_spread(LOCATION_RESPONSES)),
        "measurement": parse_measurements(store.read_spread(MEASUREMENT_RESPONSES)),
        "weather": parse_weather(store.read_spread(WEATHER_RESPONSES)),
    }
    rejects = [
        get_rejected_rows(df).withColumn("source", F.lit(source))
        for source, df in parsed_by_source.items()
    ]
    return (
        reduce(DataFrame.union, rejects)
        .groupBy("source", "reason")
        .agg(
            F.expr("count(*) AS rejects"),
            F.expr("count(DISTINCT fetch_id) AS responses"),
        )
    )


def weather_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find station-hours with duplicate staged weather and count their distinct versions."""
    responses = TableStore(spark, folder).read_spread(WEATHER_RESPONSES)
    measure_columns = list(WEATHER_VARIABLE_COLUMNS.values())
    grouped_versions = extract_valid_weather(responses).groupBy(
        *STATION_HOUR_KEY, "fetch_id", *measure_columns
    )
    version_counts = materialize(grouped_versions.count(), "weather-copies")
    # Two distinct aggregations expand their input threefold, so filter to the few duplicate hours first.
    duplicate_hours = (
        version_counts.groupBy(*STATION_HOUR_KEY)
        .agg(F.sum("count").alias("positions"))
        .filter("positions > 1")
    )
    return (
        version_counts.join(duplicate_hours, STATION_HOUR_KEY)
        .groupBy(*STATION_HOUR_KEY, "positions")
        .agg(
            F.expr("count(DISTINCT fetch_id) AS fetches"),
            F.expr(f"count(DISTINCT {', '.join(measure_columns)}) AS versions"),
            F.expr("min(fetch_id) AS first_fetch_id"),
            F.expr("max(fetch_id) AS last_fetch_id"),
        )
    )


def reading_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged readings by station and outcome: loaded into the hourly fact, or the drop reason."""
    store = TableStore(spark, folder)
    stations = (
        store.read(STATIONS)
        .groupBy("station_code")
        .agg(F.expr("bool_or(is_active) AS is_active"))
    )
    weather_coverage = (
        extract_valid_weather(store.read_spread(WEATHER_RESPONSES))
        .selectExpr(*STATION_HOUR_KEY, "true AS has_weather")
        .distinct()
    )
    hourly_counts = (
        with_hour_bucket(store.read(READINGS).groupBy(*READING_COLUMNS).count())
        .withColumns({"complete": F.expr(IS_COMPLETE), "tracked": is_tracked()})
        .groupBy(*STATION_HOUR_KEY, "complete", "tracked")
        .agg(F.expr("sum(count) AS delivered"), F.expr("count(*) AS readings"))
    )
    outcome = first_matching_reason(
        incomplete="NOT complete",
        untracked="NOT tracked",
        unknown_station="is_active IS NULL",
        inactive_station="NOT is_active",
        no_weather="has_weather IS NULL",
        loaded="true",
    )
    return (
        hourly_counts.join(
            force_shuffle_join(weather_coverage), STATION_HOUR_KEY, "left"
        )
        .join(stations, "station_code", "left")
        .groupBy("station_code", outcome.alias("outcome"))
        .agg(
            F.expr("sum(delivered) AS row_count"),
            F.expr("sum(readings) AS distinct_readings"),
        )
    )


def unit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each pollutant's source units, flagging those the load relabels without converting."""
    treatment = (
        F.when(F.col("unite") == standard_unit(), "standard")
        .when(needs_unit_conversion(), "converted")
        .otherwise("relabelled")
    )
    return (
        TableStore(spark, folder)
        .read(READINGS)
        .filter(is_tracked() & F.isnotnull("valeur"))
        .fillna({"unite": "unknown"})
        .groupBy("parameter_code", "unite")
        .agg(
            standard_unit().alias("unite_standard"),
            treatment.alias("treatment"),
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT sensor_id) AS sensors"),
            F.expr("min(valeur) AS min_value"),
            F.expr("max(valeur) AS max_value"),
            F.expr("double(sum(valeur)) / count(*) AS mean_value"),
        )
    )


def fact_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each hourly series, which an incremental refresh never backfills.

    ``exceeds_window`` flags gaps too long for a single request window to span.
    """
    star = Star(TableStore(spark, folder), STATIONS, POLLUTANTS)
    return (
        star.label(find_gaps(star.facts, SERIES_ID_COLUMNS, "date_heure_utc", HOUR))
        .withColumn(
            "distance",
            epoch_micros("first_after_utc") - epoch_micros("last_before_utc"),
        )
        .selectExpr(
            *SERIES_KEY,
            "last_before_utc",
            "first_after_utc",
            f"(distance - 1) div {timedelta_to_micros(HOUR)} AS missing_hours",
            f"distance > {timedelta_to_micros(HOUR + WINDOW)} AS exceeds_window",
        )
    )


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each series' readings for hours at or before its watermark, which are never refetched."""
    store = TableStore(spark, folder)
    star = Star(store, STATIONS, POLLUTANTS)
    watermarks = get_measurement_watermarks(
        star.facts, store.read(STATIONS), store.read(POLLUTANTS)
    )
    delay_micros = epoch_micros("received_at_utc") - epoch_micros("date_heure_utc")
    late_hours = materialize(
        with_hour_bucket(store.read(READINGS).filter(IS_COMPLETE))
        .groupBy(*SERIES_HOUR_KEY)
        .agg(F.count("*").alias("delivered"), F.max(delay_micros).alias("delay"))
        .join(watermarks, SERIES_KEY)
        .filter("bucket_utc <= mark_utc"),
        "late-hours",
    )
    # Materializing gives Spark the size of late_hours, so it can broadcast them when they are
    # small and avoid shuffling the fact table.
    stored_hours = (
        star.details()
        .selectExpr(*SERIES_KEY, "date_heure_utc AS bucket_utc", "true AS is_stored")
        .join(late_hours, list(SERIES_HOUR_KEY), "left_semi")
        .distinct()
    )
    return (
        late_hours.join(stored_hours, list(SERIES_HOUR_KEY), "left")
        .groupBy(*SERIES_KEY, "mark_utc")
        .agg(
            F.expr("sum(delivered) AS late_rows"),
            F.expr("count(*) AS late_hours"),
            F.expr("count_if(is_stored IS NULL) AS unstored_hours"),
            F.expr("bigint(floor(max(delay) * 0.000001)) AS max_delay_seconds"),
        )
    )


def stuck_sensor_runs(
    spark: SparkSession, folder: str, min_points: int = 12
) -> DataFrame:
    """Find runs of consecutive identical values per sensor, regardless of the time between readings."""
    sensor_key = ["station_code", "sensor_id", "parameter_code"]
    points = (
        TableStore(spark, folder)
        .read(READINGS)
        .filter(IS_COMPLETE)
        .groupBy(*sensor_key, "date_heure_utc")
        .agg(F.max("valeur").alias("valeur"))
    )
    # Readings are much more frequent than hourly facts, so partition them into one-day blocks.
    return find_runs(
        points,
        sensor_key,
        "date_heure_utc",
        link_if_unchanged("valeur"),
        {"valeur": "max"},
        min_points,
        DAY,
    )


def sensor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each sensor's deviation from the other sensors for the same station and pollutant.

    The leave-one-out mean is derived from the hourly total minus the sensor's own level, which avoids
    a pairwise self-join however many sensors a station has. The readings are shuffled only once.
    """
    readings = TableStore(spark, folder).read(READINGS)
    hour_window = Window.partitionBy(*SERIES_HOUR_KEY)
    num_tasks = estimate_num_tasks(spark, readings.count())
    return (
        deduplicate_by_station_hour(
            readings.filter("station_code IS NOT NULL"), num_tasks
        )
        .groupBy(*SERIES_HOUR_KEY, "sensor_id")
        .agg(
            (F.sum(standard_value()) / F.count("*"))
            .cast("decimal(22,13)")
            .alias("level")
        )
        .withColumns(
            {
                "total": F.sum("level").over(hour_window),
                "sensors": F.count("*").over(hour_window).cast("int"),
            }
        )
        .filter("sensors > 1")
        .withColumn(
            "difference", F.expr("double(level * sensors - total) / (sensors - 1)")
        )
        .groupBy(*SERIES_KEY, "sensor_id")
        .agg(
            F.expr("count(*) AS shared_hours"),
            F.expr("avg(difference) AS mean_difference"),
            F.expr("avg(abs(difference)) AS mean_abs_difference"),
        )
    )
