"""Individual transformation steps from landed data to fact and dimension tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazemart.operators import readings, weather
from hazemart.operators.facts import build_hourly_facts
from hazemart.operators.responses import get_rejected_rows
from hazemart.plans import dimensions, loads, staging
from hazemart.queries.rehearsal import AS_OF, create_scratch_store
from hazemart.session import run_in_parallel, precomputed
from hazemart.sources.scratch import materialize
from hazemart.sources.store import TableStore
from hazemart.tables import (
    COUNTRIES,
    HOURS,
    LOCATION_RESPONSES,
    MEASUREMENT_QUARANTINE,
    MEASUREMENT_RESPONSES,
    POLLUTANTS,
    READINGS,
    STATIONS,
    WEATHER_CLASSES,
    WEATHER_HOURS,
    WEATHER_RESPONSES,
    Table,
)


def read_indicator_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the exposure and death-rate CSV files as four trimmed string columns."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "indicator-files")
    staging.stage_indicators(warehouse, source)
    return staging.read_staged_indicators(warehouse)


def parse_stations(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Select each station's best valid record and flag active stations; quarantine rejects."""
    source = TableStore(spark, folder)
    responses_df = source.read_spread(LOCATION_RESPONSES)
    return staging.select_station_records(
        create_scratch_store(source, "stations"), responses_df, now
    )


def flatten_measurements(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Stage typed, deduplicated readings of active stations; quarantine malformed records."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "readings")
    responses_df = source.read_spread(MEASUREMENT_RESPONSES)
    with precomputed(readings.parse_measurements(responses_df)) as parsed_df:
        run_in_parallel(
            spark,
            lambda: staging.stage_readings(
                warehouse, parsed_df, source.read(STATIONS), now
            ),
            lambda: staging.quarantine_rejects(
                warehouse, MEASUREMENT_QUARANTINE, get_rejected_rows(parsed_df)
            ),
        )
    return warehouse.read(READINGS).drop("received_at_utc")


def weather_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one cleaned weather row per station and hour; quarantine malformed records."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "weather-hours")
    with precomputed(
        weather.parse_weather(source.read_spread(WEATHER_RESPONSES))
    ) as parsed_df:
        staging.stage_weather_hours(warehouse, parsed_df)
    return warehouse.read(WEATHER_HOURS).drop("fetch_id", "position")


def hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Average the typed readings per station, hour and pollutant, in standard units."""
    return readings.hourly_means(TableStore(spark, folder).read(READINGS))


def harmonized_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly means, converting the mass and volume units that the load only relabels."""
    return readings.harmonized_hourly_means(TableStore(spark, folder).read(READINGS))


def hourly_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the hourly means of active stations with weather, bands, AQI and a threshold flag."""
    source = TableStore(spark, folder)
    weather_df = loads.read_delivery_weather(source)
    return build_hourly_facts(
        hourly_means(spark, folder), weather_df, source.read(STATIONS)
    )


def country_dimension_upsert(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the countries of active stations, with their continents, into the country dimension."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "countries", COUNTRIES)
    responses_df = source.read_spread(LOCATION_RESPONSES)
    dimensions.load_countries(
        warehouse, staging.select_station_records(warehouse, responses_df, now)
    )
    return _read_with_new_flag(warehouse, source, COUNTRIES)


def station_dimension_upsert(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert newly parsed active stations into the station dimension, preserving surrogate keys."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "stations", COUNTRIES, STATIONS)
    responses_df = source.read_spread(LOCATION_RESPONSES)
    dimensions.load_stations(
        warehouse, staging.select_station_records(warehouse, responses_df, now)
    )
    return (
        _read_with_new_flag(warehouse, source, STATIONS)
        .join(warehouse.read(COUNTRIES), "id_pays", "left")
        .select(*STATIONS.columns, "pays_code", "is_new")
        .drop("id_pays")
    )


def pollutant_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the catalog of tracked pollutants into the pollutant dimension."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "pollutants", POLLUTANTS)
    dimensions.load_pollutants(warehouse)
    return _read_with_new_flag(warehouse, source, POLLUTANTS)


def weather_class_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new weather band combinations into their dimension and count the hours per class."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "weather-classes", WEATHER_CLASSES)
    weather_df = loads.read_delivery_weather(source)
    class_counts_df = materialize(
        weather.count_by_class(weather_df, "hours"), "classes"
    )
    dimensions.load_weather_classes(warehouse, class_counts_df)
    return (
        _read_with_new_flag(warehouse, source, WEATHER_CLASSES)
        .join(class_counts_df, list(WEATHER_CLASSES.key), "left")
        .selectExpr(*WEATHER_CLASSES.columns, "is_new", "coalesce(hours, 0) AS hours")
    )


def time_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Populate an empty time dimension with every hour in the readings or weather data."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "hours")
    reading_hours_df = readings.with_hour_bucket(source.read(READINGS)).select(
        weather.STATION_HOUR_KEY
    )
    weather_hours_df = weather.extract_weather_timestamps(
        source.read_spread(WEATHER_RESPONSES)
    )
    dimensions.load_hours(warehouse, reading_hours_df.unionByName(weather_hours_df))
    return warehouse.read(HOURS)


def _read_with_new_flag(
    warehouse: TableStore, source: TableStore, dimension: Table
) -> DataFrame:
    """Read the updated dimension, with ``is_new`` marking the rows that the load inserted."""
    existing_ids_df = source.read(dimension).selectExpr(
        dimension.id_column, "false AS is_new"
    )
    dimension_df = warehouse.read(dimension).join(
        existing_ids_df, dimension.id_column, "left"
    )
    return dimension_df.fillna({"is_new": True})
