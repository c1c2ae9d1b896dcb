"""Weather, pollution and indicator loads, shared by rebuilds and refreshes.

A delivery is a landing directory containing the three response tables and the indicator files.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from hazemart.functions.times import collect_distinct_dates
from hazemart.operators.facts import build_hourly_facts, resolve_fact_keys
from hazemart.operators.indicators import build_annual_facts, validate_indicators
from hazemart.operators.readings import (
    hourly_means,
    parse_measurements,
    with_hour_bucket,
)
from hazemart.operators.responses import get_rejected_rows
from hazemart.operators.weather import (
    count_by_class,
    parse_weather,
    compute_seed_classes,
    weather_hours,
)
from hazemart.plans import dimensions, staging
from hazemart.plans.writes import merge_facts
from hazemart.session import run_in_parallel, persisted, estimate_num_tasks
from hazemart.sources.scratch import materialize
from hazemart.sources.store import TableStore
from hazemart.tables import (
    ANNUAL_FACT,
    COUNTRIES,
    HOURLY_FACT,
    INDICATOR_QUARANTINE,
    LOCATION_RESPONSES,
    MEASUREMENT_QUARANTINE,
    MEASUREMENT_RESPONSES,
    POLLUTANTS,
    READINGS,
    STATIONS,
    WEATHER_CLASSES,
    WEATHER_HOURS,
    WEATHER_RESPONSES,
)


def read_delivery_weather(delivery: TableStore) -> DataFrame:
    """Read a delivery's weather responses as clean hourly rows, in partitions of bounded size."""
    responses = delivery.read_spread(WEATHER_RESPONSES)
    return weather_hours(responses, delivery.spread_tasks(WEATHER_RESPONSES))


def append_weather(warehouse: TableStore, delivery: TableStore) -> list[str]:
    """Append the delivery's weather to staging and return the dates it covers.

    Only the delivery is parsed, since earlier weather is already stored as clean hourly rows.
    """
    parsed_df = materialize(
        parse_weather(delivery.read_spread(WEATHER_RESPONSES)), "weather"
    )
    return _stage_weather(warehouse, delivery.read(WEATHER_RESPONSES), parsed_df)


def _stage_weather(
    warehouse: TableStore, responses: DataFrame, parsed_df: DataFrame
) -> list[str]:
    dates, *_ = run_in_parallel(
        warehouse.spark,
        lambda: staging.stage_weather_hours(warehouse, parsed_df),
        lambda: dimensions.load_hours(warehouse, parsed_df),
        lambda: staging.stage_weather_responses(warehouse, responses),
    )
    return dates


def _seed_weather_classes(
    warehouse: TableStore, responses: DataFrame, parsed_df: DataFrame
) -> DataFrame:
    """Seed the weather-class dimension from the delivered responses, counting each fetch once.

    Returns the seeded classes with the number of array positions in each.
    """
    classes = materialize(compute_seed_classes(responses, parsed_df), "classes")
    dimensions.load_weather_classes(warehouse, classes)
    return classes


def load_weather(warehouse: TableStore, delivery: TableStore) -> DataFrame:
    """Reload the weather staging tables and seed the hour and weather-class dimensions.

    Returns the seeded classes with the number of array positions in each.
    """
    for table in (WEATHER_RESPONSES, WEATHER_HOURS):
        if warehouse.exists(table):
            warehouse.create(table)
    responses = delivery.read(WEATHER_RESPONSES)
    partitioned_responses = delivery.read_spread(WEATHER_RESPONSES)
    parsed_df = materialize(
        parse_weather(partitioned_responses, with_bands=True), "weather"
    )
    classes, _ = run_in_parallel(
        warehouse.spark,
        lambda: _seed_weather_classes(warehouse, responses, parsed_df),
        lambda: _stage_weather(warehouse, responses, parsed_df),
    )
    return classes


def load_stations_and_readings(
    warehouse: TableStore, delivery: TableStore, now: datetime
) -> None:
    """Overwrite location, measurement and reading staging, and upsert countries and stations.

    Readings are validated against the updated station dimension, so a new station's readings are
    loaded in the same run.
    """

    def load_stations() -> None:
        locations = delivery.read_spread(LOCATION_RESPONSES)
        dimensions.load_stations(
            warehouse, staging.select_station_records(warehouse, locations, now)
        )

    with persisted(
        parse_measurements(delivery.read_spread(MEASUREMENT_RESPONSES))
    ) as parsed_df:
        run_in_parallel(
            warehouse.spark,
            load_stations,
            lambda: staging.quarantine_rejects(
                warehouse, MEASUREMENT_QUARANTINE, get_rejected_rows(parsed_df)
            ),
            lambda: warehouse.replace(
                LOCATION_RESPONSES, delivery.read(LOCATION_RESPONSES)
            ),
            lambda: warehouse.replace(
                MEASUREMENT_RESPONSES, delivery.read(MEASUREMENT_RESPONSES)
            ),
        )
        staging.stage_readings(warehouse, parsed_df, warehouse.read(STATIONS), now)


def prepare_hourly_fact_batch(
    warehouse: TableStore,
    readings: DataFrame,
    weather: DataFrame,
    are_distinct: bool = False,
) -> DataFrame:
    """Load the pollutant, weather-class and hour dimensions, then return the hourly fact batch."""
    num_rows, *_ = run_in_parallel(
        warehouse.spark,
        lambda: readings.count() + weather.count(),
        lambda: dimensions.load_pollutants(warehouse),
        lambda: dimensions.load_weather_classes(
            warehouse, count_by_class(weather, "hours")
        ),
        lambda: dimensions.load_hours(warehouse, with_hour_bucket(readings)),
    )
    stations = warehouse.read(STATIONS)
    num_partitions = estimate_num_tasks(warehouse.spark, num_rows)
    # Co-partition the weather with the hourly means so the join does not reshuffle the means.
    partitioned_weather = weather.repartition(num_partitions, *WEATHER_HOURS.key)
    facts = build_hourly_facts(
        hourly_means(readings, num_partitions, are_distinct),
        partitioned_weather,
        stations,
    )
    return resolve_fact_keys(
        facts, stations, warehouse.read(POLLUTANTS), warehouse.read(WEATHER_CLASSES)
    )


def load_hourly_facts(
    warehouse: TableStore,
    readings: DataFrame,
    weather: DataFrame,
    now: datetime,
    are_distinct: bool = False,
) -> None:
    """Join typed readings with clean hourly weather and merge them into the hourly fact table.

    Dimensions are written first, so an interrupted load never leaves orphaned fact rows.
    An existing hour is overwritten, not averaged with the new value.

    Args:
        are_distinct: skip deduplication because the readings were deduplicated during staging.
    """
    facts = prepare_hourly_fact_batch(warehouse, readings, weather, are_distinct)
    merge_facts(warehouse, HOURLY_FACT, facts, now)


def load_staged_readings(
    warehouse: TableStore, now: datetime, weather_dates: Collection[str] = ()
) -> None:
    """Merge staged readings, with the stored weather for their dates, into the hourly fact table.

    The readings must have been staged by :func:`load_stations_and_readings`, which deduplicates
    them. Weather classes are also loaded for ``weather_dates``, even if those have no readings.
    """
    readings = warehouse.read(READINGS)
    dates = {*weather_dates, *collect_distinct_dates(readings, "date_heure_utc")}
    weather = warehouse.read_periods(WEATHER_HOURS, dates)
    load_hourly_facts(warehouse, readings, weather, now, are_distinct=True)


def load_pollution(warehouse: TableStore, delivery: TableStore, now: datetime) -> None:
    """Load a delivery's stations, readings and weather into the dimensions and hourly facts."""
    weather_dates, _ = run_in_parallel(
        warehouse.spark,
        lambda: append_weather(warehouse, delivery),
        lambda: load_stations_and_readings(warehouse, delivery, now),
    )
    load_staged_readings(warehouse, now, weather_dates)


def load_staged_indicators(warehouse: TableStore, now: datetime) -> None:
    """Merge valid staged indicators for active countries into the annual fact table."""
    validated_df = validate_indicators(staging.read_staged_indicators(warehouse))
    facts = build_annual_facts(validated_df, warehouse.read(COUNTRIES))
    rejected_df = validated_df.filter("reason IS NOT NULL")
    run_in_parallel(
        warehouse.spark,
        lambda: merge_facts(warehouse, ANNUAL_FACT, facts, now),
        lambda: staging.quarantine_rejects(
            warehouse, INDICATOR_QUARANTINE, rejected_df
        ),
    )


def load_indicators(warehouse: TableStore, delivery: TableStore, now: datetime) -> None:
    """Reload both annual CSV files into staging and merge them into the annual fact table."""
    staging.stage_indicators(warehouse, delivery)
    load_staged_indicators(warehouse, now)
