"""Dry run of a refresh. Merges keep no history, and the run log only counts inserted rows."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from hazemart.functions.times import collect_distinct_dates
from hazemart.operators.indicators import build_annual_facts, validate_indicators
from hazemart.operators.merge import changed_rows
from hazemart.operators.readings import flatten_measurements, parse_measurements
from hazemart.operators.stations import deduplicate_locations, parse_locations
from hazemart.operators.weather import deduplicate_weather, extract_valid_weather
from hazemart.plans import dimensions, staging
from hazemart.plans.loads import prepare_hourly_fact_batch
from hazemart.plans.warehouse_setup import import_tables
from hazemart.plans.writes import with_insert_timestamp
from hazemart.session import run_in_parallel
from hazemart.sources.scratch import materialize, create_scratch_folder
from hazemart.sources.store import TableStore
from hazemart.tables import (
    ANNUAL_FACT,
    AUDIT_COLUMN,
    COUNTRIES,
    HOURLY_FACT,
    LOCATION_RESPONSES,
    MEASUREMENT_RESPONSES,
    POLLUTANTS,
    STATIONS,
    WEATHER_CLASSES,
    WEATHER_HOURS,
    WEATHER_RESPONSES,
    Table,
)


def preview_refresh(
    warehouse: TableStore,
    delivery: TableStore,
    now: datetime,
    indicators: TableStore | None = None,
) -> DataFrame:
    """Return one row per country, station and fact that a refresh would insert or update.

    The warehouse is not modified. The regular loads run against a scratch copy of the dimensions to
    assign surrogate keys, then the batches are compared with the stored facts using the merge logic.
    """
    spark = warehouse.spark
    scratch = TableStore(spark, create_scratch_folder(spark, "preview"))
    dimension_tables = (COUNTRIES, STATIONS, POLLUTANTS, WEATHER_CLASSES)
    import_tables(
        scratch,
        warehouse,
        [table for table in dimension_tables if warehouse.exists(table)],
    )
    locations = deduplicate_locations(
        parse_locations(delivery.read_spread(LOCATION_RESPONSES)), now
    )
    run_in_parallel(
        spark,
        lambda: dimensions.load_stations(scratch, materialize(locations, "stations")),
        lambda: staging.stage_indicators(scratch, indicators or delivery),
    )
    countries = scratch.read(COUNTRIES)
    stations = scratch.read(STATIONS)
    parsed = parse_measurements(delivery.read_spread(MEASUREMENT_RESPONSES))
    readings = materialize(flatten_measurements(parsed, stations), "readings")
    days = collect_distinct_dates(readings, "date_heure_utc")
    incoming_weather = extract_valid_weather(delivery.read_spread(WEATHER_RESPONSES))
    weather = deduplicate_weather(
        warehouse.read_periods(WEATHER_HOURS, days).unionByName(incoming_weather)
    )
    hourly_facts = prepare_hourly_fact_batch(
        scratch, readings, materialize(weather, "weather")
    )
    annual_facts = build_annual_facts(
        validate_indicators(staging.read_staged_indicators(scratch)), countries
    )

    def find_dimension_changes(dimension: Table) -> DataFrame:
        stored = warehouse.read_or_empty(dimension)
        return changed_rows(stored, scratch.read(dimension), dimension.key)

    def find_fact_changes(fact: Table, df: DataFrame) -> DataFrame:
        batch = materialize(with_insert_timestamp(fact, df, now), "batch")
        return changed_rows(
            warehouse.read_periods(fact, days), batch, fact.key, [AUDIT_COLUMN]
        )

    hourly_changes = find_fact_changes(HOURLY_FACT, hourly_facts).join(
        stations, "id_station"
    )
    hourly_changes = hourly_changes.join(scratch.read(POLLUTANTS), "id_polluant")
    annual_changes = find_fact_changes(ANNUAL_FACT, annual_facts).join(
        countries, "id_pays"
    )
    year_start = "make_date(annee, 1, 1)"
    formatted_changes = [
        _format_changes(COUNTRIES, find_dimension_changes(COUNTRIES), "pays_code"),
        _format_changes(STATIONS, find_dimension_changes(STATIONS), "station_code"),
        _format_changes(
            HOURLY_FACT,
            hourly_changes,
            "station_code",
            "parameter_code",
            "date_heure_utc",
            "valeur",
        ),
        _format_changes(
            ANNUAL_FACT,
            annual_changes,
            "pays_code",
            "indicator_code",
            year_start,
            "indicator_valeur",
        ),
    ]
    return reduce(DataFrame.union, formatted_changes)


def _format_changes(
    table: Table,
    changes: DataFrame,
    owner_column: str,
    series_expr: str = "NULL",
    period_expr: str = "NULL",
    value_column: str | None = None,
) -> DataFrame:
    changed_columns_sql = ", ".join(
        f"if({c} <=> before.{c}, NULL, '{c}')" for c in sorted(table.columns)
    )
    old_value, new_value = (
        (f"before.{value_column}", value_column) if value_column else ("NULL", "NULL")
    )
    return changes.selectExpr(
        f"'{table.name}' AS table_name",
        f"{owner_column} AS owner_code",
        f"CAST({series_expr} AS string) AS series_code",
        f"CAST({period_expr} AS timestamp_ntz) AS period_utc",
        "if(is_new, 'insert', 'update') AS change",
        f"if(is_new, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        f"CAST({old_value} AS decimal(14,6)) AS old_value",
        f"CAST({new_value} AS decimal(14,6)) AS new_value",
    )
