"""Load the five dimension tables. These loads never delete rows or change surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.pollutants import POLLUTANT_CATALOG
from hazemart.functions.times import calendar_attributes
from hazemart.operators.constraints import (
    find_length_violations,
    find_unique_violations,
)
from hazemart.operators.facts import with_member_id
from hazemart.operators.stations import extract_countries, country_name_conflicts
from hazemart.plans.writes import append_new_rows, upsert_dimension
from hazemart.session import run_in_parallel
from hazemart.sources.store import TableStore
from hazemart.tables import (
    COUNTRIES,
    COUNTRY_NAME_CONFLICTS,
    HOURS,
    POLLUTANTS,
    RULE_VIOLATIONS,
    STATIONS,
    WEATHER_CLASSES,
)


def load_countries(warehouse: TableStore, stations: DataFrame) -> None:
    """Upsert the countries of active stations, and report name conflicts and rule violations."""
    _merge_countries(warehouse, stations)
    _report_rule_violations(warehouse)


def load_stations(warehouse: TableStore, stations: DataFrame) -> None:
    """Upsert countries, then active stations, and report name conflicts and rule violations.

    An existing station that has stopped reporting is excluded from the batch, so it stays active
    until :func:`hazemart.plans.maintenance.deactivate_stale_stations` runs.
    """
    _merge_countries(warehouse, stations)
    batch_df = with_member_id(
        stations.filter("is_active"), warehouse.read(COUNTRIES), COUNTRIES
    )
    upsert_dimension(warehouse, STATIONS, batch_df)
    _report_rule_violations(warehouse)


def load_pollutants(warehouse: TableStore) -> None:
    """Upsert the catalog of tracked pollutants."""
    catalog_df = warehouse.spark.sql(f"VALUES {', '.join(map(str, POLLUTANT_CATALOG))}")
    upsert_dimension(
        warehouse,
        POLLUTANTS,
        catalog_df.toDF("parameter_code", "parameter_nom", "unite_standard"),
    )


def load_weather_classes(warehouse: TableStore, classes: DataFrame) -> None:
    """Insert the weather band combinations that are not yet in the dimension."""
    upsert_dimension(warehouse, WEATHER_CLASSES, classes)


def load_hours(warehouse: TableStore, df: DataFrame) -> None:
    """Insert new ``bucket_utc`` timestamps into the hour dimension. Gaps are not filled."""
    hours_df = (
        df.select(F.col("bucket_utc").alias("date_heure_utc")).dropna().distinct()
    )
    calendar_df = hours_df.withColumns(
        calendar_attributes("date_heure_utc", HOURS.columns)
    )
    append_new_rows(warehouse, HOURS, calendar_df, HOURS.key)


def _merge_countries(warehouse: TableStore, stations: DataFrame) -> None:
    active_df = stations.filter("is_active")
    run_in_parallel(
        warehouse.spark,
        lambda: upsert_dimension(warehouse, COUNTRIES, extract_countries(active_df)),
        lambda: warehouse.replace(
            COUNTRY_NAME_CONFLICTS, country_name_conflicts(active_df)
        ),
    )


def _report_rule_violations(warehouse: TableStore) -> None:
    """Record length violations and duplicate location ids. Stored values are not truncated."""
    stations = warehouse.read_or_empty(STATIONS)
    violations_df = (
        find_length_violations(COUNTRIES, warehouse.read(COUNTRIES))
        .union(find_length_violations(STATIONS, stations))
        .union(find_unique_violations(STATIONS, stations, "location_id"))
    )
    warehouse.replace(RULE_VIOLATIONS, violations_df)
