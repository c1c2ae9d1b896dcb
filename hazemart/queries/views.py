"""Queries that return individual warehouse views or publish them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazemart.operators import views
from hazemart.operators.refresh_log import with_recency_rank
from hazemart.operators.star import NO_FILTER, Selection
from hazemart.plans import catalog
from hazemart.sources.store import TableStore


def active_station_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active stations per country, with each country's latest report time."""
    return views.active_station_countries(TableStore(spark, folder))


def annual_station_pollution(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return the main view: annual level, AQI, exceedances and weather per station and pollutant."""
    return views.annual_station_pollution(TableStore(spark, folder), selection)


def active_country_indicators(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return annual exposure and death rates for countries with active stations."""
    return views.active_country_indicators(TableStore(spark, folder), selection)


def country_year_pm25(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return station PM2.5 per country and year, including monitored years without PM2.5 data."""
    return views.country_year_pm25(TableStore(spark, folder), selection).drop("id_pays")


def station_vs_country_pm25(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Compare measured PM2.5 with the country's published exposure for the same year."""
    return views.station_vs_country_pm25(TableStore(spark, folder), selection)


def refresh_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return every refresh run with its inserted row counts, ranked by recency."""
    return with_recency_rank(views.refresh_status(TableStore(spark, folder)))


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables and the five views, then query each view's row and column counts."""
    catalog.publish_views(TableStore(spark, folder))
    count_queries = [
        f"""SELECT '{name}' AS view_name, count(*) AS row_count,
            {len(spark.table(name).columns)} AS column_count FROM {name}"""
        for name in catalog.VIEWS
    ]
    return spark.sql(" UNION ALL ".join(count_queries))
