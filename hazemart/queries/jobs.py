"""Entry points for load, rebuild, refresh and maintenance jobs, run in scratch warehouses."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.functions.times import timestamp_literal
from hazemart.operators import views
from hazemart.plans import catalog, loads, maintenance, refresh
from hazemart.plans.preview import preview_refresh
from hazemart.plans.warehouse_setup import import_tables
from hazemart.queries.rehearsal import AS_OF, create_scratch_store
from hazemart.session import persisted
from hazemart.sources.scratch import materialize
from hazemart.sources.store import TableStore
from hazemart.tables import (
    ANNUAL_FACT,
    COUNTRIES,
    HOURLY_FACT,
    POLLUTANTS,
    READINGS,
    REFRESH_LOG,
    STATIONS,
    WEATHER_CLASSES,
    Table,
)

HOURLY_STAR_TABLES = (HOURLY_FACT, STATIONS, POLLUTANTS, WEATHER_CLASSES)
STORED_WAREHOUSE_TABLES = (*HOURLY_STAR_TABLES, COUNTRIES, ANNUAL_FACT, REFRESH_LOG)
# The column summed for each published view, as a control total of the data visible to clients.
VIEW_TOTAL_COLUMNS = {
    "vw_active_station_countries": "active_station_count",
    "vw_pollution_annuelle_station": "nb_depassements",
    "vw_air_indicators_active_countries": "indicator_valeur",
    "vw_correlation_sante_pollution": "station_pm25_nb_mesures",
    "vw_etl_refresh_status": "pollution_rows_added",
}


def full_rebuild(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Rebuild all dimensions and facts from the landed data, and return the annual station view."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "rebuild", REFRESH_LOG)
    refresh.full_rebuild(warehouse, source, now)
    return views.annual_station_pollution(warehouse)


def incremental_refresh(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the daily refresh on a copy of the warehouse, and return the updated refresh log."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "refresh", *STORED_WAREHOUSE_TABLES)
    refresh.incremental_refresh(warehouse, source, now)
    return views.refresh_status(warehouse)


def refresh_preview(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Dry-run a refresh to preview the countries, stations and facts it would insert or update."""
    store = TableStore(spark, folder)
    return preview_refresh(store, store, now)


def durable_views(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Return each view's row count and control total, queried from a new session at each stage.

    The stages are publishing the views, an incremental refresh and deactivating stale stations.
    """
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "views")
    import_tables(warehouse, source, STORED_WAREHOUSE_TABLES)
    stages = {
        "published": lambda: catalog.publish_views(warehouse),
        "refreshed": lambda: refresh.incremental_refresh(warehouse, source, now),
        "retired": lambda: maintenance.deactivate_stale_stations(warehouse, now),
    }
    snapshot_files = []
    for stage, run_stage in stages.items():
        run_stage()
        client_session = spark.newSession()
        client_session.catalog.setCurrentDatabase(warehouse.database)
        stats_queries = [
            f"""SELECT '{stage}' AS stage, '{view}' AS view_name, count(*) AS row_count,
                coalesce(sum(CAST({column} AS decimal(38,6))), 0) AS total FROM {view}"""
            for view, column in VIEW_TOTAL_COLUMNS.items()
        ]
        snapshot_files += materialize(
            client_session.sql(" UNION ALL ".join(stats_queries)), "view-sizes"
        ).inputFiles()
    return spark.read.parquet(*snapshot_files)


def pollution_load(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Load stations, readings and weather from raw responses, and return the hourly fact table."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(
        source, "pollution", COUNTRIES, *HOURLY_STAR_TABLES
    )
    loads.load_pollution(warehouse, source, now)
    return views.denormalize_hourly_fact(warehouse)


def hourly_fact_upsert(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the typed readings into the hourly fact table, and return it denormalized."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "hourly-fact", *HOURLY_STAR_TABLES)
    with persisted(loads.read_delivery_weather(source)) as weather_df:
        loads.load_hourly_facts(warehouse, source.read(READINGS), weather_df, now)
    return views.denormalize_hourly_fact(warehouse)


def weather_load(spark: SparkSession, folder: str) -> DataFrame:
    """Restage all weather, and return the prepopulated weather classes with position counts."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "weather")
    class_counts_df = loads.load_weather(warehouse, source)
    classes_df = warehouse.read(WEATHER_CLASSES).join(
        class_counts_df, list(WEATHER_CLASSES.key)
    )
    return classes_df.select(*WEATHER_CLASSES.columns, "positions")


def indicator_load(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Load both annual CSV files for active countries, and return the merged annual fact table."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "indicators", COUNTRIES, ANNUAL_FACT)
    loads.load_indicators(warehouse, source, now)
    facts_df = warehouse.read(ANNUAL_FACT).join(warehouse.read(COUNTRIES), "id_pays")
    return facts_df.select("pays_code", *ANNUAL_FACT.columns).drop("id_pays")


def refresh_log_open(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Start a run with the current row counts of both fact tables, and return the refresh log."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "log", REFRESH_LOG)
    refresh.start_run(warehouse, refresh.count_fact_rows(source), now)
    return warehouse.read(REFRESH_LOG)


def refresh_log_close(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Finish the latest active incremental run with the current row counts, and return the log."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "log", REFRESH_LOG)
    refresh.finish_latest_run(warehouse, refresh.count_fact_rows(source), now)
    return warehouse.read(REFRESH_LOG)


def drop_unused_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Export five tables without the columns that no report reads, and profile the copies."""
    source = TableStore(spark, folder)
    export_store = create_scratch_store(source, "export")
    maintenance.export_slim_tables(source, export_store)

    def profile_table(table: Table) -> DataFrame:
        exported_df = spark.read.parquet(export_store.path(table))
        column_stats_sql = ", ".join(
            f"('{name}' AS column_name, {position} AS column_no, count(`{name}`) AS filled_cells)"
            for position, name in enumerate(exported_df.columns, start=1)
        )
        stats_df = exported_df.selectExpr(f"array({column_stats_sql}) AS columns")
        return stats_df.selectExpr(f"'{table.name}' AS table_name", "inline(columns)")

    return reduce(DataFrame.union, map(profile_table, maintenance.UNUSED_COLUMNS))


def retire_stale_stations(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Deactivate stale stations and their countries, and return the old and new active flags."""
    source = TableStore(spark, folder)
    warehouse = create_scratch_store(source, "retirement", COUNTRIES, STATIONS)
    maintenance.deactivate_stale_stations(warehouse, now)
    previous_flags_df = source.read(STATIONS).selectExpr(
        "id_station", "is_active AS was_active"
    )
    return (
        warehouse.read(STATIONS)
        .join(previous_flags_df, "id_station")
        .join(warehouse.read(COUNTRIES), "id_pays", "left")
        .select(
            "station_code",
            "pays_code",
            "was_active",
            "is_active",
            F.datediff(timestamp_literal(now), "datetime_last_utc").alias(
                "days_silent"
            ),
            F.col("source_active_station").alias("country_active"),
        )
    )
