"""Pre-load and post-load monitoring and data quality reports."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.functions.times import timestamp_literal
from hazemart.operators import refresh_log, views
from hazemart.operators.constraints import null_count_sql, violations
from hazemart.operators.weather import extract_weather_timestamps
from hazemart.session import run_in_parallel
from hazemart.sources.scratch import new_work_path
from hazemart.sources.store import TableStore
from hazemart.tables import (
    ANNUAL_FACT,
    COUNTRIES,
    FACTS,
    HOURLY_FACT,
    POLLUTANTS,
    READING_COLUMNS,
    READINGS,
    REFRESH_LOG,
    STATIONS,
    WEATHER_CLASSES,
    WEATHER_RESPONSES,
)

# Lookback window for recent inserts. The default snapshot time falls just after a load.
RECENT_INSERT_WINDOW = timedelta(minutes=15)
DEFAULT_SNAPSHOT_TIME = datetime(2024, 12, 31, 2, 15)


def list_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the countries ordered by code, with their continent and active-station flag."""
    return (
        TableStore(spark, folder).read(COUNTRIES).drop("id_pays").orderBy("pays_code")
    )


def recent_refreshes(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the latest refresh runs with the number of rows each added."""
    return refresh_log.get_recent_runs(
        views.refresh_status(TableStore(spark, folder)), count
    )


def latest_running_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest incremental run that is still in progress, if any."""
    return refresh_log.get_latest_active_run(
        TableStore(spark, folder).read(REFRESH_LOG)
    )


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged row count and time range per station, including unknown stations."""
    readings_df = TableStore(spark, folder).read(READINGS)
    return readings_df.groupBy("station_code").agg(
        F.expr("count(*) AS measurement_rows"),
        F.expr("min(date_heure_utc) AS first_measurement_utc"),
        F.expr("max(date_heure_utc) AS latest_measurement_utc"),
    )


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time ranges covered by each station's staged readings and staged weather."""
    store = TableStore(spark, folder)
    reading_coverage_df = (
        store.read(READINGS)
        .groupBy("station_code")
        .agg(
            F.expr("count(DISTINCT date_heure_utc) AS pollution_rows"),
            F.expr("min(date_heure_utc) AS pollution_min_utc"),
            F.expr("max(date_heure_utc) AS pollution_max_utc"),
        )
    )
    weather_coverage_df = (
        extract_weather_timestamps(store.read_spread(WEATHER_RESPONSES))
        .groupBy("station_code")
        .agg(
            F.expr("min(bucket_utc) AS weather_min_utc"),
            F.expr("max(bucket_utc) AS weather_max_utc"),
        )
    )
    return (
        store.read(STATIONS)
        .select("station_code")
        .join(reading_coverage_df, "station_code", "left")
        .join(weather_coverage_df, "station_code", "left")
        .fillna({"pollution_rows": 0})
    )


def validation_report(
    spark: SparkSession, folder: str, report_folder: str | None = None
) -> DataFrame:
    """Write the post-load validation report, and return its row count and null count checks.

    Three Parquet tables, ``checks``, ``countries`` and ``station_coverage``, are written to
    ``report_folder``, which must be new. It defaults to a folder on shared storage.
    """
    store = TableStore(spark, folder)
    report_path = report_folder or new_work_path(spark, "validation")
    metrics_by_table = {
        table: {table.name: "count(*)"} for table in (COUNTRIES, STATIONS, *FACTS)
    }
    for table in (*FACTS, READINGS):
        metrics_by_table.setdefault(table, {})[f"{table.name}_null_cells"] = (
            null_count_sql(table)
        )
    check_dfs = [
        store.read(table)
        .selectExpr(
            *[f"{metric_sql} AS {name}" for name, metric_sql in metrics.items()]
        )
        .unpivot([], list(metrics), "check_name", "result")
        for table, metrics in metrics_by_table.items()
    ]
    sections = {
        "checks": reduce(DataFrame.union, check_dfs),
        "countries": list_countries(spark, folder),
        "station_coverage": station_coverage(spark, folder).orderBy("station_code"),
    }
    run_in_parallel(
        spark,
        *[
            partial(df.write.parquet, f"{report_path}/{name}")
            for name, df in sections.items()
        ],
    )
    return spark.read.schema(sections["checks"].schema).parquet(f"{report_path}/checks")


def refresh_snapshot(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_SNAPSHOT_TIME
) -> DataFrame:
    """Return one row of fact, staging and insert metrics to compare before and after a refresh."""
    store = TableStore(spark, folder)
    is_recent = F.col("inserted_at_utc") >= timestamp_literal(
        now - RECENT_INSERT_WINDOW
    )
    return spark.sql(
        """SELECT
            count(*) AS pollution_fact_rows,
            (SELECT count(*) FROM {annual}) AS annual_indicator_rows,
            (SELECT count(*) FROM {readings}) AS staging_pollution_rows,
            (SELECT count(*) FROM {weather}) AS staging_weather_rows,
            max(inserted_at_utc) AS latest_pollution_inserted_at_utc,
            (SELECT max(inserted_at_utc) FROM {annual}) AS latest_indicator_inserted_at_utc,
            count_if(is_recent) AS rows_inserted_last_15_minutes
        FROM {hourly}""",
        hourly=store.read(HOURLY_FACT).withColumn("is_recent", is_recent),
        annual=store.read(ANNUAL_FACT),
        readings=store.read(READINGS),
        weather=store.read(WEATHER_RESPONSES),
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report not-null, length, uniqueness and foreign key violations per table."""
    store = TableStore(spark, folder)
    constraints = {
        STATIONS: (["location_id"], {"id_pays": COUNTRIES}),
        HOURLY_FACT: (
            HOURLY_FACT.key,
            {
                "id_station": STATIONS,
                "id_polluant": POLLUTANTS,
                "id_meteo_classe": WEATHER_CLASSES,
            },
        ),
        ANNUAL_FACT: (ANNUAL_FACT.key, {"id_pays": COUNTRIES}),
        READINGS: (list(READING_COLUMNS), {"station_code": STATIONS}),
    }
    violation_dfs = []
    for table, (unique_key, foreign_keys) in constraints.items():
        reference_dfs = {
            column: store.read(parent) for column, parent in foreign_keys.items()
        }
        violation_dfs.append(
            violations(table, store.read(table), unique_key, reference_dfs)
        )
    return reduce(DataFrame.union, violation_dfs)
