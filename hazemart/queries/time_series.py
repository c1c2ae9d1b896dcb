"""Time series queries over the hourly facts of each station and pollutant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hazemart.functions.pollutants import (
    TRACKED_POLLUTANTS,
    WHO_THRESHOLDS,
    lookup_by_pollutant,
)
from hazemart.functions.times import HOUR
from hazemart.operators.series import (
    find_runs,
    trailing_total,
    with_trailing_window,
    link_within_gap,
)
from hazemart.operators.star import SERIES_ID_COLUMNS, Selection, Star
from hazemart.sources.store import TableStore
from hazemart.tables import COUNTRIES, HOURLY_FACT, POLLUTANTS, STATIONS

# Pollutants whose guideline is a daily mean, and the minimum hours of data for a valid daily mean.
DAILY_GUIDELINE_POLLUTANTS = ("pm25", "pm10", "no2")
MIN_HOURS_PER_DAY = 18

OZONE_WINDOW_HOURS = 8
DEFAULT_WINDOW_HOURS = 24


def daily_exceedance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count days whose daily mean exceeds the WHO threshold, per station, year and pollutant."""
    selection = Selection(parameter_code=DAILY_GUIDELINE_POLLUTANTS)
    star = Star(TableStore(spark, folder), STATIONS, POLLUTANTS, selection=selection)
    is_valid = f"facts >= {MIN_HOURS_PER_DAY}"
    return (
        star.subtotals(["annee", "date_locale"])
        .withColumn("threshold", lookup_by_pollutant(WHO_THRESHOLDS))
        .groupBy("station_code", "annee", "parameter_code")
        .agg(
            F.expr("count(*) AS days_observed"),
            F.expr(f"count_if({is_valid}) AS days_valid"),
            F.expr(
                f"count_if({is_valid} AND value_sum > threshold * facts) AS days_exceeded"
            ),
            F.expr(
                f"max(if({is_valid}, double(value_sum) / facts, NULL)) AS worst_daily_mean"
            ),
        )
    )


def rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fact's trailing mean over 8 hours for ozone and 24 hours for other pollutants.

    The window is time-based rather than row-based, so gaps do not pull in older rows.
    """
    warehouse = TableStore(spark, folder)
    window_duration = DEFAULT_WINDOW_HOURS * HOUR

    def build_aggregates(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "total": trailing_total(F.sum("valeur"), window_spec, window_duration),
            "hours_present": trailing_total(F.count("*"), window_spec, window_duration),
        }

    span_expr = f"if(parameter_code = 'o3', {OZONE_WINDOW_HOURS}, {DEFAULT_WINDOW_HOURS}) AS span_hours"
    facts_df = Star(warehouse, POLLUTANTS).details()
    facts_df = facts_df.selectExpr(
        *SERIES_ID_COLUMNS, "date_heure_utc", "parameter_code", "valeur", span_expr
    )
    # Scale ozone timestamps by the ratio of the window sizes so all series share one window frame.
    time_scale = F.expr(f"{DEFAULT_WINDOW_HOURS} div span_hours")
    windowed_df = with_trailing_window(
        facts_df,
        SERIES_ID_COLUMNS,
        "date_heure_utc",
        window_duration,
        build_aggregates,
        pace=time_scale,
    )
    return windowed_df.join(warehouse.read(STATIONS), "id_station").selectExpr(
        "station_code",
        "date_heure_utc",
        "parameter_code",
        "span_hours",
        "hours_present",
        "double(total) / hours_present AS rolling_mean",
    )


def exceedance_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive hours above the WHO threshold, with their duration and peak."""
    star = Star(TableStore(spark, folder), STATIONS, POLLUTANTS)
    exceedances_df = star.facts.filter("seuil_oms_depasse").selectExpr(
        *SERIES_ID_COLUMNS,
        "date_heure_utc",
        "valeur AS total",
        "struct(-valeur AS negated, date_heure_utc AS time) AS peak",
    )
    aggregations = {"total": "sum", "peak": "min"}
    episodes_df = find_runs(
        exceedances_df,
        SERIES_ID_COLUMNS,
        "date_heure_utc",
        link_within_gap(HOUR),
        aggregations,
    )
    return star.label(episodes_df).selectExpr(
        "station_code",
        "parameter_code",
        "start_utc",
        "end_utc",
        "points AS hours",
        "-peak.negated AS peak_value",
        "peak.time AS peak_utc",
        "double(total) / points AS mean_value",
    )


def local_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average each country's pollutants by station-local hour, split by weekday and weekend."""
    star = Star(TableStore(spark, folder), STATIONS, COUNTRIES, POLLUTANTS)
    return (
        star.label_locally(star.facts)
        .selectExpr(
            "*",
            "weekday(local_time) >= 5 AS is_weekend",
            "hour(local_time) AS local_hour",
        )
        .groupBy("pays_code", "parameter_code", "is_weekend", "local_hour")
        .agg(
            F.expr("count(*) AS fact_rows"),
            F.expr("double(sum(valeur)) / count(*) AS mean_value"),
        )
    )


def dominant_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot pollutant values per station and hour, and find the pollutant with the highest AQI."""
    warehouse = TableStore(spark, folder)
    pivot_exprs = [
        f"max(if(parameter_code = '{code}', valeur, NULL)) AS value_{code}"
        for code in TRACKED_POLLUTANTS
    ]
    # Rank the few pollutant codes so AQI and code pack into one integer, avoiding a sort of the facts.
    code_rank = F.dense_rank().over(Window.orderBy(F.desc("parameter_code")))
    pollutants_df = warehouse.read(POLLUTANTS).withColumn("code_rank", code_rank)
    return (
        warehouse.read(HOURLY_FACT)
        .join(pollutants_df, "id_polluant")
        .groupBy("id_station", "date_heure_utc")
        .agg(
            F.expr("count(*) AS pollutants"),
            F.expr("max(indice_aqi) AS overall_aqi"),
            F.expr(
                f"pmod(max(indice_aqi * {2**32} + code_rank), {2**32}) AS code_rank"
            ),
            F.expr("bool_or(seuil_oms_depasse) AS any_exceeded"),
            *map(F.expr, pivot_exprs),
        )
        .join(
            pollutants_df.select("code_rank", "parameter_code").distinct(), "code_rank"
        )
        .join(warehouse.read(STATIONS), "id_station")
        .selectExpr(
            "station_code",
            "date_heure_utc",
            "pollutants",
            "overall_aqi",
            "parameter_code AS dominant_code",
            "any_exceeded",
            *(f"value_{code}" for code in TRACKED_POLLUTANTS),
        )
    )
