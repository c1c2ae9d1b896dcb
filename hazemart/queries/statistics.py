"""Correlations, regressions, approximate aggregates and machine learning models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.functions.times import HOUR, truncate_to_hour, interval_literal
from hazemart.models import forecast
from hazemart.models.clusters import k_means
from hazemart.models.profiles import (
    CLUSTER_PROFILES,
    HOURS_PER_DAY,
    build_daily_profiles,
)
from hazemart.models.regression import fit_least_squares
from hazemart.operators import views
from hazemart.operators.indicators import DEATH_RATE, EXPOSURE
from hazemart.operators.merge import deduplicate_by_key
from hazemart.operators.readings import IS_COMPLETE
from hazemart.operators.request_windows import SERIES_KEY
from hazemart.operators.star import SERIES_ID_COLUMNS, Star
from hazemart.sources.scratch import materialize, new_work_path
from hazemart.sources.store import TableStore
from hazemart.tables import COUNTRIES, POLLUTANTS, READINGS, STATIONS

WEATHER_FACTORS = {
    "temperature": "temperature_c",
    "humidity": "humidite_relative_pct",
    "wind": "vitesse_vent_10m_ms",
    "rain": "precipitation_mm",
}

# These give a 0.1% rank error on percentiles and a 0.8% standard error on distinct counts.
PERCENTILE_ACCURACY = 1000
SKETCH_BITS = 14


def weather_pollution_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each pollutant with temperature, humidity, wind and rain at each station."""
    star = Star(TableStore(spark, folder), STATIONS, POLLUTANTS)
    correlations = {
        f"corr_{name}": _pearson_corr_sql("valeur", column)
        for name, column in WEATHER_FACTORS.items()
    }
    series_stats_df = star.facts.groupBy(*SERIES_ID_COLUMNS).agg(
        F.expr("count(*) AS fact_rows"),
        *[F.expr(f"{corr_sql} AS {name}") for name, corr_sql in correlations.items()],
    )
    return star.label(series_stats_df).select(*SERIES_KEY, "fact_rows", *correlations)


def exposure_mortality_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate death rate with PM2.5 exposure across active countries for each year."""
    indicator_pairs_df = (
        views.active_country_indicators(TableStore(spark, folder))
        .groupBy("pays_code", "annee")
        .agg(
            F.expr(
                f"max(if(indicator_code = '{EXPOSURE.code}', indicator_valeur, NULL)) AS x"
            ),
            F.expr(
                f"max(if(indicator_code = '{DEATH_RATE.code}', indicator_valeur, NULL)) AS y"
            ),
        )
        .dropna()
    )
    return indicator_pairs_df.groupBy("annee").agg(
        F.expr("count(*) AS countries"),
        F.expr(f"{_pearson_corr_sql('x', 'y')} AS correlation"),
        F.expr("if(min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL) AS slope"),
    )


def weather_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of each pollutant's value on temperature, humidity, wind and rain."""
    facts_df = Star(TableStore(spark, folder), POLLUTANTS).details()
    result_columns = ["intercept", *[f"coef_{name}" for name in WEATHER_FACTORS], "r2"]
    fits_df = fit_least_squares(
        facts_df, ["parameter_code"], list(WEATHER_FACTORS.values()), "valeur"
    )
    return fits_df.selectExpr(
        "parameter_code",
        "row_count AS fact_rows",
        *[f"fit[{index}] AS {name}" for index, name in enumerate(result_columns)],
    )


def approx_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 98th percentiles per country, year and pollutant.

    Each task reduces its facts to mergeable quantile summaries, avoiding a full sort of any group.
    """
    quantiles_sql = (
        f"percentile_approx(valeur, array(0.5, 0.9, 0.98), {PERCENTILE_ACCURACY})"
    )
    return (
        Star(TableStore(spark, folder), STATIONS, COUNTRIES, POLLUTANTS)
        .details()
        .groupBy(
            "pays_code",
            F.expr("smallint(year(date_heure_utc)) AS annee"),
            "parameter_code",
        )
        .agg(F.expr("count(*) AS fact_rows"), F.expr(f"{quantiles_sql} AS q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p98")
    )


def approx_network_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct stations, sensors and station-hours per day, per month and overall.

    HyperLogLog sketches of the readings are built once per day and unioned for longer periods.
    """
    sketch_keys = {
        "stations": F.xxhash64("station_code"),
        "sensors": F.col("sensor_id"),
        "station_hours": F.xxhash64("station_code", truncate_to_hour("date_heure_utc")),
    }
    daily_sketches_df = (
        TableStore(spark, folder)
        .read(READINGS)
        .filter(IS_COMPLETE)
        .groupBy(F.to_date("date_heure_utc").alias("day"))
        .agg(
            F.expr("count(*) AS row_count"),
            *[
                F.hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ],
        )
    )
    return (
        daily_sketches_df.selectExpr(
            "*", "explode(array(string(day), left(string(day), 7), 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            *[
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in sketch_keys
            ],
        )
    )


def exceedance_forecast(
    spark: SparkSession,
    folder: str,
    split: datetime = datetime(2024, 1, 1),
    model_folder: str | None = None,
) -> DataFrame:
    """Train the next-hour forecast on the hours before ``split`` and score the remaining hours.

    The model is saved to ``model_folder``, which defaults to a new folder on shared storage.
    """
    model_store = TableStore(spark, model_folder or new_work_path(spark, "forecast"))
    warehouse = TableStore(spark, folder)
    train_df = forecast.examples(
        forecast.build_hourly_features(warehouse, before=split)
    )
    model_store.replace(forecast.MODEL_TABLE, forecast.train(train_df))
    test_df = forecast.examples(forecast.build_hourly_features(warehouse, since=split))
    return forecast.score(test_df, model_store.read(forecast.MODEL_TABLE))


def next_hour_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each series' exceedance probability for the hour after its latest fact."""
    features_df = forecast.build_hourly_features(TableStore(spark, folder))
    model_df = materialize(forecast.train(forecast.examples(features_df)), "forecast")
    latest_df = deduplicate_by_key(
        features_df.select(*SERIES_KEY, "date_heure_utc", "situation"),
        SERIES_KEY,
        ["date_heure_utc"],
    )
    next_hour = (F.col("date_heure_utc") + interval_literal(HOUR)).alias("forecast_utc")
    return forecast.score(
        latest_df.select(*SERIES_KEY, next_hour, "situation.*"), model_df
    )


def station_profile_clusters(
    spark: SparkSession, folder: str, clusters: int = 4, model_folder: str | None = None
) -> DataFrame:
    """Cluster stations by daily PM2.5 profile (e.g. traffic peaks, evening peak or flat).

    The centroids are saved to ``model_folder``, which defaults to a new folder on shared storage.
    """
    profiles_df = materialize(
        build_daily_profiles(TableStore(spark, folder)), "profiles"
    )
    assignments_df, centroids_df = k_means(
        profiles_df, "profile", HOURS_PER_DAY, clusters
    )
    model_store = TableStore(spark, model_folder or new_work_path(spark, "clusters"))
    model_store.replace(CLUSTER_PROFILES, centroids_df)
    return assignments_df.select("station_code", "peak_hour", "cluster_no", "distance")


def _pearson_corr_sql(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation, which is null if either column is constant.

    The check for a constant column compares exact values rather than floating-point variances.
    """
    return f"""if(min({x}) < max({x}) AND min({y}) < max({y}),
        covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y})), NULL)"""
