"""The data behind the dashboards. Every card takes the dashboard's filters.

In every mean each fact weighs the same, and negative values count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazemart.operators import views
from hazemart.operators.indicators import DEATH_RATE, EXPOSURE
from hazemart.operators.star import (
    NO_FILTER,
    EXACT_MEAN_AQI,
    EXACT_MEAN_VALUE,
    EXCEEDANCE_RATE,
    EXCEEDANCES,
    FACT_ROWS,
    LATEST_INSERT_TIME,
    MEAN_AQI,
    MEAN_HUMIDITY,
    MEAN_TEMPERATURE,
    MEAN_VALUE,
    STATION_COUNT,
    VALUE_SUM,
    Selection,
    Star,
)
from hazemart.queries.views import station_vs_country_pm25
from hazemart.sources.store import TableStore
from hazemart.tables import (
    COUNTRIES,
    POLLUTANTS,
    STATIONS,
    WEATHER_BANDS,
    WEATHER_CLASSES,
    Table,
)

RECENT_EURASIAN_PM25 = Selection(
    continent=("Asia", "Europe"), annee=(2023, 2024), parameter_code=("pm25",)
)
DASHBOARDS = {
    "region": Selection(
        continent=("Asia", "Europe"), annee=(2019, 2024), parameter_code=("pm25",)
    ),
    "city": Selection(ville=("Velmora", "Unknown")),
}

_LEVEL_MEASURES = {
    "fact_rows": FACT_ROWS,
    "mean_value": MEAN_VALUE,
    "mean_aqi": MEAN_AQI,
}
_EXCEEDANCE_MEASURES = {
    "fact_rows": FACT_ROWS,
    "exceedances": EXCEEDANCES,
    "exceedance_rate": EXCEEDANCE_RATE,
}


def filtered_star_extract(
    spark: SparkSession, folder: str, selection: Selection = RECENT_EURASIAN_PM25
) -> DataFrame:
    """The detail rows behind a selection of places, years and pollutants."""
    star = _build_star_query(spark, folder, selection, STATIONS, COUNTRIES, POLLUTANTS)
    return star.details().selectExpr(
        "continent",
        "pays_code",
        "pays_nom",
        "ville",
        "station_code",
        "station_nom",
        "date_heure_utc",
        "smallint(year(date_heure_utc)) AS annee",
        "parameter_code",
        "valeur",
        "unite",
        "indice_aqi",
        "seuil_oms_depasse",
        "temperature_c",
        "humidite_relative_pct",
        "inserted_at_utc",
    )


def coverage_kpis(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """The headline cards: active countries, active stations, stored facts and the last insert."""
    star = _build_star_query(spark, folder, selection)
    return spark.sql(
        """SELECT
            (SELECT count_if(source_active_station) FROM {countries}) AS active_countries,
            (SELECT count_if(is_active) FROM {stations}) AS active_stations,
            count(*) AS fact_rows,
            max(inserted_at_utc) AS latest_inserted_at_utc
        FROM {facts}""",
        countries=star.countries,
        stations=star.stations,
        facts=star.facts,
    )


def quality_kpis(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """The headline figures: facts, mean score, share above the thresholds and the last insert."""
    return _build_star_query(
        spark, folder, selection, STATIONS, COUNTRIES, POLLUTANTS
    ).summarize(
        [],
        fact_rows=FACT_ROWS,
        mean_aqi=MEAN_AQI,
        exceedance_rate=EXCEEDANCE_RATE,
        latest_inserted_at_utc=LATEST_INSERT_TIME,
    )


def station_map(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Every active station with its position, its number of facts and their mean score."""
    warehouse = TableStore(spark, folder)
    star = Star(warehouse, selection=selection)
    totals = star.facts.groupBy("id_station").agg(
        F.count("*").alias("facts"), F.avg("indice_aqi").alias("mean_aqi")
    )
    return (
        star.stations.filter("is_active")
        .join(totals, "id_station", "left")
        .join(warehouse.read(COUNTRIES), "id_pays", "left")
        .selectExpr(
            "station_code",
            "station_nom",
            "ville",
            "pays_code",
            "latitude",
            "longitude",
            "coalesce(facts, 0) AS fact_rows",
            "mean_aqi",
        )
    )


def annual_trend(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Each pollutant's mean level and score by year, with the change from the year before."""
    years = _build_star_query(spark, folder, selection, POLLUTANTS).summarize(
        ["annee", "parameter_code"], **_LEVEL_MEASURES, exact_mean=EXACT_MEAN_VALUE
    )
    change = _year_over_year_change("exact_mean", "parameter_code")
    return years.withColumn("value_change", change.cast("double")).drop("exact_mean")


def monthly_trend(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Each pollutant's mean level and score, month by month."""
    star = _build_star_query(spark, folder, selection, POLLUTANTS)
    return star.summarize(["annee", "mois", "parameter_code"], **_LEVEL_MEASURES)


def critical_stations(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER, top: int = 10
) -> DataFrame:
    """The stations with the worst mean score, ties going to the smaller code."""
    stations = _build_star_query(
        spark, folder, selection, STATIONS, COUNTRIES
    ).summarize(
        ["station_code", "station_nom", "pays_code"],
        fact_rows=FACT_ROWS,
        mean_aqi=MEAN_AQI,
        exact_mean=EXACT_MEAN_AQI,
    )
    return _rank_worst_groups(stations, top, "station_code")


def critical_cities(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER, top: int = 10
) -> DataFrame:
    """The cities with the worst mean score. Namesakes in different countries stay apart."""
    cities = _build_star_query(spark, folder, selection, STATIONS, COUNTRIES).summarize(
        ["pays_code", "ville"],
        stations=STATION_COUNT,
        fact_rows=FACT_ROWS,
        mean_aqi=MEAN_AQI,
        exact_mean=EXACT_MEAN_AQI,
    )
    return _rank_worst_groups(cities, top, "pays_code", "ville")


def continent_comparison(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Data volume, mean level and mean score per continent and pollutant."""
    star = _build_star_query(spark, folder, selection, STATIONS, COUNTRIES, POLLUTANTS)
    return star.summarize(["continent", "parameter_code"], **_LEVEL_MEASURES)


def who_exceedances(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Hours above the WHO thresholds per country and pollutant."""
    star = _build_star_query(spark, folder, selection, STATIONS, COUNTRIES, POLLUTANTS)
    return star.summarize(
        ["pays_code", "pays_nom", "parameter_code"], **_EXCEEDANCE_MEASURES
    )


def seasonal_exceedances(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Hours above the WHO thresholds per season and pollutant, all years together."""
    star = _build_star_query(spark, folder, selection, POLLUTANTS)
    return star.summarize(["saison", "parameter_code"], **_EXCEEDANCE_MEASURES)


def weather_scatter(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """The daily points of the temperature and humidity plots against pollution."""
    days = _build_star_query(spark, folder, selection, STATIONS, POLLUTANTS).summarize(
        ["station_code", "date_locale", "parameter_code"],
        hours=FACT_ROWS,
        mean_value=MEAN_VALUE,
        mean_temperature_c=MEAN_TEMPERATURE,
        mean_humidity_pct=MEAN_HUMIDITY,
    )
    return days.withColumnRenamed("date_locale", "date_utc")


def weather_class_impact(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Each pollutant's level and exceedance rate per kind of weather, and relative to its mean."""
    classes = _build_star_query(
        spark, folder, selection, POLLUTANTS, WEATHER_CLASSES
    ).summarize(
        ["parameter_code", *WEATHER_BANDS],
        **_LEVEL_MEASURES,
        exceedance_rate=EXCEEDANCE_RATE,
        total=VALUE_SUM,
    )
    pollutant = Window.partitionBy("parameter_code")
    overall = F.sum("total").over(pollutant).cast("double") / F.sum("fact_rows").over(
        pollutant
    )
    return classes.withColumn(
        "relative_level", F.try_divide("mean_value", overall)
    ).drop("total")


def exposure_trend(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Each active country's published PM2.5 exposure, with the change from the year before."""
    return (
        views.active_country_indicators(TableStore(spark, folder), selection)
        .filter(F.col("indicator_code") == EXPOSURE.code)
        .selectExpr("pays_code", "pays_nom", "annee", "indicator_valeur AS exposure")
        .withColumn("exposure_change", _year_over_year_change("exposure", "pays_code"))
    )


def death_rate_comparison(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER, year: int = 2019
) -> DataFrame:
    """Active countries ranked by their death rate from air pollution. Ties share a rank."""
    return (
        views.active_country_indicators(TableStore(spark, folder), selection)
        .filter((F.col("indicator_code") == DEATH_RATE.code) & (F.col("annee") == year))
        .selectExpr(
            "pays_code",
            "pays_nom",
            "indicator_valeur AS death_rate",
            "rank() OVER (PARTITION BY annee ORDER BY indicator_valeur DESC) AS rank_no",
        )
    )


def insert_batches(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """What each load added to the hourly fact, which shows that refreshes are incremental."""
    facts = _build_star_query(spark, folder, selection).facts
    return facts.groupBy("inserted_at_utc").agg(
        F.expr("count(*) AS fact_rows"),
        F.expr("count(DISTINCT id_station) AS stations"),
        F.expr("min(date_heure_utc) AS first_hour_utc"),
        F.expr("max(date_heure_utc) AS last_hour_utc"),
    )


def station_drilldown(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Totals from all data down through country, station and year to pollutant."""
    star = _build_star_query(spark, folder, selection, STATIONS, COUNTRIES, POLLUTANTS)
    return _drill_down(star, ["pays_code"], ["station_code"])


def city_drilldown(
    spark: SparkSession, folder: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Totals from all data down through continent, city and year to pollutant."""
    star = _build_star_query(spark, folder, selection, STATIONS, COUNTRIES, POLLUTANTS)
    return _drill_down(star, ["continent"], ["pays_code", "ville"])


def filtered_dashboard(
    spark: SparkSession, folder: str, selections: Mapping[str, Selection] = DASHBOARDS
) -> DataFrame:
    """The measures of the main cards under each named selection, one row per value.

    The ``item`` is the card row's station or else its country, if it has either.
    """
    cards = {
        coverage_kpis: ("active_countries", "active_stations", "fact_rows"),
        quality_kpis: ("mean_aqi", "exceedance_rate"),
        station_map: ("fact_rows",),
        critical_stations: ("mean_aqi",),
        station_vs_country_pm25: ("station_pm25_moyen",),
        exposure_trend: ("exposure",),
        death_rate_comparison: ("death_rate", "rank_no"),
    }

    def values(name: str, card: Callable[..., DataFrame]) -> DataFrame:
        rows = card(spark, folder, replace(selections[name], matched_only=True))

        def first_of(*columns: str) -> str:
            return next(
                (column for column in columns if column in rows.columns), "NULL"
            )

        measures = ", ".join(
            f"('{m}' AS measure, double({m}) AS value)" for m in cards[card]
        )
        return rows.select(
            F.lit(name).alias("selection"),
            F.lit(card.__name__).alias("card"),
            F.expr(f"string({first_of('station_code', 'pays_code')}) AS item"),
            F.expr(f"smallint({first_of('annee')}) AS annee"),
            F.expr(f"inline(array({measures}))"),
        )

    return reduce(
        DataFrame.union, [values(name, card) for name in selections for card in cards]
    )


def _build_star_query(
    spark: SparkSession, folder: str, selection: Selection, *dimensions: Table
) -> Star:
    return Star(TableStore(spark, folder), *dimensions, selection=selection)


def _drill_down(star: Star, *places: list[str]) -> DataFrame:
    return star.drill_down(
        [*places, ["annee"], ["parameter_code"]],
        fact_rows=FACT_ROWS,
        exceedances=EXCEEDANCES,
        mean_aqi=MEAN_AQI,
        # Units differ between pollutants, so levels are averaged only within one.
        mean_value=f"if(grouping(parameter_code) = 0, {MEAN_VALUE}, NULL)",
    )


def _year_over_year_change(value: str, series: str) -> Column:
    years = Window.partitionBy(series).orderBy("annee")
    follows = F.lag("annee").over(years) == F.col("annee") - 1
    return F.when(follows, F.col(value) - F.lag(value).over(years))


def _rank_worst_groups(groups: DataFrame, top: int, *tie_breakers: str) -> DataFrame:
    """Take the top rows in a distributed way, and only then number those few."""
    order = [F.desc("exact_mean"), *tie_breakers]
    rank = F.row_number().over(Window.orderBy(*order))
    return (
        groups.orderBy(*order)
        .limit(top)
        .select(rank.alias("rank_no"), "*")
        .drop("exact_mean")
    )
