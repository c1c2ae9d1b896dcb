"""Warehouse views exposed to SQL clients and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.operators.facts import LABELLED_FACT_COLUMNS
from hazemart.operators.indicators import EXPOSURE
from hazemart.operators.refresh_log import with_rows_added
from hazemart.operators.star import (
    NO_FILTER,
    EXCEEDANCES,
    LATEST_INSERT_TIME,
    MEAN_AQI,
    MEAN_HUMIDITY,
    MEAN_TEMPERATURE,
    MEAN_VALUE,
    Selection,
    Star,
)
from hazemart.sources.store import TableStore
from hazemart.tables import (
    ANNUAL_FACT,
    COUNTRIES,
    POLLUTANTS,
    REFRESH_LOG,
    STATIONS,
    WEATHER_CLASSES,
)


def active_station_countries(warehouse: TableStore) -> DataFrame:
    """Return the active station count and latest measurement time per country."""
    return (
        warehouse.read(STATIONS)
        .filter("is_active")
        .groupBy("id_pays")
        .agg(
            F.count("*").alias("stations"),
            F.max("datetime_last_utc").alias("last_seen"),
        )
        .join(warehouse.read(COUNTRIES), "id_pays")
        .selectExpr(
            "pays_code",
            "pays_nom",
            "stations AS active_station_count",
            "last_seen AS latest_station_measurement_utc",
        )
    )


def annual_station_pollution(
    warehouse: TableStore, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return mean value, AQI and weather, plus exceedance hours, per station, year and pollutant."""
    return Star(
        warehouse, STATIONS, COUNTRIES, POLLUTANTS, selection=selection
    ).summarize(
        [
            "pays_nom",
            "station_code",
            "station_nom",
            "annee",
            "parameter_code",
            "parameter_nom",
        ],
        valeur_moyenne=MEAN_VALUE,
        aqi_moyen=MEAN_AQI,
        nb_depassements=EXCEEDANCES,
        temperature_moyenne_c=MEAN_TEMPERATURE,
        humidite_moyenne_pct=MEAN_HUMIDITY,
        latest_inserted_at_utc=LATEST_INSERT_TIME,
    )


def active_country_indicators(
    warehouse: TableStore, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return the annual indicators for countries with active stations."""
    indicators = Star(warehouse, selection=selection).indicators.filter(
        "source_active_station"
    )
    return indicators.select("pays_code", "pays_nom", *ANNUAL_FACT.columns).drop(
        "id_pays"
    )


def country_year_pm25(
    warehouse: TableStore, selection: Selection = NO_FILTER
) -> DataFrame:
    """Aggregate station PM2.5 per country and year. Years with only other pollutants count 0."""

    def filter_pm25(aggregate_sql: str) -> str:
        return f"{aggregate_sql} FILTER (WHERE parameter_code = 'pm25')"

    count_sql = filter_pm25("sum(facts)")
    return Star(
        warehouse, STATIONS, COUNTRIES, POLLUTANTS, selection=selection
    ).summarize(
        ["id_pays", "pays_code", "pays_nom", "annee"],
        station_pm25_moyen=f"double({filter_pm25('sum(value_sum)')}) / {count_sql}",
        station_pm25_aqi_moyen=f"{filter_pm25('sum(aqi_sum)')} / {count_sql}",
        station_pm25_nb_mesures=f"coalesce({count_sql}, 0)",
        latest_inserted_at_utc=filter_pm25(LATEST_INSERT_TIME),
    )


def station_vs_country_pm25(
    warehouse: TableStore, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return mean station PM2.5 minus the published national exposure, per country and year."""
    exposure = (
        warehouse.read(ANNUAL_FACT)
        .filter(F.col("indicator_code") == EXPOSURE.code)
        .selectExpr("id_pays", "annee", "indicator_valeur AS country_pm25_exposure")
    )
    return (
        country_year_pm25(warehouse, selection.narrowed_to("pm25"))
        .join(exposure, ["id_pays", "annee"])
        .selectExpr(
            "pays_code",
            "pays_nom",
            "annee",
            "station_pm25_moyen",
            "station_pm25_aqi_moyen",
            "station_pm25_nb_mesures",
            "country_pm25_exposure",
            "station_pm25_moyen - country_pm25_exposure AS ecart_station_vs_pays_pm25",
            "latest_inserted_at_utc",
        )
    )


def denormalize_hourly_fact(warehouse: TableStore) -> DataFrame:
    """Return the hourly fact table with surrogate keys replaced by codes and weather bands."""
    query = Star(warehouse, STATIONS, POLLUTANTS, WEATHER_CLASSES)
    return query.details().select(*LABELLED_FACT_COLUMNS, "inserted_at_utc")


def refresh_status(warehouse: TableStore) -> DataFrame:
    """Return each refresh run with the number of rows it added."""
    return with_rows_added(warehouse.read(REFRESH_LOG))
