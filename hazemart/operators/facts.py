"""Build hourly facts from means and weather, and resolve natural keys to surrogate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.pollutants import air_quality_score, exceeds_who_threshold
from hazemart.functions.weather_bands import WEATHER_CLASS_SOURCE, weather_bands
from hazemart.operators.responses import force_shuffle_join
from hazemart.operators.stations import filter_by_active_stations
from hazemart.operators.weather import STATION_HOUR_KEY
from hazemart.tables import (
    POLLUTANTS,
    STATIONS,
    WEATHER_BANDS,
    WEATHER_CLASSES,
    WEATHER_MEASURES,
    Table,
)

LABELLED_FACT_COLUMNS = (
    "station_code",
    "date_heure_utc",
    "parameter_code",
    "valeur",
    "unite",
    "indice_aqi",
    "seuil_oms_depasse",
    *WEATHER_MEASURES,
    "rain_flag",
    *WEATHER_BANDS,
)


def build_hourly_facts(
    means: DataFrame, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Enrich active stations' hourly means with weather, bands, AQI score and threshold flag.

    Means with no weather row for the same station and hour are dropped.
    """
    return (
        filter_by_active_stations(means, stations)
        .join(force_shuffle_join(weather), STATION_HOUR_KEY)
        .withColumns(
            {
                "date_heure_utc": F.col("bucket_utc"),
                "indice_aqi": air_quality_score(),
                "seuil_oms_depasse": exceeds_who_threshold(),
                **weather_bands(),
            }
        )
        .select(*LABELLED_FACT_COLUMNS)
    )


def with_member_id(rows: DataFrame, members: DataFrame, dimension: Table) -> DataFrame:
    """Look up each row's dimension member id by natural key, dropping unmatched rows.

    File storage does not enforce uniqueness, so a duplicate key resolves to its smallest id to
    avoid join fan-out.
    """
    id_lookup = members.groupBy(*dimension.key).agg(
        F.min(dimension.id_column).alias(dimension.id_column)
    )
    return rows.join(id_lookup, list(dimension.key))


def resolve_fact_keys(
    facts: DataFrame,
    stations: DataFrame,
    pollutants: DataFrame,
    weather_classes: DataFrame,
) -> DataFrame:
    """Add the station, pollutant and weather-class ids to facts, based on their codes and bands."""
    facts_with_source = facts.withColumn("source_classe", F.lit(WEATHER_CLASS_SOURCE))
    return (
        with_member_id(facts_with_source, stations.filter("is_active"), STATIONS)
        .transform(with_member_id, pollutants, POLLUTANTS)
        .transform(with_member_id, weather_classes, WEATHER_CLASSES)
    )
