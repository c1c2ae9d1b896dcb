"""Spatial proximity queries over the station network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazemart.operators.readings import filter_valid_readings, with_hour_bucket
from hazemart.operators.spatial import (
    LINK_DISTANCE_M,
    SEARCH_RADIUS_M,
    join_nearest_weather,
    group_stations_into_sites,
)
from hazemart.operators.stations import filter_by_active_stations
from hazemart.operators.weather import STATION_HOUR_KEY
from hazemart.plans.loads import read_delivery_weather
from hazemart.sources.scratch import materialize
from hazemart.sources.store import TableStore
from hazemart.tables import READINGS, STATIONS


def station_site_groups(
    spark: SparkSession, folder: str, link_distance_m: int = LINK_DISTANCE_M
) -> DataFrame:
    """Group nearby active stations into monitoring sites.

    Sites are a more stable grouping than cities, whose names are unreliable. They also show where
    a dense cluster of stations outweighs isolated ones.
    """
    return group_stations_into_sites(
        TableStore(spark, folder).read(STATIONS).filter("is_active"), link_distance_m
    )


def nearest_station_weather(
    spark: SparkSession, folder: str, search_radius_m: int = SEARCH_RADIUS_M
) -> DataFrame:
    """Impute missing weather from the nearest station for station-hours that the load drops."""
    store = TableStore(spark, folder)
    stations_df = store.read(STATIONS)
    weather_df = materialize(read_delivery_weather(store), "weather")
    station_hours_df = (
        with_hour_bucket(filter_valid_readings(store.read(READINGS)))
        .select(STATION_HOUR_KEY)
        .distinct()
    )
    unmatched_df = filter_by_active_stations(station_hours_df, stations_df).join(
        weather_df, STATION_HOUR_KEY, "left_anti"
    )
    return join_nearest_weather(
        materialize(unmatched_df, "hours"), weather_df, stations_df, search_radius_m
    )
