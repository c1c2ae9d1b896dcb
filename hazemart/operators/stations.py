"""Extract stations, countries and sensors from raw location responses."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.parsing import (
    COUNTRY_CODE_PATTERN,
    first_non_empty,
    first_matching_reason,
    parse_iso_timestamp,
    json_get,
    parse_json_id,
    number,
)
from hazemart.functions.pollutants import is_tracked
from hazemart.functions.times import to_naive_utc, timestamp_literal
from hazemart.operators.merge import deduplicate_by_key
from hazemart.operators.responses import (
    get_valid_rows,
    get_body_field,
    with_columns_once,
    with_parsed_body,
)
from hazemart.tables import STATION_REGISTRY, STATIONS

# A station counts as active if it last reported within this period.
ACTIVITY_LOOKBACK = timedelta(days=180)

# Country codes by continent. Unlisted countries map to 'Other'.
COUNTRIES_BY_CONTINENT = {
    "Europe": ("FRA", "GBR", "DEU", "ESP"),
    "Africa": ("SEN", "EGY"),
    "Asia": ("IND", "CHN"),
}

STATION_ATTRIBUTES = (
    "station_code",
    "location_id",
    "pays_code",
    "pays_nom",
    "station_nom",
    "ville",
    "latitude",
    "longitude",
    "type_zone",
    "timezone_name",
    "datetime_first_utc",
    "datetime_last_utc",
)
SENSOR_KEY = ("station_code", "location_id", "sensor_id", "parameter_code")

_LOCATION_SCHEMA = """struct<
    name: string, locality: string, city: string, locationType: string, timezone: string,
    coordinates: struct<latitude: string, longitude: string>, latitude: string, longitude: string,
    datetimeFirst: struct<utc: string>, datetimeLast: struct<utc: string>>"""


def extract_registered_stations(responses: DataFrame) -> DataFrame:
    """Return the distinct registry entries for which locations were requested."""
    return responses.select(*STATION_REGISTRY.columns).distinct()


def explode_locations(responses: DataFrame) -> DataFrame:
    """Explode ``results`` into one row per ``item``, falling back to the whole document.

    Invalid JSON yields one row with a null item and the raw text in ``unreadable_body``.
    """
    items = F.coalesce(
        get_body_field("results", "array<variant>"),
        F.array(get_body_field(None, "variant")),
    )
    return (
        with_parsed_body(responses)
        .withColumn("unreadable_body", F.expr("if(document IS NULL, api_result, NULL)"))
        .select("*", F.posexplode(items).alias("position", "item"))
        .drop("api_result", "document")
    )


def parse_locations(responses: DataFrame) -> DataFrame:
    """Parse each location item into typed columns, setting ``reason`` on invalid rows."""

    def parse_coordinate(axis: str) -> Column:
        nested_field = f"fields.coordinates.{axis}"
        flat_field = f"fields.{axis}"
        return number(
            f"if({nested_field} = '', {flat_field}, {nested_field})",
            STATIONS.columns[axis],
        )

    def truncate(text: Column, column: str) -> Column:
        return F.substring(text, 1, STATIONS.max_lengths[column])

    items = explode_locations(responses).withColumn(
        "fields", F.try_variant_get("item", "$", _LOCATION_SCHEMA)
    )
    locations = with_columns_once(
        items,
        {
            "station_nom": F.coalesce(first_non_empty("fields.name"), "station_code"),
            "ville": first_non_empty(
                "fields.locality", "fields.city", "city", "'Unknown'"
            ),
            "latitude": parse_coordinate("latitude"),
            "longitude": parse_coordinate("longitude"),
            "type_zone": truncate(
                first_non_empty("fields.locationType", "'monitor'"), "type_zone"
            ),
            "timezone_name": truncate(
                first_non_empty("fields.timezone", "'UTC'"), "timezone_name"
            ),
            "datetime_first_utc": parse_iso_timestamp("fields.datetimeFirst.utc"),
            "datetime_last_utc": parse_iso_timestamp("fields.datetimeLast.utc"),
            "item_id": parse_json_id("item"),
        },
    )
    reason = first_matching_reason(
        not_json="unreadable_body IS NOT NULL",
        bad_country_code=f"NOT coalesce(pays_code RLIKE r'{COUNTRY_CODE_PATTERN}', false)",
        bad_coordinates="latitude IS NULL OR longitude IS NULL",
        bad_dates="datetime_first_utc IS NULL OR datetime_last_utc IS NULL",
    )
    return locations.withColumn("reason", reason).selectExpr(
        *STATION_ATTRIBUTES,
        "item_id <=> location_id AS is_requested",
        "fetch_id",
        "if(unreadable_body IS NULL, position, NULL) AS position",
        "reason",
        "if(reason IS NULL, NULL, coalesce(unreadable_body, to_json(item))) AS content",
    )


def is_recently_seen(now: datetime, lookback: timedelta = ACTIVITY_LOOKBACK) -> Column:
    """Check that ``datetime_last_utc`` is no earlier than today's UTC midnight minus ``lookback``."""
    cutoff = datetime.combine(to_naive_utc(now).date(), time()) - lookback
    return F.col("datetime_last_utc") >= timestamp_literal(cutoff)


def deduplicate_locations(
    parsed: DataFrame, now: datetime, lookback: timedelta = ACTIVITY_LOOKBACK
) -> DataFrame:
    """Deduplicate valid locations to one record per station and add ``is_active``.

    Prefers the item with the requested id, then the latest fetch, then the lowest position.
    Activity is evaluated after deduplication, so an item for another location cannot mark a stale
    station as active.
    """
    deduplicated = deduplicate_by_key(
        get_valid_rows(parsed),
        ["station_code"],
        ["is_requested", "fetch_id", "-position"],
    )
    return deduplicated.select(
        *STATION_ATTRIBUTES, is_recently_seen(now, lookback).alias("is_active")
    )


def extract_countries(stations: DataFrame) -> DataFrame:
    """Return one row per country in ``stations``, keeping the lexicographically smallest name."""
    when_clauses = " ".join(
        f"WHEN pays_code IN {codes} THEN '{continent}'"
        for continent, codes in COUNTRIES_BY_CONTINENT.items()
    )
    return (
        stations.groupBy("pays_code")
        .agg(F.min("pays_nom").alias("pays_nom"))
        .selectExpr(
            "*",
            f"CASE {when_clauses} ELSE 'Other' END AS continent",
            "true AS source_active_station",
        )
    )


def country_name_conflicts(stations: DataFrame) -> DataFrame:
    """List the names of each country code that has several, flagging the one that is kept."""
    name_counts = stations.groupBy("pays_code", "pays_nom").agg(
        F.count("*").alias("stations")
    )
    conflicts = (
        stations.groupBy("pays_code")
        .agg(F.min("pays_nom").alias("kept"), F.max("pays_nom").alias("other"))
        .filter("kept <> other")
    )
    return name_counts.join(conflicts, "pays_code").selectExpr(
        "pays_code", "pays_nom", "stations", "pays_nom = kept AS is_kept"
    )


def filter_by_active_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep the rows whose ``station_code`` exactly matches an active station."""
    active_stations = stations.filter("is_active").select("station_code")
    return df.join(active_stations, "station_code", "left_semi")


def build_sensor_catalog(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the distinct sensors at active stations that measure a tracked pollutant.

    Uses every item of every response, not just the one selected for the station dimension.
    """
    sensors = explode_locations(responses).select(
        "station_code",
        "location_id",
        F.explode(json_get("item", "sensors", "array<variant>")).alias("sensor"),
    )
    parsed_sensors = with_columns_once(
        sensors,
        {
            "sensor_id": parse_json_id("sensor"),
            "parameter_code": F.lower(json_get("sensor", "parameter.name")),
        },
    )
    tracked_sensors = parsed_sensors.filter("sensor_id IS NOT NULL").filter(
        is_tracked()
    )
    return filter_by_active_stations(
        tracked_sensors.select(*SENSOR_KEY).distinct(), stations
    )
