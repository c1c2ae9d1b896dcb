"""Schema, key and constraint definitions for all tables.

Table and column names are French: pays is country, ville city, nom name, fait fact, valeur value,
annee year, meteo weather, vent wind, pluie rain and seuil OMS the WHO threshold. All timestamps
are in UTC.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        columns: SQL type by column name, in storage order.
        key: the merge key columns, for tables that batches are merged into.
        id_column: the surrogate key column of a dimension.
        time_column: the timestamp column used to partition a time-series table.
        max_lengths: the maximum length in characters, by string column.
        descriptions: column comments, which are stored in the files and shown to SQL clients.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    id_column: str | None = None
    time_column: str | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    descriptions: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        comments = {
            name: f" COMMENT {text!r}" for name, text in self.descriptions.items()
        }
        return ", ".join(
            f"{name} {sql_type}{comments.get(name, '')}"
            for name, sql_type in self.columns.items()
        )


READING_COLUMNS = {
    "station_code": "string",
    "location_id": "bigint",
    "sensor_id": "bigint",
    "parameter_code": "string",
    "date_heure_utc": "timestamp_ntz",
    "valeur": "decimal(12,4)",
    "unite": "string",
}
WEATHER_MEASURES = {
    "temperature_c": "decimal(6,2)",
    "humidite_relative_pct": "decimal(6,2)",
    "vitesse_vent_10m_ms": "decimal(6,2)",
    "precipitation_mm": "decimal(6,2)",
}
WEATHER_BANDS = ("temp_bande", "humidite_bande", "vent_bande", "pluie_classe")
AUDIT_COLUMN = "inserted_at_utc"
AUDIT_DESCRIPTION = (
    "When a load first stored this row, in UTC. Later updates leave it unchanged."
)

# Landing and staging tables.

STATION_REGISTRY = Table(
    "station_registry",
    {
        "pays_code": "string",
        "pays_nom": "string",
        "station_code": "string",
        "city": "string",
        "location_id": "bigint",
    },
)
LOCATION_RESPONSES = Table(
    "stg_pollution_json_raw",
    {"fetch_id": "bigint", **STATION_REGISTRY.columns, "api_result": "string"},
)
MEASUREMENT_RESPONSES = Table(
    "stg_sensor_measurements_raw",
    {
        "fetch_id": "bigint",
        "station_code": "string",
        "location_id": "bigint",
        "sensor_id": "bigint",
        "parameter_code": "string",
        "api_result": "string",
    },
)
WEATHER_RESPONSES = Table(
    "stg_meteo_json_raw",
    {
        "fetch_id": "bigint",
        "station_code": "string",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "start_date": "string",
        "end_date": "string",
        "api_result": "string",
    },
)
# Failed requests of an ingestion run, with the HTTP status or, if there is none, the error type.
FAILED_REQUESTS = Table(
    "failed_requests",
    {
        "source": "string",
        "station_code": "string",
        "full_url": "string",
        "http_status": "int",
        "error": "string",
    },
)
READINGS = Table(
    "stg_pollution_mesure",
    {**READING_COLUMNS, "received_at_utc": "timestamp_ntz"},
    max_lengths={"station_code": 50, "parameter_code": 50, "unite": 30},
)
# Weather is parsed once at ingestion and retained here for late-arriving readings.
WEATHER_HOURS = Table(
    "stg_meteo_heure",
    {
        "station_code": "string",
        "bucket_utc": "timestamp_ntz",
        "temperature_c": "decimal(6,2)",
        "humidite_relative_pct": "decimal(6,2)",
        "wind_speed_10m_kmh": "decimal(6,2)",
        "vitesse_vent_10m_ms": "decimal(6,2)",
        "precipitation_mm": "decimal(6,2)",
        "rain_flag": "boolean",
        "fetch_id": "bigint",
        "position": "int",
    },
    key=("station_code", "bucket_utc"),
    time_column="bucket_utc",
)
# All readings ingested by the streaming refresh, which uses them to recompute affected hours.
STREAMED_READINGS = Table(
    "stg_pollution_flux", READING_COLUMNS, time_column="date_heure_utc"
)
INDICATOR_RECORDS = Table(
    "indicator_csv_records",
    {"dataset": "string", "record_no": "bigint", "record_text": "string"},
)
EXPOSURE_CSV = Table(
    "stg_pm25_csv_raw",
    {
        "entity": "string",
        "code": "string",
        "year_value": "string",
        "pm25_exposure_ug_m3": "string",
    },
)
DEATH_RATE_CSV = Table(
    "stg_air_death_csv_raw",
    {
        "entity": "string",
        "code": "string",
        "year_value": "string",
        "death_rate_per_100k": "string",
    },
)

# Dimension tables.

COUNTRIES = Table(
    "dim_pays",
    {
        "id_pays": "bigint",
        "pays_code": "string",
        "pays_nom": "string",
        "continent": "string",
        "source_active_station": "boolean",
    },
    key=("pays_code",),
    id_column="id_pays",
    max_lengths={"pays_code": 3, "pays_nom": 100, "continent": 50},
)
STATIONS = Table(
    "dim_station",
    {
        "id_station": "bigint",
        "station_code": "string",
        "location_id": "bigint",
        "station_nom": "string",
        "ville": "string",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "type_zone": "string",
        "timezone_name": "string",
        "datetime_first_utc": "timestamp_ntz",
        "datetime_last_utc": "timestamp_ntz",
        "is_active": "boolean",
        "id_pays": "bigint",
    },
    key=("station_code",),
    id_column="id_station",
    max_lengths={
        "station_code": 50,
        "station_nom": 150,
        "ville": 100,
        "type_zone": 30,
        "timezone_name": 50,
    },
)
HOURS = Table(
    "dim_temps",
    {
        "date_heure_utc": "timestamp_ntz",
        "date_locale": "date",
        "annee": "smallint",
        "trimestre": "smallint",
        "mois": "smallint",
        "semaine": "smallint",
        "jour": "smallint",
        "heure": "smallint",
        "jour_semaine": "string",
        "is_weekend": "boolean",
        "saison": "string",
    },
    key=("date_heure_utc",),
)
POLLUTANTS = Table(
    "dim_polluant",
    {
        "id_polluant": "bigint",
        "parameter_code": "string",
        "parameter_nom": "string",
        "unite_standard": "string",
    },
    key=("parameter_code",),
    id_column="id_polluant",
)
WEATHER_CLASSES = Table(
    "dim_meteo_classe",
    {
        "id_meteo_classe": "bigint",
        **dict.fromkeys(WEATHER_BANDS, "string"),
        "source_classe": "string",
    },
    key=(*WEATHER_BANDS, "source_classe"),
    id_column="id_meteo_classe",
)

# Fact tables and the run log.

HOURLY_FACT = Table(
    "fait_pollution_heure",
    {
        "id_station": "bigint",
        "date_heure_utc": "timestamp_ntz",
        "id_polluant": "bigint",
        "id_meteo_classe": "bigint",
        "valeur": "decimal(12,4)",
        "unite": "string",
        "indice_aqi": "smallint",
        "seuil_oms_depasse": "boolean",
        **WEATHER_MEASURES,
        "rain_flag": "boolean",
        "inserted_at_utc": "timestamp_ntz",
    },
    key=("id_station", "id_polluant", "date_heure_utc"),
    time_column="date_heure_utc",
    max_lengths={"unite": 30},
    descriptions={AUDIT_COLUMN: AUDIT_DESCRIPTION},
)
ANNUAL_FACT = Table(
    "fait_indicateur_air_annuel",
    {
        "id_pays": "bigint",
        "annee": "smallint",
        "indicator_code": "string",
        "indicator_nom": "string",
        "indicator_valeur": "decimal(14,6)",
        "unite": "string",
        "source_fichier": "string",
        "inserted_at_utc": "timestamp_ntz",
    },
    key=("id_pays", "annee", "indicator_code"),
    max_lengths={
        "indicator_code": 50,
        "indicator_nom": 180,
        "unite": 80,
        "source_fichier": 120,
    },
    descriptions={AUDIT_COLUMN: AUDIT_DESCRIPTION},
)
# High-water mark (latest hour) of each series in the hourly fact. Ingestion resumes after it.
SERIES_WATERMARKS = Table(
    "etl_series_marks",
    {
        "id_station": "bigint",
        "id_polluant": "bigint",
        "date_heure_utc": "timestamp_ntz",
    },
    key=("id_station", "id_polluant"),
)
REFRESH_LOG = Table(
    "etl_refresh_log",
    {
        "id_refresh": "bigint",
        "refresh_type": "string",
        "status": "string",
        "started_at_utc": "timestamp_ntz",
        "finished_at_utc": "timestamp_ntz",
        "pollution_rows_before": "bigint",
        "pollution_rows_after": "bigint",
        "annual_indicator_rows_before": "bigint",
        "annual_indicator_rows_after": "bigint",
        "message": "string",
    },
    key=("id_refresh",),
)

# Quarantine and data quality tables. A null position means that the whole response was rejected.

REJECT_COLUMNS = {
    "fetch_id": "bigint",
    "station_code": "string",
    "position": "int",
    "reason": "string",
    "content": "string",
}
# The content can be an entire response body, so reruns deduplicate on this hash instead.
CONTENT_HASH_COLUMNS = {"content_sha256": "string"}
LOCATION_QUARANTINE = Table(
    "quarantine_locations", REJECT_COLUMNS | CONTENT_HASH_COLUMNS
)
MEASUREMENT_QUARANTINE = Table(
    "quarantine_measurements", REJECT_COLUMNS | CONTENT_HASH_COLUMNS
)
WEATHER_QUARANTINE = Table("quarantine_weather", REJECT_COLUMNS | CONTENT_HASH_COLUMNS)
INDICATOR_QUARANTINE = Table(
    "quarantine_indicators",
    {
        "dataset": "string",
        "reason": "string",
        "content": "string",
        **CONTENT_HASH_COLUMNS,
    },
)
# Stored countries and stations that violate a data quality rule, as of the latest load.
RULE_VIOLATIONS = Table(
    "rule_breaches",
    {
        "table_name": "string",
        "row_code": "string",
        "column_name": "string",
        "rule": "string",
        "found": "bigint",
        "allowed": "bigint",
    },
)
COUNTRY_NAME_CONFLICTS = Table(
    "country_name_conflicts",
    {
        "pays_code": "string",
        "pays_nom": "string",
        "stations": "bigint",
        "is_kept": "boolean",
    },
)

DIMENSIONS = (COUNTRIES, STATIONS, HOURS, POLLUTANTS, WEATHER_CLASSES)
FACTS = (HOURLY_FACT, ANNUAL_FACT)
RESPONSE_TABLES = (LOCATION_RESPONSES, MEASUREMENT_RESPONSES, WEATHER_RESPONSES)
STAGING_TABLES = (
    *RESPONSE_TABLES,
    READINGS,
    WEATHER_HOURS,
    STREAMED_READINGS,
    EXPOSURE_CSV,
    DEATH_RATE_CSV,
)
DATA_QUALITY_TABLES = (
    LOCATION_QUARANTINE,
    MEASUREMENT_QUARANTINE,
    WEATHER_QUARANTINE,
    INDICATOR_QUARANTINE,
    COUNTRY_NAME_CONFLICTS,
    RULE_VIOLATIONS,
)
WAREHOUSE_TABLES = (
    *DIMENSIONS,
    *FACTS,
    *STAGING_TABLES,
    *DATA_QUALITY_TABLES,
    SERIES_WATERMARKS,
    REFRESH_LOG,
)
