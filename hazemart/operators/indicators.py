"""Validate the annual country indicators and build their facts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.parsing import (
    COUNTRY_CODE_PATTERN,
    cast_if_matches,
    first_matching_reason,
)
from hazemart.operators.facts import with_member_id
from hazemart.operators.responses import get_valid_rows
from hazemart.tables import ANNUAL_FACT, COUNTRIES, DEATH_RATE_CSV, EXPOSURE_CSV, Table


@dataclass(frozen=True)
class Indicator:
    """An annual indicator's source CSV file, staging table and fact metadata."""

    dataset: str
    staging: Table
    code: str
    name: str
    unit: str
    file_name: str


EXPOSURE = Indicator(
    dataset="pm25",
    staging=EXPOSURE_CSV,
    code="PM25_EXPOSURE",
    name="Population-weighted PM2.5 exposure",
    unit="ug/m3",
    file_name="pm25-air-pollution.csv",
)
DEATH_RATE = Indicator(
    dataset="air_death",
    staging=DEATH_RATE_CSV,
    code="AIR_POLLUTION_DEATH_RATE",
    name="Age-standardized mortality rate attributed to household and ambient air pollution",
    unit="deaths per 100,000 population",
    file_name="death-rate-household-and-ambient-air-pollution.csv",
)
INDICATORS = (EXPOSURE, DEATH_RATE)

CSV_FIELDS = ("entity", "code", "year_value", "value_text")
YEAR_PATTERN = r"\A[0-9]{4}\z"
PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def validate_indicators(records: DataFrame) -> DataFrame:
    """Cast the CSV records to typed columns and set a rejection ``reason`` on invalid ones.

    Regions have no country code, so they are rejected here. If a country-year has conflicting
    values, all of its records are rejected, since there is no way to tell which is correct.
    """
    key = ["dataset", "pays_code", "annee"]
    value_type = ANNUAL_FACT.columns["indicator_valeur"]
    typed = records.distinct().withColumns(
        {
            "pays_code": cast_if_matches("code", COUNTRY_CODE_PATTERN, "string"),
            "annee": cast_if_matches("year_value", YEAR_PATTERN, "smallint"),
            "indicator_valeur": cast_if_matches(
                "value_text", PLAIN_DECIMAL_PATTERN, value_type
            ),
        }
    )
    conflict_flags = typed.groupBy(*key).agg(
        F.expr("min(indicator_valeur) < max(indicator_valeur) AS is_disputed")
    )
    reason = first_matching_reason(
        bad_country_code="pays_code IS NULL",
        bad_year="annee IS NULL",
        bad_value="indicator_valeur IS NULL",
        conflicting_values="is_disputed",
    )
    return typed.join(conflict_flags, key, "left").select(
        *key,
        "indicator_valeur",
        reason.alias("reason"),
        F.to_json(F.struct(*CSV_FIELDS)).alias("content"),
    )


def build_annual_facts(validated: DataFrame, countries: DataFrame) -> DataFrame:
    """Build annual facts from the valid records of countries that have an active station."""
    when_clauses = " ".join(
        f"""WHEN '{indicator.dataset}' THEN named_struct(
            'indicator_code', '{indicator.code}', 'indicator_nom', '{indicator.name}',
            'unite', '{indicator.unit}', 'source_fichier', '{indicator.file_name}')"""
        for indicator in INDICATORS
    )
    active_countries = countries.filter("source_active_station")
    return (
        with_member_id(
            get_valid_rows(validated).distinct(), active_countries, COUNTRIES
        )
        .withColumn("labels", F.expr(f"CASE dataset {when_clauses} END"))
        .select("id_pays", "annee", "indicator_valeur", "labels.*")
    )
