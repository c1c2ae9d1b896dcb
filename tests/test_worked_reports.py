"""Test report queries on a small synthetic dataset against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from hazemart import tables
from hazemart.functions.times import HOUR
from hazemart.operators.star import Selection
from hazemart.queries import audits, dashboards, monitoring, time_series
from tests.bodies import weather
from tests.support import at, rows_of, write_tables

OLD = at("2023-12-31 23:00")
NEW = at("2024-01-01 00:00")


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


INPUT_TABLES = {
    tables.COUNTRIES: rows_to_dicts(
        "id_pays pays_code continent", (1, "FRA", "Europe"), (2, "IND", "Asia")
    ),
    tables.STATIONS: rows_to_dicts(
        "id_station station_code id_pays ville is_active",
        (1, "A", 1, "Twin", True),
        (2, "B", 2, "Twin", False),
        (3, "C", 9, "Stateless", True),
    ),
    tables.POLLUTANTS: rows_to_dicts(
        "id_polluant parameter_code", (1, "pm25"), (2, "o3")
    ),
    tables.HOURLY_FACT: rows_to_dicts(
        "id_station id_polluant date_heure_utc valeur indice_aqi seuil_oms_depasse",
        (1, 1, OLD, 10, 40, False),
        (1, 1, NEW, 25, 100, True),
        (1, 2, NEW, 83, 100, False),
        (2, 1, NEW, 20, 80, True),
        (3, 1, NEW, 125, 500, True),
        (4, 1, NEW, 1, 4, False),
    ),
    tables.ANNUAL_FACT: rows_to_dicts(
        "id_pays annee indicator_code indicator_valeur",
        (1, 2018, "PM25_EXPOSURE", 12),
        (1, 2019, "PM25_EXPOSURE", 11),
        (1, 2019, "AIR_POLLUTION_DEATH_RATE", 20),
        (2, 2019, "AIR_POLLUTION_DEATH_RATE", 150),
    ),
    tables.READINGS: rows_to_dicts(
        "station_code parameter_code sensor_id date_heure_utc valeur received_at_utc",
        ("A", "pm25", 1, "2024-01-01 00:10", 10, "2024-01-01 00:20"),
        ("A", "pm25", 1, "2024-01-01 00:10", 10, "2024-01-01 02:10"),
        ("A", "pm25", 1, "2024-01-01 00:40", 20, "2024-01-01 00:50"),
        ("A", "pm25", 2, "2024-01-01 00:00", 30, "2024-01-01 00:01"),
        ("A", "pm25", 3, "2024-01-01 00:59", 0, "2024-01-01 01:00"),
        ("A", "pm25", 1, "2023-06-01 05:00", 8, "2023-06-01 05:00"),
        ("A", "pm25", 2, "2023-06-01 05:00", 2, "2023-06-01 05:00"),
        ("A", "pm25", 1, "2024-01-01 01:00", 7, "2024-02-01"),
        ("A", "bc", 4, "2024-01-01 00:00", None, "2024-02-01"),
        ("B", "bc", 5, "2024-01-01 00:00", 1, "2024-02-01"),
        ("B", "o3", 6, "2024-01-01 00:00", 1, "2024-02-01"),
        ("a", "o3", 7, "2024-01-01 00:00", 1, "2024-02-01"),
    ),
    tables.WEATHER_RESPONSES: rows_to_dicts(
        "fetch_id api_result",
        (4, weather(["2024-01-01T00:00", "2024-01-01T05:00"])),
        (7, weather(["2024-01-01T00:00"], precipitation=[None])),
        (7, weather(["2024-01-01T00:00"], precipitation=[None])),
        (9, weather(["2024-01-01T00:00"], temperature_2m=[5])),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), INPUT_TABLES)


def test_critical_stations_breaks_ties_by_code_and_excludes_unknown_countries(
    spark, folder
):
    assert rows_of(dashboards.critical_stations(spark, folder)) == [
        (1, "A", "x", "FRA", 3, 80),
        (2, "B", "x", "IND", 1, 80),
    ]


def test_station_drilldown_aggregates_each_rollup_level(spark, folder):
    assert rows_of(dashboards.station_drilldown(spark, folder)) == [
        (0, None, None, None, None, 4, 2, 80, None),
        (1, "FRA", None, None, None, 3, 1, 80, None),
        (1, "IND", None, None, None, 1, 1, 80, None),
        (2, "FRA", "A", None, None, 3, 1, 80, None),
        (2, "IND", "B", None, None, 1, 1, 80, None),
        (3, "FRA", "A", 2023, None, 1, 0, 40, None),
        (3, "FRA", "A", 2024, None, 2, 1, 100, None),
        (3, "IND", "B", 2024, None, 1, 1, 80, None),
        (4, "FRA", "A", 2023, "pm25", 1, 0, 40, 10),
        (4, "FRA", "A", 2024, "o3", 1, 0, 100, 83),
        (4, "FRA", "A", 2024, "pm25", 1, 1, 100, 25),
        (4, "IND", "B", 2024, "pm25", 1, 1, 80, 20),
    ]


def test_city_drilldown_separates_same_name_cities_by_country(spark, folder):
    rows = rows_of(dashboards.city_drilldown(spark, folder))
    assert len(rows) == 12
    assert rows[1:6] == [
        (1, "Asia", None, None, None, None, 1, 1, 80, None),
        (1, "Europe", None, None, None, None, 3, 1, 80, None),
        (2, "Asia", "IND", "Twin", None, None, 1, 1, 80, None),
        (2, "Europe", "FRA", "Twin", None, None, 3, 1, 80, None),
        (3, "Asia", "IND", "Twin", 2024, None, 1, 1, 80, None),
    ]


def test_dominant_pollutant_breaks_ties_by_lowest_code(spark, folder):
    columns = (
        "station_code date_heure_utc pollutants overall_aqi dominant_code any_exceeded"
    )
    assert rows_of(
        time_series.dominant_pollutant(spark, folder), *columns.split(), "value_o3"
    ) == [
        ("A", OLD, 1, 40, "pm25", False, None),
        ("A", NEW, 2, 100, "o3", True, 83),
        ("B", NEW, 1, 80, "pm25", True, None),
        ("C", NEW, 1, 500, "pm25", True, None),
    ]


def test_daily_exceedance_requires_minimum_hours_and_mean_above_threshold(
    spark, tmp_path
):
    values_by_day = {
        "2024-03-01": [15] * 18,
        "2024-03-02": [15] * 17 + [16.8],
        "2024-03-03": [99] * 17,
    }
    facts = [
        {"date_heure_utc": at(day) + hour * HOUR, "valeur": value}
        for day, values in values_by_day.items()
        for hour, value in enumerate(values)
    ]
    facts += [{"date_heure_utc": OLD, "valeur": 99}, {"id_polluant": 2}]
    folder = write_tables(tmp_path, INPUT_TABLES | {tables.HOURLY_FACT: facts})
    assert rows_of(time_series.daily_exceedance_days(spark, folder)) == [
        ("A", 2023, "pm25", 1, 0, 0, None),
        ("A", 2024, "pm25", 3, 2, 1, pytest.approx(15.1)),
    ]


def test_late_readings_are_in_or_before_watermark_hour(spark, folder):
    assert rows_of(audits.late_readings(spark, folder)) == [
        ("A", "pm25", NEW, 7, 2, 1, 7200)
    ]


def test_sensor_agreement_compares_each_sensor_with_mean_of_others(spark, folder):
    # The per-sensor means are 15, 30 and 0 in one hour, and 8 and 2 in another.
    assert rows_of(audits.sensor_agreement(spark, folder)) == [
        ("A", "pm25", 1, 2, (0 + 6) / 2, (0 + 6) / 2),
        ("A", "pm25", 2, 2, (22.5 - 6) / 2, (22.5 + 6) / 2),
        ("A", "pm25", 3, 1, -22.5, 22.5),
    ]


def test_reading_loss_report_assigns_first_matching_outcome(spark, folder):
    assert rows_of(audits.reading_loss_report(spark, folder)) == [
        ("A", "incomplete", 1, 1),
        ("A", "loaded", 5, 4),
        ("A", "no_weather", 3, 3),
        ("B", "inactive_station", 1, 1),
        ("B", "untracked", 1, 1),
        ("a", "unknown_station", 1, 1),
    ]


def test_weather_overlaps_counts_records_fetches_and_versions(spark, folder):
    assert rows_of(audits.weather_overlaps(spark, folder)) == [
        ("A", NEW, 4, 3, 2, 4, 9)
    ]


def test_validation_report_and_station_coverage(spark, folder):
    assert dict(rows_of(monitoring.validation_report(spark, folder))) == {
        "dim_pays": 2,
        "dim_station": 3,
        "fait_pollution_heure": 6,
        "fait_indicateur_air_annuel": 4,
        "fait_pollution_heure_null_cells": 0,
        "fait_indicateur_air_annuel_null_cells": 0,
        "stg_pollution_mesure_null_cells": 1,
    }
    assert rows_of(monitoring.station_coverage(spark, folder)) == [
        ("A", 6, at("2023-06-01 05:00"), NEW + HOUR, NEW, NEW + 5 * HOUR),
        ("B", 1, NEW, NEW, None, None),
        ("C", 0, None, None, None, None),
    ]


def test_country_cards_apply_filters(spark, folder):
    france_filter = Selection(station_code=["A"], annee=[2019, 2023])
    assert rows_of(dashboards.coverage_kpis(spark, folder, france_filter)) == [
        (1, 1, 1, at("2025-01-01"))
    ]
    assert rows_of(dashboards.exposure_trend(spark, folder, france_filter)) == [
        ("FRA", "x", 2019, 11, None)
    ]
    assert rows_of(dashboards.death_rate_comparison(spark, folder, france_filter)) == [
        ("FRA", "x", Decimal(20), 1)
    ]


def test_dashboard_excludes_facts_with_unmatched_dimension_keys(spark, folder):
    cards_df = dashboards.filtered_dashboard(spark, folder, {"all": Selection()})
    counts_df = cards_df.filter("card IN ('coverage_kpis', 'station_map')")
    assert rows_of(counts_df, "measure", "item", "value") == [
        ("active_countries", None, 2),
        ("active_stations", None, 1),
        ("fact_rows", "A", 3),
        ("fact_rows", None, 4),
    ]
