"""Tests for streaming enrichment with large batches of readings and weather data."""

from __future__ import annotations

import pytest

from hazemart.queries.specs import load_spec_sql
from hazemart.queries.streams import stream_weather_enrichment
from hazemart.sources.store import TableStore
from hazemart.streaming import history
from hazemart.streaming.enrichment import ENRICHED_READINGS, update_enriched_readings
from hazemart.tables import READINGS, WEATHER_RESPONSES
from tests.bodies import weather
from tests.scaling.conftest import get_physical_plan
from tests.support import (
    assert_matches_sql,
    list_data_files,
    write_landing_file,
    rows_of,
)


@pytest.fixture(autouse=True)
def two_rows_are_many(monkeypatch) -> None:
    monkeypatch.setattr(history, "MAX_MERGED_ROWS", 1)


def test_large_update_shuffles_once_and_small_update_keeps_existing_files(
    spark, warehouse, tmp_path, written
):
    landing = TableStore(spark, str(tmp_path / "landing"))
    write_landing_file(
        landing,
        READINGS,
        [{"unite": None}, {"date_heure_utc": "2024-06-01", "valeur": 2}],
    )
    write_landing_file(landing, WEATHER_RESPONSES, [])
    update_enriched_readings(warehouse, landing)
    june_files = {
        file
        for file in list_data_files(warehouse, ENRICHED_READINGS)
        if "=2024-06" in file
    }

    new_readings = {"2025-01-01 00:30": 3, "2025-01-01 01:30": 4, "2024-06-02": 5}
    rows = [
        {"date_heure_utc": timestamp, "valeur": value}
        for timestamp, value in new_readings.items()
    ]
    write_landing_file(landing, READINGS, [{"unite": None}, *rows])
    body = weather(["2025-01-01T00:00", "2025-01-01T01:30"], temperature_2m=[7, 8])
    write_landing_file(landing, WEATHER_RESPONSES, [{"api_result": body}])
    update_enriched_readings(warehouse, landing)

    enriched = rows_of(warehouse.read(ENRICHED_READINGS), "valeur", "temperature_c")
    assert enriched == [(1, 7), (2, None), (3, 7), (4, None), (5, None)]
    assert june_files and june_files < list_data_files(warehouse, ENRICHED_READINGS)
    plan = get_physical_plan(written[warehouse.path(ENRICHED_READINGS)][1])
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_large_updates_match_reference_sql(spark, awkward):
    result = stream_weather_enrichment(spark, awkward)
    assert_matches_sql(result, awkward, load_spec_sql("stream_weather_enrichment"))
