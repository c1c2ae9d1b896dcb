"""Tests for column pruning when the weather load reads parsed responses."""

from __future__ import annotations

from hazemart.plans.loads import load_weather
from hazemart.sources.store import TableStore
from hazemart.tables import HOURS, WEATHER_RESPONSES
from tests.bodies import weather
from tests.scaling.conftest import get_physical_plan
from tests.support import at, rows_of, write_tables


def test_calendar_reads_only_timestamp_column_of_parsed_weather(
    spark, warehouse, tmp_path, written
):
    responses = {WEATHER_RESPONSES: [{"api_result": weather(["2025-01-01T00:00"])}]}
    load_weather(
        warehouse, TableStore(spark, write_tables(tmp_path / "delivery", responses))
    )
    [calendar_df] = written[warehouse.path(HOURS)]
    assert "ReadSchema: struct<bucket_utc:timestamp_ntz>" in get_physical_plan(
        calendar_df
    )
    assert rows_of(warehouse.read(HOURS), "date_heure_utc") == [(at("2025-01-01"),)]
