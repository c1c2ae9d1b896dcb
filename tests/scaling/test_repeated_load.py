"""Tests for the cost of loading a delivery that overlaps existing rows."""

from __future__ import annotations

import pytest

from hazemart.operators.weather import parse_weather
from hazemart.plans import writes
from hazemart.plans.staging import stage_weather_hours
from hazemart.tables import WEATHER_HOURS, WEATHER_RESPONSES
from tests.bodies import weather
from tests.scaling.conftest import get_physical_plan
from tests.support import create_df, rows_of


@pytest.mark.parametrize("is_large", [False, True])
def test_weather_is_compared_with_existing_hours_before_sorting(
    spark, warehouse, monkeypatch, written, is_large
):
    def stage_batch(hours_by_fetch):
        rows = [
            {
                "fetch_id": fetch_id,
                "api_result": weather([f"2025-01-01T0{hour}:00" for hour in hours]),
            }
            for fetch_id, hours in hours_by_fetch.items()
        ]
        stage_weather_hours(
            warehouse, parse_weather(create_df(spark, WEATHER_RESPONSES, rows))
        )

    if is_large:
        monkeypatch.setattr(writes, "SMALL_BATCH_ROWS", 0)
    stage_batch({5: [0, 1, 2]})
    stage_batch({4: [0, 1, 3], 5: [1, 2], 6: [2, 3], 7: [2]})
    hours = rows_of(warehouse.read(WEATHER_HOURS), "hour(bucket_utc)", "fetch_id")
    assert hours == [(0, 5), (1, 5), (2, 7), (3, 6)]
    [[changes_df]] = [dfs for path, dfs in written.items() if "/changes-" in path]
    assert "rangepartitioning" not in get_physical_plan(changes_df)
    assert ("LeftSemi" in get_physical_plan(changes_df)) != is_large
