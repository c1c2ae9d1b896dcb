"""Tests for the nearest-weather join when there are too many donor stations to broadcast."""

from __future__ import annotations

import pytest

from hazemart.operators import spatial
from hazemart.operators.weather import STATION_HOUR_KEY
from hazemart.tables import STATIONS, WEATHER_HOURS
from tests.scaling.conftest import get_physical_plan
from tests.support import create_df, rows_of

LATITUDES = {
    "A": 48,
    "B": 48.01,
    "C": 48.03,
    "D": 48.06,
    "E": -20,
    "F": -20.02,
    "G": 10,
}


@pytest.mark.parametrize("capacity", [2, spatial.CELL_CAPACITY])
def test_donors_are_not_replicated_in_dense_or_sparse_areas(
    spark, monkeypatch, capacity
):
    monkeypatch.setattr(spatial, "MAX_BROADCAST_POINTS", 0)
    rows = [
        {"station_code": code, "latitude": latitude}
        for code, latitude in LATITUDES.items()
    ]
    hours_df = create_df(
        spark, WEATHER_HOURS, [{"station_code": c} for c in "AEG"]
    ).select(STATION_HOUR_KEY)
    weather_df = create_df(spark, WEATHER_HOURS, [{"station_code": c} for c in "BCDF"])
    result = spatial.join_nearest_weather(
        hours_df, weather_df, create_df(spark, STATIONS, rows), capacity=capacity
    )
    assert rows_of(result, "station_code", "donor_code") == [
        ("A", "B"),
        ("E", "F"),
        ("G", None),
    ]
    # Only the probe side of the join is exploded to neighboring grid cells.
    assert get_physical_plan(result).count("Generate explode") == 1
