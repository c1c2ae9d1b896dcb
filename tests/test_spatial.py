"""Tests for neighbour searches and connected components against brute-force pairwise comparison."""

from __future__ import annotations

from math import asin, cos, radians, sin, sqrt
from random import Random

import pytest

from hazemart.operators import spatial
from hazemart.operators.components import with_component
from hazemart.operators.spatial import (
    CELL_CAPACITY,
    join_nearest_weather,
    group_stations_into_sites,
)
from hazemart.operators.weather import STATION_HOUR_KEY
from hazemart.sources.scratch import materialize
from hazemart.tables import STATIONS, WEATHER_HOURS
from tests.support import at, create_df, rows_of


@pytest.fixture(params=["sparse", "crowded", "too many to broadcast"])
def capacity(request, monkeypatch) -> int:
    """Return the grid cell capacity. A capacity of two forces searches through every grid level."""
    if request.param == "too many to broadcast":
        monkeypatch.setattr(spatial, "MAX_BROADCAST_POINTS", 0)
    return CELL_CAPACITY if request.param == "sparse" else 2


def generate_station_positions() -> dict[str, tuple[float, float]]:
    """Generate coordinates covering dense and sparse areas, duplicates, the antimeridian and a pole."""
    rng = Random(3)

    def sample_positions(latitude, longitude, max_lat_offset, max_lon_offset, count):
        return [
            (
                round(latitude + rng.uniform(-max_lat_offset, max_lat_offset), 6),
                round(
                    (longitude + rng.uniform(-max_lon_offset, max_lon_offset) + 180)
                    % 360
                    - 180,
                    6,
                ),
            )
            for _ in range(count)
        ]

    positions = [
        *sample_positions(48, 2, 0.00005, 0.00005, 25),
        *sample_positions(48.018, 2, 0.0001, 0.0001, 25),
        *sample_positions(48, 2, 0.12, 0.2, 90),
        *[(48.01, 2.01)] * 10,
        *sample_positions(0, 180, 0.05, 0.05, 25),
        *sample_positions(89.97, 0, 0.03, 180, 20),
        (-30.0, -60.0),
    ]
    rng.shuffle(positions)
    return {f"S{index:03}": position for index, position in enumerate(positions)}


STATION_POSITIONS = generate_station_positions()


def haversine_metres(code_a: str, code_b: str) -> int:
    (lat1, lon1), (lat2, lon2) = (
        map(radians, STATION_POSITIONS[code]) for code in (code_a, code_b)
    )
    haversine = (
        sin((lat2 - lat1) / 2) ** 2
        + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    )
    return round(2 * 6_371_000 * asin(sqrt(haversine)))


@pytest.fixture(scope="module")
def stations(spark):
    rows = [
        {"station_code": code, "latitude": latitude, "longitude": longitude}
        for code, (latitude, longitude) in STATION_POSITIONS.items()
    ]
    return create_df(spark, STATIONS, rows)


def test_site_grouping_matches_brute_force(stations, capacity):
    neighbours = {
        a: {b for b in STATION_POSITIONS if haversine_metres(a, b) <= 2000}
        for a in STATION_POSITIONS
    }
    expected = []
    for code in STATION_POSITIONS:
        site = {code}
        while (expanded := set().union(*map(neighbours.get, site))) != site:
            site = expanded
        expected.append((code, min(site), len(site), len(neighbours[code]) - 1))
    assert rows_of(group_stations_into_sites(stations, capacity=capacity)) == expected


def test_nearest_weather_join_matches_brute_force(spark, stations, capacity):
    rng = Random(4)
    weather_rows = []
    missing_rows = []
    expected = []
    for hour, donor_fraction in (
        (at("2025-01-01"), 0.5),
        (at("2025-01-02"), 0.04),
        (at("2025-01-03"), 0),
    ):
        donors = [code for code in STATION_POSITIONS if rng.random() < donor_fraction]
        weather_rows += [
            {"station_code": c, "bucket_utc": hour, "temperature_c": c[1:]}
            for c in donors
        ]
        for code in STATION_POSITIONS.keys() - donors:
            missing_rows.append({"station_code": code, "bucket_utc": hour})
            candidates = [
                (haversine_metres(code, donor), donor, int(donor[1:]))
                for donor in donors
            ]
            nearest = min(
                (candidate for candidate in candidates if candidate[0] <= 10_000),
                default=[None] * 3,
            )
            expected.append((code, hour, *nearest))
    missing_df = create_df(spark, WEATHER_HOURS, missing_rows).select(STATION_HOUR_KEY)
    joined_df = join_nearest_weather(
        missing_df,
        create_df(spark, WEATHER_HOURS, weather_rows),
        stations,
        capacity=capacity,
    )
    columns = (*STATION_HOUR_KEY, "distance_m", "donor_code", "temperature_c")
    assert rows_of(joined_df, *columns) == sorted(expected)


def test_neighbour_join_streams_probe_side_and_broadcasts_only_cells(
    stations, monkeypatch, capsys
):
    def explain_and_materialize(df, purpose):
        if purpose == "neighbours":
            df.explain()
        return materialize(df, purpose)

    monkeypatch.setattr(spatial, "materialize", explain_and_materialize)
    group_stations_into_sites(stations, capacity=2)
    plan = capsys.readouterr().out
    assert plan.count("Join") == plan.count("BuildRight") > 0
    assert "REPARTITION_BY_NUM" in plan


def test_each_long_chain_forms_one_connected_component(spark):
    nodes_df = spark.range(1001)
    edges_df = nodes_df.filter("id % 500 <> 0").selectExpr("id - 1 AS a", "id AS b")
    labelled_df = with_component(
        nodes_df, "id", edges_df.union(edges_df.select("b", "a"))
    )
    components_df = labelled_df.groupBy("component").agg({"id": "min", "*": "count"})
    assert rows_of(components_df, "`min(id)`", "`count(1)`") == [
        (0, 500),
        (500, 500),
        (1000, 1),
    ]
