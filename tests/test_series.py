"""Tests for block-partitioned time series operators against pure Python reference implementations.

Covers block durations both shorter and longer than the time range of the data.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from hazemart.functions.times import HOUR
from hazemart.operators import series
from hazemart.tables import READINGS
from tests.support import at, create_df, rows_of

KEY, TIME = ["station_code"], "date_heure_utc"

pytestmark = pytest.mark.parametrize(
    "block", [timedelta(minutes=45), 7 * HOUR, series.BLOCK_DURATION]
)


def generate_random_series(seed: int) -> list[tuple]:
    """Generate irregularly spaced (timestamp, value) pairs that span the Unix epoch."""
    rng = Random(seed)
    ts = at("1969-12-30")
    value = 0
    points = []
    for _ in range(200):
        ts += rng.choice(
            (HOUR,) * 8 + (HOUR / 2, HOUR + timedelta(microseconds=1), 9 * HOUR)
        )
        value = rng.choice((value,) * 3 + (0, 1, 2))
        points.append((ts, value))
    return points


SERIES = {
    "A": generate_random_series(1),
    "B": generate_random_series(2),
    "lone": [(at("1970-01-01"), 5)],
}


@pytest.fixture(scope="module")
def points(spark):
    rows = [
        {"station_code": code, TIME: ts, "valeur": value}
        for code, station_points in SERIES.items()
        for ts, value in reversed(station_points)
    ]
    return create_df(spark, READINGS, rows)


def compute_expected_runs(is_linked, min_points: int) -> list[tuple]:
    summaries = []
    for code, station_points in SERIES.items():
        runs = [station_points[:1]]
        for previous, current in pairwise(station_points):
            if not is_linked(previous, current):
                runs.append([])
            runs[-1].append(current)
        summaries += [
            (code, r[0][0], r[-1][0], len(r), sum(value for _, value in r))
            for r in runs
        ]
    return [run for run in summaries if run[3] >= min_points]


def test_find_runs_within_max_gap(points, block):
    runs_df = series.find_runs(
        points, KEY, TIME, series.link_within_gap(HOUR), {"valeur": "sum"}, block=block
    )
    assert rows_of(runs_df) == compute_expected_runs(
        lambda a, b: b[0] - a[0] <= HOUR, 1
    )


@pytest.mark.parametrize("min_points", [1, 2, 5])
def test_find_runs_of_equal_values(points, block, min_points):
    link_condition = series.link_if_unchanged("valeur")
    aggregations = {"total": "sum", "valeur": "max"}
    input_df = points.withColumn("total", F.col("valeur"))
    runs_df = series.find_runs(
        input_df, KEY, TIME, link_condition, aggregations, min_points, block
    )
    assert rows_of(runs_df.drop("valeur")) == compute_expected_runs(
        lambda a, b: a[1] == b[1], min_points
    )


def test_find_gaps(points, block):
    assert rows_of(series.find_gaps(points, KEY, TIME, HOUR, block)) == [
        (code, previous_ts, current_ts)
        for code, station_points in SERIES.items()
        for (previous_ts, _), (current_ts, _) in pairwise(station_points)
        if current_ts - previous_ts > HOUR
    ]


def test_trailing_window_sum_and_lag(points, block):
    def build_window_columns(ordering):
        return {
            "total": series.trailing_total(F.sum("valeur"), ordering, 8 * HOUR),
            "before": series.lag_by_time("valeur", ordering, HOUR),
        }

    windowed_df = series.with_trailing_window(
        points, KEY, TIME, 8 * HOUR, build_window_columns, block
    )
    assert rows_of(windowed_df, *KEY, TIME, "total", "before") == [
        (
            code,
            current_ts,
            sum(
                value
                for ts, value in station_points
                if current_ts - 8 * HOUR < ts <= current_ts
            ),
            dict(station_points).get(current_ts - HOUR),
        )
        for code, station_points in SERIES.items()
        for current_ts, _ in station_points
    ]
