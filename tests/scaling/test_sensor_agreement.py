"""Tests for the number of shuffles in the sensor agreement query."""

from __future__ import annotations

from hazemart.queries.audits import sensor_agreement
from hazemart.tables import READINGS
from tests.scaling.conftest import get_physical_plan
from tests.support import rows_of, write_tables


def test_shuffles_only_readings_and_per_sensor_totals(spark, tmp_path):
    rows = [{}] * 40_000 + [
        {"valeur": 3},
        {"sensor_id": 2, "valeur": 5},
        {"station_code": "B"},
    ]
    agreement_df = sensor_agreement(spark, write_tables(tmp_path, {READINGS: rows}))
    plan = get_physical_plan(agreement_df)
    assert plan.count("Exchange") == 2 and "Join" not in plan
    assert rows_of(agreement_df, "sensor_id", "mean_difference") == [(1, -3), (2, 3)]
