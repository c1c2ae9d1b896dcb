"""Tests for the number of shuffles needed to prepare an hourly fact batch."""

from __future__ import annotations

import re

from hazemart.plans.loads import prepare_hourly_fact_batch
from hazemart.tables import READINGS, STATIONS, WEATHER_HOURS
from tests.scaling.conftest import get_physical_plan
from tests.support import create_df, rows_of


def test_readings_and_weather_are_each_shuffled_once(spark, warehouse):
    warehouse.replace(STATIONS, create_df(spark, STATIONS, [{}]))
    warehouse.replace(
        READINGS, create_df(spark, READINGS, [{}] * 40_000 + [{"valeur": 3}])
    )
    warehouse.replace(WEATHER_HOURS, create_df(spark, WEATHER_HOURS, [{}]))
    facts_df = prepare_hourly_fact_batch(
        warehouse, warehouse.read(READINGS), warehouse.read(WEATHER_HOURS)
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*_utc", get_physical_plan(facts_df)
            )
        )
        == 2
    )
    assert rows_of(facts_df, "valeur") == [(2,)]
