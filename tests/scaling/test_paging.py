"""Tests for how much of each response is parsed to detect a next page during pagination."""

from __future__ import annotations

import json

from hazemart.operators.readings import PAGE_SIZE
from hazemart.operators.stations import SENSOR_KEY
from hazemart.plans.harvest import fetch_measurements
from hazemart.sources.services import Service, Transport
from hazemart.tables import MEASUREMENT_RESPONSES, READINGS
from tests.scaling.conftest import get_physical_plan
from tests.support import create_df, rows_of


def test_numbered_pages_are_not_hashed_and_are_staged_unparsed(
    spark, warehouse, written
):
    # Synthetic response bodies. The first has the minimum number of commas for a full page.
    pages = {
        "": json.dumps({"results": [1] * PAGE_SIZE}),
        "2": json.dumps({"meta": {"page": 2}, "results": [1] * PAGE_SIZE}),
        "3": json.dumps({"meta": {"page": 3}, "results": ["a,b"] * (PAGE_SIZE - 1)}),
    }
    transport = Transport(
        lambda request, *_: (200, pages[request["full_url"].partition("&page=")[2]])
    )
    sensors_df = create_df(spark, READINGS, [{}])
    windows_df = sensors_df.selectExpr(
        *SENSOR_KEY, "'a' AS datetime_from", "'b' AS datetime_to"
    )
    service = Service("https://service.example", transport=transport)
    fetch_measurements(warehouse, windows_df, service, all_pages=True)

    staged = rows_of(warehouse.read(MEASUREMENT_RESPONSES), "api_result")
    assert sorted(body for (body,) in staged) == sorted(pages.values())
    full_page_plans = [
        get_physical_plan(df)
        for path, [df] in written.items()
        if "/full-pages-" in path
    ]
    assert [(plan.count("parseJson("), "sha2" in plan) for plan in full_page_plans] == [
        (1, False)
    ] * 3
    assert "parseJson(" not in get_physical_plan(
        *written[warehouse.path(MEASUREMENT_RESPONSES)]
    )
