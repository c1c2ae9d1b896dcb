"""Compare the parsers with their SQL specs on synthetic bodies with missing or mistyped fields."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pytest

from hazemart import tables
from hazemart.queries import audits, monitoring, requests, transforms
from hazemart.queries.specs import load_spec_sql
from tests.bodies import location, reading, results, weather
from tests.support import assert_matches_sql, write_tables

REPLACEMENT_VALUES = (
    None,
    "",
    "7",
    7,
    7.5,
    True,
    [],
    [7],
    {},
    {"utc": "2025-01-02T03:00:00Z"},
)


def generate_mutations(value: Any) -> Iterator[Any]:
    """Yield variants of a JSON value with one node replaced or one key removed, at any depth."""
    yield from REPLACEMENT_VALUES
    if isinstance(value, dict):
        for key, child in value.items():
            yield {
                other_key: value[other_key] for other_key in value if other_key != key
            }
            yield from (
                {**value, key: mutated} for mutated in generate_mutations(child)
            )
    elif isinstance(value, list):
        for i, child in enumerate(value):
            yield from (
                [*value[:i], mutated, *value[i + 1 :]]
                for mutated in generate_mutations(child)
            )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    fallback_fields = {"unit": "ppb", "datetimeFrom": {"utc": "2025-01-01T01:00:00Z"}}
    bodies = {
        tables.LOCATION_RESPONSES: results(
            location(city="Town", latitude=1, longitude=2)
        ),
        tables.MEASUREMENT_RESPONSES: results(
            reading(1.5, **fallback_fields), reading(2)
        ),
        tables.WEATHER_RESPONSES: weather(["2025-01-01T00:00", "2025-01-01T01:00"]),
    }
    responses_by_table = {
        table: [
            {"fetch_id": i, "station_code": f"S{i}", "api_result": json.dumps(mutated)}
            for i, mutated in enumerate(generate_mutations(json.loads(body)))
        ]
        for table, body in bodies.items()
    }
    stations = [
        {"station_code": row["station_code"]}
        for row in max(responses_by_table.values(), key=len)
    ]
    rows_by_table = {
        **responses_by_table,
        tables.STATIONS: stations,
        tables.READINGS: [],
    }
    return write_tables(tmp_path_factory.mktemp("misshapen"), rows_by_table)


@pytest.mark.parametrize(
    "query",
    [
        transforms.parse_stations,
        requests.sensor_catalog,
        transforms.flatten_measurements,
        transforms.weather_hours,
        monitoring.station_coverage,
        audits.payload_audit,
    ],
)
def test_query_matches_sql_spec(spark, folder, query):
    result_df = query(spark, folder)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, folder, load_spec_sql(query.__name__))
