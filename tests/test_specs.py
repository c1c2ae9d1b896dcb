"""Tests that every query with a SQL spec matches it exactly on sample, edge-case and empty tables."""

from __future__ import annotations

import pkgutil
import uuid
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.resources import files

import pytest

from hazemart import queries
from hazemart.queries.specs import load_spec_sql
from hazemart.session import apply_preferred_settings
from tests.support import assert_same_rows, get_public_functions, run_duckdb_query

QUERY_MODULES = [
    import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(queries.__path__)
]
QUERY_FUNCTIONS = get_public_functions(*QUERY_MODULES)
QUERIES_WITH_SQL_SPEC = [
    name for name in QUERY_FUNCTIONS if (files(queries) / f"sql/{name}.sql").is_file()
]
# These SQL specs leave the surrogate keys of new dimension rows unspecified.
DIMENSION_SPECS = {
    "country_dimension_upsert": "merged_countries",
    "station_dimension_upsert": "merged_stations",
    "pollutant_catalog_upsert": "merged_pollutants",
    "weather_class_upsert": "merged_weather_classes",
    "weather_load": "prefilled_weather_classes",
}

pytestmark = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future with the result columns and rows for each selected test case.

    Small queries spend most of their time waiting, so they run concurrently, each in its own
    session and database. The session time zone is deliberately not UTC.
    """

    def run_query(name: str, folder: str) -> tuple[list[str], list]:
        session = spark.newSession()
        database = f"case_{uuid.uuid4().hex}"
        session.sql(f"CREATE DATABASE {database}")
        session.catalog.setCurrentDatabase(database)
        session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        result_df = QUERY_FUNCTIONS[name](apply_preferred_settings(session), folder)
        return result_df.columns, result_df.collect()

    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_spec(results, request, tables, name):
    columns, rows = results[name, tables].result()
    expected_columns, expected_rows = run_duckdb_query(
        request.getfixturevalue(tables), load_spec_sql(name)
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert (
        rows or tables != "awkward"
    ), "the awkward tables should give every query some rows"


@pytest.mark.parametrize("name", DIMENSION_SPECS)
def test_dimension_matches_sql_spec_and_has_unique_surrogate_keys(
    results, request, tables, name
):
    columns, rows = results[name, tables].result()
    ids = [row[0] for row in rows]
    assert None not in ids and len(set(ids)) == len(ids)

    sql = load_spec_sql(DIMENSION_SPECS[name])
    expected_columns, expected_rows = run_duckdb_query(
        request.getfixturevalue(tables), sql
    )
    masked_rows = [
        (None, *row[1:]) if getattr(row, "is_new", True) else row for row in rows
    ]
    assert columns == expected_columns
    assert_same_rows(masked_rows, expected_rows)
