"""Tests for querying published views from another session while jobs rewrite the tables."""

from __future__ import annotations

from dataclasses import replace

import pytest

from hazemart import tables
from hazemart.operators import views
from hazemart.plans import catalog, maintenance, warehouse_setup
from hazemart.queries import jobs
from hazemart.queries.specs import expand_includes
from hazemart.sources.store import TableStore
from hazemart.streaming.refresh import streaming_refresh
from tests.bodies import reading, results, weather
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    write_landing_file,
    rows_of,
    run_duckdb_query,
)

NOW = at("2025-01-04 02:00")
QUERY_FUNCTIONS = {
    "vw_active_station_countries": views.active_station_countries,
    "vw_pollution_annuelle_station": views.annual_station_pollution,
    "vw_air_indicators_active_countries": views.active_country_indicators,
    "vw_correlation_sante_pollution": views.station_vs_country_pm25,
    "vw_etl_refresh_status": views.refresh_status,
}


def test_views_match_query_functions_in_another_session(spark, awkward):
    warehouse = TableStore(spark, awkward)
    catalog.publish_views(warehouse)
    client_session = spark.newSession()
    for name, query_fn in QUERY_FUNCTIONS.items():
        assert client_session.table(name).dtypes == query_fn(warehouse).dtypes
        assert_same_rows(
            client_session.table(name).collect(), query_fn(warehouse).collect()
        )


def test_open_session_sees_migration_streaming_refresh_and_deactivation(
    spark, warehouse, tmp_path
):
    hourly_fact = tables.HOURLY_FACT
    columns = {
        name: sql_type
        for name, sql_type in hourly_fact.columns.items()
        if name != tables.AUDIT_COLUMN
    }
    for table in (
        replace(hourly_fact, columns=columns, descriptions={}),
        *tables.DIMENSIONS[:2],
    ):
        warehouse.replace(table, create_df(spark, table, [{}]))
    warehouse.replace(tables.POLLUTANTS, create_df(spark, tables.POLLUTANTS, [{}]))
    warehouse_setup.create_missing_tables(warehouse)
    catalog.publish_views(warehouse)
    client_session = spark.newSession()

    def read_annual_view() -> list:
        view_df = client_session.table("vw_pollution_annuelle_station")
        return rows_of(view_df, "valeur_moyenne", "latest_inserted_at_utc")

    assert read_annual_view() == [(1, None)]
    maintenance.add_audit_column(warehouse, NOW)
    assert read_annual_view() == [(1, NOW)]

    landing = TableStore(spark, str(tmp_path / "landing"))
    write_landing_file(
        landing, tables.MEASUREMENT_RESPONSES, [{"api_result": results(reading(30))}]
    )
    write_landing_file(
        landing,
        tables.WEATHER_RESPONSES,
        [{"api_result": weather(["2025-01-01T00:00"])}],
    )
    streaming_refresh(warehouse, landing, NOW)
    assert read_annual_view() == [(30, NOW)]

    assert client_session.table("vw_active_station_countries").count() == 1
    maintenance.deactivate_stale_stations(warehouse, at("2026-01-01"))
    assert client_session.table("vw_active_station_countries").count() == 0


@pytest.mark.parametrize("name", ["awkward", "empty"])
def test_views_reflect_each_stage_of_dry_run(spark, request, name):
    folder = request.getfixturevalue(name)
    actual = {row[:2]: row[2:] for row in rows_of(jobs.durable_views(spark, folder))}
    countries_view, annual_view, _, _, status_view = QUERY_FUNCTIONS
    active_sql = "FROM {{merged_stations}} WHERE is_active AND pays_code IS NOT NULL"
    recent_filter = "datetime_last_utc::DATE >= {{as_of}}::DATE - 180"
    expected_queries = {
        (
            "published",
            annual_view,
        ): "count(*), sum(nb_depassements) FROM {{annual_station_pollution}}",
        (
            "refreshed",
            status_view,
        ): "count(*), sum(pollution_rows_added) FROM {{incremental_refresh}}",
        (
            "refreshed",
            countries_view,
        ): f"count(DISTINCT pays_code), count(*) {active_sql}",
        (
            "retired",
            countries_view,
        ): f"count(DISTINCT pays_code), count(*) {active_sql} AND {recent_filter}",
    }
    assert len(actual) == 15
    for key, sql in expected_queries.items():
        [(n_rows, total)] = run_duckdb_query(folder, expand_includes(f"SELECT {sql}"))[
            1
        ]
        assert actual[key] == (n_rows, total or 0)
