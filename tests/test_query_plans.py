"""Tests for physical plan properties that affect report scalability, and for dashboard filters."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from hazemart.operators.responses import get_rejected_rows
from hazemart.operators.star import Selection
from hazemart.operators.weather import parse_weather
from hazemart.plans.warehouse_setup import import_tables
from hazemart.queries import (
    audits,
    dashboards,
    monitoring,
    time_series,
    transforms,
    views,
)
from hazemart.session import run_in_parallel, persisted
from hazemart.sources.store import TableStore
from hazemart.tables import (
    COUNTRIES,
    HOURLY_FACT,
    POLLUTANTS,
    STATIONS,
    WEATHER_RESPONSES,
)
from tests.support import assert_matches_sql, get_public_functions, rows_of

REPORT_FUNCTIONS = get_public_functions(
    audits, dashboards, monitoring, time_series, views
)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", REPORT_FUNCTIONS)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(spark, awkward, name):
    plan = get_query_plan(REPORT_FUNCTIONS[name](spark, awkward))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_report_prunes_unused_fact_columns(spark, awkward):
    plan = get_query_plan(dashboards.who_exceedances(spark, awkward))
    assert (
        "struct<id_station:bigint,id_polluant:bigint,seuil_oms_depasse:boolean>" in plan
    )


def test_pm25_comparison_filters_facts_before_aggregation(spark, awkward):
    tree, _, details = get_query_plan(
        views.station_vs_country_pm25(spark, awkward)
    ).partition("\n\n")
    assert tree.index("LeftSemi") > tree.rindex("HashAggregate")
    assert "EqualTo(parameter_code,pm25)" in details


def test_dominant_pollutant_avoids_sort_aggregate(spark, awkward):
    assert "SortAggregate" not in get_query_plan(
        time_series.dominant_pollutant(spark, awkward)
    )


def test_weather_bodies_are_parsed_once(spark, awkward):
    plan = get_query_plan(transforms.hourly_fact_build(spark, awkward))
    assert (plan.count("from_json("), plan.count("parseJson(")) == (1, 1)


def test_parallel_step_reuses_cached_dataframe(spark, awkward):
    responses_df = TableStore(spark, awkward).read(WEATHER_RESPONSES)

    def get_cached_plan() -> str:
        with persisted(spark.range(1)), persisted(
            parse_weather(responses_df)
        ) as parsed_df:
            return get_query_plan(get_rejected_rows(parsed_df))

    [plan] = run_in_parallel(spark, get_cached_plan)
    assert "InMemoryTableScan" in plan


def test_year_filter_prunes_partitions_and_is_pushed_down(spark, awkward, warehouse):
    star_tables = [HOURLY_FACT, STATIONS, COUNTRIES, POLLUTANTS]
    import_tables(warehouse, TableStore(spark, awkward), star_tables)
    extract_df = dashboards.filtered_star_extract(
        spark, warehouse.root, Selection(annee=[2023])
    )
    assert set(re.findall(r"period=(\d+)", " ".join(extract_df.inputFiles()))) == {
        "2023"
    }
    assert "GreaterThanOrEqual(date_heure_utc,2023-01-01T00:00)" in get_query_plan(
        extract_df
    )


@pytest.mark.parametrize(
    ("selection", "condition"),
    [
        (Selection(), "true"),
        (Selection(pays_code=["IND", "SEN"]), "pays_code IN ('IND', 'SEN')"),
        (
            Selection(ville=["ville"], annee=[2023, 2024]),
            "ville = 'ville' AND annee >= 2023",
        ),
        (
            Selection(station_code=["A", "B"], continent=["Europe"]),
            "station_code = 'A'",
        ),
        (Selection(parameter_code=["o3"]), "parameter_code = 'o3'"),
        (Selection(station_code=[]), "false"),
    ],
)
def test_dashboard_filters_apply_to_columns_not_in_output(
    spark, awkward, selection, condition
):
    sql = """
        SELECT year(date_heure_utc) AS annee, parameter_code, count(*) AS fact_rows
        FROM fait_pollution_heure JOIN dim_polluant USING (id_polluant)
        LEFT JOIN dim_station USING (id_station) LEFT JOIN dim_pays USING (id_pays)"""
    trend_df = dashboards.annual_trend(spark, awkward, selection)
    counts_df = trend_df.select("annee", "parameter_code", "fact_rows")
    assert_matches_sql(counts_df, awkward, f"{sql} WHERE {condition} GROUP BY ALL")


def test_station_map_keeps_selected_stations_without_matching_facts(spark, awkward):
    map_df = dashboards.station_map(
        spark, awkward, Selection(continent=["Asia"], annee=[1999])
    )
    assert rows_of(map_df, "station_code", "fact_rows", "mean_aqi") == [("B", 0, None)]


def test_views_support_dashboard_filters(spark, awkward):
    filtered_df = views.station_vs_country_pm25(
        spark, awkward, Selection(pays_code=["IND"])
    )
    expected_df = views.station_vs_country_pm25(spark, awkward).where(
        "pays_code = 'IND'"
    )
    assert rows_of(filtered_df) == rows_of(expected_df) != []
