"""Tests that optimizations of the per-row work in a refresh apply and preserve results."""

from __future__ import annotations

from itertools import product

import pyarrow as pa

from hazemart.functions.parsing import all_plain_numeric_sql, to_clamped_decimal, number
from hazemart.functions.times import is_null_or_on_dates
from hazemart.operators.readings import parse_measurements
from hazemart.operators.responses import get_valid_rows, get_rejected_rows
from hazemart.operators.weather import clean_weather, parse_weather
from hazemart.plans import loads
from hazemart.plans.staging import stage_readings
from hazemart.tables import (
    MEASUREMENT_RESPONSES,
    READINGS,
    STATIONS,
    WEATHER_HOURS,
    WEATHER_RESPONSES,
)
from tests.bodies import reading, results, weather
from tests.scaling.conftest import get_physical_plan
from tests.support import at, create_df, rows_of

NOW = at("2025-01-04")


def parse(spark, *items):
    responses = create_df(
        spark, MEASUREMENT_RESPONSES, [{"api_result": results(*items)}]
    )
    return parse_measurements(responses.repartition(1))


def test_reading_is_cast_once_regardless_of_structure(spark):
    # The malformed readings are synthetic.
    malformed = {
        "value": 2,
        "parameter": "",
        "period": 7,
        "datetimeTo": {"utc": "2025-01-02"},
        "unit": 5,
    }
    parsed_df = parse(spark, malformed, None, [1], reading(None, Value=3))
    assert "$.period" not in get_physical_plan(parsed_df)
    assert rows_of(
        get_valid_rows(parsed_df), "parameter_code", "date_heure_utc", "valeur", "unite"
    ) == [("pm25", at("2025-01-02"), 2, "5")]
    assert rows_of(
        get_rejected_rows(parsed_df), "position", "reason", "left(content, 10)"
    ) == [
        (1, "bad_time", "null"),
        (2, "bad_time", "[1]"),
        (3, "bad_value", '{"Value":3'),
    ]


def test_readings_are_deduplicated_only_during_staging(spark, warehouse, monkeypatch):
    warehouse.replace(STATIONS, create_df(spark, STATIONS, [{}]))
    warehouse.replace(WEATHER_HOURS, create_df(spark, WEATHER_HOURS, [{}]))
    parsed_df = parse(spark, reading(1), reading(1), reading(3))
    stage_readings(warehouse, parsed_df, warehouse.read(STATIONS), NOW)
    batches = []
    monkeypatch.setattr(
        loads, "merge_facts", lambda store, fact, rows, now: batches.append(rows)
    )
    loads.load_staged_readings(warehouse, NOW)
    aggregates = [
        node for node in get_physical_plan(*batches).splitlines() if "Aggregate" in node
    ]
    assert aggregates and not any("sensor_id" in node for node in aggregates)
    assert rows_of(*batches, "valeur") == [(2,)]


def test_date_filter_is_pushed_down_to_scan(spark, warehouse):
    matching_times = ["2024-01-02", "2024-01-04 23:59:59.999999", None]
    times = [*matching_times, "2024-01-01 23:59:59.999999", "2024-01-03", "2024-01-05"]
    rows = [{"sensor_id": n, "date_heure_utc": time} for n, time in enumerate(times)]
    warehouse.replace(READINGS, create_df(spark, READINGS, rows))
    readings_df = warehouse.read(READINGS)
    date_filter = is_null_or_on_dates("date_heure_utc", ["2024-01-04", "2024-01-02"])
    assert "Or(IsNull(date_heure_utc),And(GreaterThanOrEqual" in get_physical_plan(
        readings_df.filter(date_filter)
    )
    assert rows_of(readings_df.filter(date_filter), "sensor_id") == [(0,), (1,), (2,)]
    assert rows_of(readings_df.filter(~date_filter), "sensor_id") == [(3,), (4,), (5,)]
    extreme_date_filter = is_null_or_on_dates(
        "date_heure_utc", ["+10000-01-01", "2024-01-03", "-0001-12-31"]
    )
    assert rows_of(readings_df.filter(extreme_date_filter), "sensor_id") == [(2,), (4,)]


def test_plain_numeric_fast_path_matches_validated_parsing(spark):
    texts = ["".join(chars) for n in range(6) for chars in product("-.059 ,", repeat=n)]
    df = spark.createDataFrame(pa.table({"text": [*texts, "１", "1d", "NaN", None]}))
    is_plain = all_plain_numeric_sql("array(text)")
    is_equal = number("text", "decimal(6,2)", is_plain).eqNullSafe(
        number("text", "decimal(6,2)")
    )
    is_equal &= to_clamped_decimal("text", is_plain).eqNullSafe(
        to_clamped_decimal("text")
    )
    assert df.filter(~is_equal).isEmpty()


def test_wind_speed_conversion_matches_division_for_all_values(spark):
    responses = create_df(
        spark, WEATHER_RESPONSES, [{"api_result": weather(["2025-01-01T00:00"])}]
    )
    speed_expr = "CAST(id * 0.01 AS decimal(6,2)) AS wind_speed_10m_kmh"
    speeds_df = spark.range(-999_999, 1_000_000).selectExpr(speed_expr)
    cleaned_df = clean_weather(
        speeds_df.crossJoin(parse_weather(responses).drop("wind_speed_10m_kmh"))
    )
    matching_df = cleaned_df.filter(
        "vitesse_vent_10m_ms = CAST(wind_speed_10m_kmh / 3.6 AS decimal(6,2))"
    )
    assert matching_df.count() == 1_999_999
