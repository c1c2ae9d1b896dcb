"""Tests for business rules against manually calculated expected values."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from hazemart.functions.pollutants import (
    air_quality_score,
    exceeds_who_threshold,
    harmonized_value,
    standard_value,
)
from hazemart.functions.times import (
    calendar_attributes,
    timestamp_literal,
    local_time,
    resolve_timezone,
)
from hazemart.functions.weather_bands import BANDS, weather_bands
from hazemart.operators import request_windows
from hazemart.operators.backlog import simulate_catch_up
from hazemart.operators.readings import hourly_means
from hazemart.tables import HOURS, READINGS, STATIONS, WEATHER_HOURS, WEATHER_RESPONSES
from tests.support import at, create_df, rows_of

NOW = at("2024-01-31")
STATION_ACTIVE_PERIOD = {
    "datetime_first_utc": "2024-01-01",
    "datetime_last_utc": "2024-01-31",
}


def make_watermarks_df(spark, **watermarks):
    rows = [
        {"station_code": code, "date_heure_utc": watermark}
        for code, watermark in watermarks.items()
    ]
    return create_df(spark, READINGS, rows).selectExpr(
        "station_code", "parameter_code", "date_heure_utc AS mark_utc"
    )


def test_air_quality_score_and_who_threshold_flag(spark):
    cases = [
        ("no2", "25", 38, False),
        ("no2", "27", 41, True),
        ("o3", "100", 120, False),
        ("o3", "101.25", 122, True),
        ("pm10", "45", 90, False),
        ("pm10", "45.25", 91, True),
        ("pm25", "-3", 0, False),
        ("pm25", "0.125", 1, False),
        ("pm25", "15", 60, False),
        ("pm25", "15.0001", 60, True),
        ("pm25", "99999999", 500, True),
        ("so2", "999", 500, False),
    ]
    readings_df = create_df(
        spark, READINGS, [{"parameter_code": c[0], "valeur": c[1]} for c in cases]
    )
    scored_df = readings_df.select(
        "parameter_code", "valeur", air_quality_score(), exceeds_who_threshold()
    )
    assert rows_of(scored_df) == [
        (code, Decimal(value), *rest) for code, value, *rest in cases
    ]


@pytest.mark.parametrize(
    ("band", "labels"),
    [
        ("temp_bande", {-0.01: "tres froid", 0: "froid", 10: "modere", 20: "chaud"}),
        ("humidite_bande", {39.99: "sec", 40: "normal", 70: "normal", 70.01: "humide"}),
        ("vent_bande", {9.99: "calme", 10: "modere", 30: "modere", 30.01: "fort"}),
        (
            "pluie_classe",
            {-1: "legere", 0: "aucune", 2: "moderee", 10: "forte", None: "forte"},
        ),
    ],
)
def test_weather_band_boundaries(spark, band, labels):
    measure = BANDS[band][0]
    weather_df = create_df(spark, WEATHER_HOURS, [{measure: value} for value in labels])
    actual = rows_of(weather_df.select(measure, weather_bands()[band]))
    assert [label for _, label in actual] == list(labels.values())


def test_standard_value_converts_some_co_unit_variants_and_harmonized_value_converts_all(
    spark,
):
    expected = {
        "ug/m3": (0.5, 0.5),
        "UG M-3": (0.5, 0.5),
        "µg/m3 dry": (0.5, 0.5),
        "µg/m³": (500, 0.5),
        "μg/m3": (500, 0.5),
        "ppb": (500, 0.5 * 28.01 / 24.45),
        None: (500, None),
    }
    rows = [{"parameter_code": "co", "valeur": 500, "unite": unit} for unit in expected]
    converted_df = create_df(spark, READINGS, rows).select(
        "unite", standard_value(), harmonized_value()
    )
    for unit, standard, harmonized in converted_df.collect():
        assert (float(standard), harmonized) == pytest.approx(expected[unit])


def test_hourly_means_deduplicate_readings_and_round_once(spark):
    readings = {
        "one sensor": [(1, 10), (1, 10), (1, 40)],
        "tie": [(1, 1), (1, "1.0001")],
        "tie below zero": [(1, -1), (1, "-1.0001")],
        "two sensors": [(1, 10), (2, 10), (1, 40)],
    }
    rows = [
        {"station_code": code, "sensor_id": sensor_id, "valeur": value}
        for code, pairs in readings.items()
        for sensor_id, value in pairs
    ]
    means_df = hourly_means(create_df(spark, READINGS, rows))
    assert rows_of(means_df, "station_code", "string(valeur)", "readings") == [
        ("one sensor", "25.0000", 2),
        ("tie", "1.0001", 2),
        ("tie below zero", "-1.0001", 2),
        ("two sensors", "20.0000", 3),
    ]


def test_calendar_attributes_use_iso_week_with_calendar_year(spark):
    timestamps = ("2024-12-30 07:00", "2024-03-02")
    hours_df = create_df(spark, READINGS, [{"date_heure_utc": ts} for ts in timestamps])
    calendar_df = hours_df.select(
        *calendar_attributes("date_heure_utc", HOURS.columns).values()
    )
    assert rows_of(calendar_df) == [
        (date(2024, 3, 2), 2024, 1, 3, 9, 2, 0, "Saturday", True, "Printemps"),
        (date(2024, 12, 30), 2024, 4, 12, 1, 30, 7, "Monday", False, "Hiver"),
    ]


def test_local_time_falls_back_to_utc_without_exact_iana_name(spark):
    expected = {
        "Europe/Paris": "14:00",
        "Asia/Kathmandu": "17:45",
        "CET": "14:00",
        "EST": "07:00",
    }
    expected |= dict.fromkeys(
        ["europe/paris", "+02:00", "PST", "Local time", ""], "12:00"
    )
    stations_df = create_df(
        spark, STATIONS, [{"timezone_name": name} for name in expected]
    ).withColumns(
        {
            "zone": resolve_timezone(spark, "timezone_name"),
            "noon": timestamp_literal(at("2024-07-01 14:00+02:00")),
        }
    )
    actual = stations_df.select("timezone_name", local_time("noon", "zone")).collect()
    assert {name: f"{ts:%H:%M}" for name, ts in actual} == expected


def test_request_windows_resume_after_watermark(spark):
    codes = ["fresh", "marked", "silent"]
    periods = [
        STATION_ACTIVE_PERIOD,
        STATION_ACTIVE_PERIOD,
        {**STATION_ACTIVE_PERIOD, "datetime_last_utc": "2024-01-15"},
    ]
    stations = [
        {"station_code": code, **period}
        for code, period in zip(codes, periods, strict=True)
    ]
    pending_df = request_windows.with_pending_range(
        create_df(spark, READINGS, [{"station_code": code} for code in codes]),
        create_df(spark, STATIONS, stations),
        make_watermarks_df(spark, marked="2024-01-16 23:00"),
        NOW,
    )
    next_windows_df = request_windows.format_request_windows(
        request_windows.next_windows(pending_df)
    )
    assert rows_of(next_windows_df, "station_code", "datetime_from", "datetime_to") == [
        ("fresh", "2024-01-24T00:00:00Z", "2024-01-31T00:00:00Z"),
        ("marked", "2024-01-17T00:00:00Z", "2024-01-24T00:00:00Z"),
    ]
    backfill_df = request_windows.backfill_windows(pending_df).filter(
        "station_code = 'marked'"
    )
    assert rows_of(backfill_df, "window_no", "day(from_utc)", "day(to_utc)") == [
        (0, 17, 24),
        (1, 24, 31),
        (2, 31, 31),
    ]


def test_weather_windows_end_two_days_ago(spark):
    end_dates = {
        "bad mark": "2024-13-40",
        "current": "2024-01-29",
        "marked": "2024-01-20",
    }
    windows_df = request_windows.weather_windows(
        create_df(
            spark,
            STATIONS,
            [{"station_code": code, **STATION_ACTIVE_PERIOD} for code in end_dates],
        ),
        create_df(
            spark,
            WEATHER_RESPONSES,
            [{"station_code": c, "end_date": end_dates[c]} for c in end_dates],
        ),
        NOW,
    )
    assert rows_of(windows_df, "station_code", "start_date", "end_date") == [
        ("bad mark", "2024-01-01", "2024-01-29"),
        ("marked", "2024-01-21", "2024-01-29"),
    ]


def test_catch_up_advances_past_169_hour_gap_and_stalls_at_170(spark):
    watermark = at("2024-01-01")
    hours = [
        watermark + timedelta(hours=offset)
        for offset in (0, 1, 170, 171, 340, 510, 511)
    ]
    result_df = simulate_catch_up(
        create_df(spark, READINGS, [{"date_heure_utc": hour} for hour in hours]),
        create_df(spark, WEATHER_HOURS, [{"bucket_utc": hour} for hour in hours]),
        create_df(spark, STATIONS, [STATION_ACTIVE_PERIOD]),
        make_watermarks_df(spark, A=watermark),
        NOW,
    )
    assert rows_of(result_df) == [("A", "pm25", watermark, 4, 4, hours[4], 2)]
