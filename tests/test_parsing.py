"""Tests for parsing numbers, timestamps, JSON bodies and CSV records. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from hazemart.functions.parsing import parse_iso_timestamp, number
from hazemart.operators.readings import parse_measurements
from hazemart.operators.responses import (
    get_valid_rows,
    get_rejected_rows,
    with_parsed_body,
    with_body_field,
)
from hazemart.operators.stations import (
    deduplicate_locations,
    country_name_conflicts,
    parse_locations,
)
from hazemart.operators.weather import (
    parse_weather,
    compute_seed_classes,
    weather_hours,
    extract_weather_timestamps,
)
from hazemart.sources.indicator_files import (
    read_indicator_csv,
    read_records,
    write_indicator_csv,
)
from hazemart.sources.registry import read_registry
from hazemart.tables import (
    EXPOSURE_CSV,
    INDICATOR_RECORDS,
    LOCATION_RESPONSES,
    MEASUREMENT_RESPONSES,
    STATION_REGISTRY,
    WEATHER_RESPONSES,
)
from tests.bodies import GATEWAY_ERROR, location, reading, results, weather
from tests.support import assert_same_rows, at, create_df, rows_of

NOW = at("2025-01-04 02:00")
HOURS = ["2025-01-01T00:00", "2025-01-01T01:00", "2025-01-01T02:00"]


def evaluate_expression(spark, expression, texts) -> dict:
    df = spark.createDataFrame(pa.table({"text": list(texts)}))
    return dict(df.select("text", expression).collect())


def make_responses_df(spark, table, *bodies):
    rows = [
        {"fetch_id": fetch_id, "api_result": body}
        for fetch_id, body in enumerate(bodies)
    ]
    return create_df(spark, table, rows)


def test_numbers_round_half_away_from_zero_and_invalid_input_is_null(spark):
    valid_inputs = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1e2": "100",
        "5E-3": "0.01",
        ".5": "0.5",
    }
    invalid_inputs = [
        "9999.995",
        "",
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "１",
        "1e-999999999",
    ]
    expected = {text: Decimal(value) for text, value in valid_inputs.items()}
    expected |= dict.fromkeys(invalid_inputs)
    assert (
        evaluate_expression(spark, number("text", "decimal(6,2)"), expected) == expected
    )


def test_iso_timestamps_convert_to_utc_and_invalid_input_is_null(spark):
    expected = {
        "2024-01-01T05:30:00+05:30": at("2024-01-01"),
        "2024-01-01T05:30+0530": at("2024-01-01"),
        "2023-12-31T22:00-02": at("2024-01-01"),
        "2024-01-01T00:00Z": at("2024-01-01"),
        "2024-03-31T02:30": at("2024-03-31 02:30"),
        "2024-01-01T00:00:00.25Z": at("2024-01-01 00:00:00.25"),
    } | dict.fromkeys(
        ["2024", "10:00:00", "2023-02-29T00:00", "2024-1-1", "2024-01-01T00:00\n"]
    )
    assert evaluate_expression(spark, parse_iso_timestamp("text"), expected) == expected


def test_both_json_parsers_match_python_json_validation(spark):
    def is_valid_json(body: str) -> bool:
        try:
            json.loads(body, parse_constant=int)
        except ValueError:
            return False
        return True

    valid_body = weather(HOURS[:2], note={"a": [1, 'q"q']})
    rng = Random(1)
    bodies = [valid_body[:length] for length in range(len(valid_body) + 1)]
    for _ in range(400):
        offset = rng.randrange(len(valid_body) + 1)
        mutation = rng.choice([*"{}[],:\"' \\0x", "NaN", ""])
        bodies.append(
            valid_body[:offset] + mutation + valid_body[offset + rng.randint(0, 1) :]
        )
    bodies += [
        valid_body + suffix
        for suffix in ("]", "]}", ",1", ',"a":1', valid_body, "\r\n")
    ]
    bodies += ['{"hourly":1,"hourly":2}', '"text"', "null", "1 2", "\ufeff{}"]

    responses_df = make_responses_df(spark, WEATHER_RESPONSES, *bodies)
    expected = list(enumerate(map(is_valid_json, bodies)))
    assert (
        rows_of(with_parsed_body(responses_df), "fetch_id", "document IS NOT NULL")
        == expected
    )
    typed_df = with_body_field(
        responses_df,
        "hourly",
        "struct<time: array<string>, precipitation: array<string>>",
    )
    assert rows_of(typed_df, "fetch_id", "is_json") == expected


@pytest.mark.parametrize(
    ("fetches", "chosen"),
    [
        ([[2, 1], [3]], "0/1"),
        ([["0001"], [2]], "0/0"),
        ([[1], [1, 1]], "1/0"),
        ([[1.0], [2, 3]], "1/0"),
    ],
)
def test_deduplication_prefers_requested_id_then_latest_fetch_then_first_position(
    spark, fetches, chosen
):
    bodies = [
        results(
            *[
                location(id=location_id, name=f"{fetch_id}/{position}")
                for position, location_id in enumerate(ids)
            ]
        )
        for fetch_id, ids in enumerate(fetches)
    ]
    deduplicated_df = deduplicate_locations(
        parse_locations(make_responses_df(spark, LOCATION_RESPONSES, *bodies)), NOW
    )
    assert rows_of(deduplicated_df, "station_nom") == [(chosen,)]


def test_is_active_uses_midnight_cutoff_after_deduplication(spark):
    def make_body(last_seen: str) -> str:
        return results(location(datetimeLast={"utc": last_seen}), location(id=2))

    rows = [
        {"station_code": "ON", "api_result": make_body("2024-07-08T00:00:00Z")},
        {"station_code": "OFF", "api_result": make_body("2024-07-07T23:59:59Z")},
    ]
    deduplicated_df = deduplicate_locations(
        parse_locations(create_df(spark, LOCATION_RESPONSES, rows)), NOW
    )
    assert rows_of(deduplicated_df, "station_code", "is_active") == [
        ("OFF", False),
        ("ON", True),
    ]


def test_invalid_locations_are_rejected_with_reason(spark):
    body = results(
        location(), location(coordinates=None), location(datetimeLast={"utc": "soon"})
    )
    parsed_df = parse_locations(
        make_responses_df(spark, LOCATION_RESPONSES, GATEWAY_ERROR, body)
    )
    assert rows_of(
        get_rejected_rows(parsed_df),
        "fetch_id",
        "position",
        "reason",
        "left(content, 6)",
    ) == [
        (0, None, "not_json", "<html>"),
        (1, 1, "bad_coordinates", '{"coor'),
        (1, 2, "bad_dates", '{"coor'),
    ]


def test_country_name_conflicts_are_reported(spark):
    names = [("FRA", "Zeta"), ("FRA", "Éta"), ("FRA", "Éta"), ("IND", "India")]
    stations_df = create_df(
        spark, STATION_REGISTRY, [{"pays_code": c, "pays_nom": n} for c, n in names]
    )
    assert rows_of(country_name_conflicts(stations_df)) == [
        ("FRA", "Zeta", 1, True),
        ("FRA", "Éta", 2, False),
    ]


def test_measurement_schema_variants_are_parsed_and_invalid_rows_rejected(spark):
    body = results(
        reading(10, parameter={"name": "PM25", "units": "ug/m3"}),
        {
            "value": "21",
            "parameter": "o3",
            "unit": "ppb",
            "datetimeFrom": {"utc": HOURS[1]},
        },
        {"value": -8e-5, "datetimeTo": {"utc": HOURS[2]}},
        reading(1, parameter="temperature"),
        reading(1, parameter={"units": "ppb"}),
        reading(1, "pending"),
        reading(1e8),
    )
    parsed_df = parse_measurements(
        make_responses_df(spark, MEASUREMENT_RESPONSES, body, "{}", "{", results())
    )
    assert rows_of(
        get_valid_rows(parsed_df), "date_heure_utc", "parameter_code", "valeur", "unite"
    ) == [
        (at(HOURS[0]), "pm25", 10, "ug/m3"),
        (at(HOURS[1]), "o3", 21, "ppb"),
        (at(HOURS[2]), "pm25", Decimal("-0.0001"), "unknown"),
    ]
    assert rows_of(get_rejected_rows(parsed_df), "fetch_id", "position", "reason") == [
        (0, 4, "unnamed_pollutant"),
        (0, 5, "bad_time"),
        (0, 6, "bad_value"),
        (1, None, "no_results"),
        (2, None, "not_json"),
    ]


def test_short_precipitation_array_truncates_weather_rows_but_not_timestamps(spark):
    responses_df = make_responses_df(
        spark, WEATHER_RESPONSES, weather(HOURS, precipitation=[None, 0.4])
    )
    assert rows_of(weather_hours(responses_df), "precipitation_mm", "rain_flag") == [
        (0, False),
        (Decimal("0.4"), True),
    ]
    assert rows_of(
        get_rejected_rows(parse_weather(responses_df)), "position", "reason"
    ) == [(2, "uneven_arrays")]
    assert extract_weather_timestamps(responses_df).count() == 3


def test_timestamps_are_parsed_when_a_measure_is_not_an_array(spark):
    parsed_df = parse_weather(
        make_responses_df(spark, WEATHER_RESPONSES, weather(HOURS[:1], precipitation=0))
    )
    assert rows_of(parsed_df, "bucket_utc", "reason") == [
        (at(HOURS[0]), "uneven_arrays")
    ]


def test_weather_values_are_rounded_from_full_precision(spark):
    body = weather(HOURS[:2], temperature_2m=[1.005, 7]).replace(
        "7]", "1.00499999999999999999]"
    )
    weather_df = weather_hours(make_responses_df(spark, WEATHER_RESPONSES, body))
    assert rows_of(weather_df, "hour(bucket_utc)", "string(temperature_c)") == [
        (0, "1.01"),
        (1, "1.00"),
    ]


def test_weather_deduplication_keeps_latest_valid_record_per_hour(spark):
    first_body = weather(HOURS, wind_speed_10m=[10, 10, 10])
    second_body = weather(HOURS, wind_speed_10m=["n/a", 30, 0.09])
    weather_df = weather_hours(
        make_responses_df(spark, WEATHER_RESPONSES, first_body, second_body)
    )
    assert rows_of(weather_df, "hour(bucket_utc)", "string(vitesse_vent_10m_ms)") == [
        (0, "2.78"),
        (1, "8.33"),
        (2, "0.03"),
    ]


def test_indicator_records_round_trip_through_csv(spark, tmp_path):
    rng, record_texts, expected = Random(2), [], []
    for _ in range(300):
        alphabet = 'ab ,"\r\n\t\\#é\ufeff'
        fields = ["".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(5)]
        fields = fields[: rng.randint(2, 5)]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        record_texts += [buffer.getvalue().removesuffix("\r\n"), 'unclosed,"quote']
        expected.append(
            [field.strip(" \t\r\n") or None for field in [*fields, "", ""][:4]]
        )
    records_df = create_df(
        spark,
        INDICATOR_RECORDS,
        [{"record_no": 2, "record_text": t} for t in record_texts],
    )
    write_indicator_csv(records_df, str(tmp_path / "csv"))
    actual_df = read_indicator_csv(spark, str(tmp_path / "csv"), EXPOSURE_CSV)
    assert_same_rows(actual_df.collect(), expected)


def test_body_with_spoofed_end_sentinel_is_invalid_json(spark):
    # Synthetic bodies that close the JSON wrapper early and append trailing garbage.
    suffixes = [
        f"{sentinel}}}{closing}"
        for sentinel in ("true", "0", "42")
        for closing in ("]", "]}")
    ]
    bodies = [f'{{"results":[]}},{{"end_of_body":{suffix} junk' for suffix in suffixes]
    responses_df = make_responses_df(spark, WEATHER_RESPONSES, *bodies)
    assert with_parsed_body(responses_df).filter("document IS NOT NULL").isEmpty()
    assert (
        with_body_field(responses_df, "results", "array<string>")
        .filter("is_json")
        .isEmpty()
    )


def test_seed_classes_are_computed_from_unrounded_values(spark):
    body = """{"hourly": {
        "temperature_2m": [9.99999999999999999, "-1e-300"],
        "relative_humidity_2m": [70.000000000000001, "39.999999999999999999999999"],
        "wind_speed_10m": [30.0000000000000000, 1e300], "precipitation": ["0e5", 1e-300]}}"""
    assert rows_of(
        compute_seed_classes(make_responses_df(spark, WEATHER_RESPONSES, body))
    ) == [
        ("froid", "humide", "modere", "aucune", "archive", 1),
        ("tres froid", "sec", "fort", "legere", "archive", 1),
    ]


def test_indicator_csv_columns_are_read_by_position(spark, tmp_path):
    csv_path = tmp_path / "exposure.csv"
    lines = [
        'Pays,Code,An,"Taux, moyen"',
        '" Côte ""Sud"" ",XCS,2019,1.5,x',
        "",
        "A,,1",
        "",
    ]
    csv_path.write_bytes("\r\n".join(lines).encode())
    write_indicator_csv(
        read_records(spark, str(csv_path), "pm25"), str(tmp_path / "csv")
    )
    assert rows_of(read_indicator_csv(spark, str(tmp_path / "csv"), EXPOSURE_CSV)) == [
        ("A", None, "1", None),
        ('Côte "Sud"', "XCS", "2019", "1.5"),
    ]


def test_read_registry_validates_header(spark, tmp_path):
    valid_path = tmp_path / "good.csv"
    swapped_path = tmp_path / "swapped.csv"
    valid_path.write_text(
        "pays_code,pays_nom,station_code,city,location_id\nFRA,France,A,,7\n"
    )
    swapped_path.write_text(
        "pays_nom,pays_code,station_code,city,location_id\nFrance,FRA,A,,7\n"
    )
    assert rows_of(read_registry(spark, str(valid_path))) == [
        ("FRA", "France", "A", None, 7)
    ]
    with pytest.raises(Py4JJavaError, match="header"):
        read_registry(spark, str(swapped_path)).collect()
