"""A small synthetic warehouse and input batch with deliberate edge cases and malformed data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from hazemart import tables
from hazemart.functions.times import HOUR
from tests.bodies import GATEWAY_ERROR, location, reading, results, weather
from tests.support import Rows, at

# The last two codes sort differently by code point and by UTF-16 code unit.
STATION_CODES = ("A", "B", "C", "D", "E", "EAST", "WEST", "POLE", "Ａ", "\U0001f30d")
UNITS = (
    "ug/m3",
    "µg/m3",
    "μg/m3",
    "µg/m³",
    "UG M-3",
    "mg/m3",
    "ppb",
    "PPM",
    "",
    None,
    "u" * 31,
)
MALFORMED_BODIES = (
    GATEWAY_ERROR,
    "",
    "  \n",
    "null",
    "[1]",
    "{}",
    "{'results': []}",
    '{"results": null, "hourly": 5}',
    '{"results": {"value": 1}, "hourly": {"time": "2025-01-01T00:00"}}',
    '{"results": [], "hourly": {"time": []}}',
    '{"results": [null, 3, "x", []], "hourly": {"time": [null, 3, "x", []]}}',
    '{"results": []} trailing',
    '{"results": []}]',
    '{"results": []},{"results": []}',
    '{"results": [{"value": 1',
)
START = at("2024-12-31 20:00")


def build_edge_case_tables() -> dict[tables.Table, Rows]:
    """Build deterministic rows for all twelve tables."""
    rng = Random(7)
    return {
        tables.COUNTRIES: _countries(),
        tables.STATIONS: _stations(),
        tables.POLLUTANTS: [
            {"id_polluant": pollutant_id, "parameter_code": code}
            for pollutant_id, code in enumerate(
                ("pm25", "o3", "no2", "co", "PM25", "bc"), start=1
            )
        ],
        tables.WEATHER_CLASSES: [
            dict(zip(tables.WEATHER_CLASSES.columns, row, strict=True))
            for row in (
                (1, "froid", "normal", "modere", "aucune", "archive"),
                (2, "froid", "normal", "modere", "aucune", "other"),
                (2**63 - 1, "Chaud", "sec", "calme", "forte", "archive"),
            )
        ],
        tables.HOURLY_FACT: _hourly_facts(rng),
        tables.ANNUAL_FACT: _annual_facts(rng),
        tables.REFRESH_LOG: _refresh_log(),
        tables.READINGS: _readings(rng),
        tables.LOCATION_RESPONSES: _with_malformed_and_duplicate_fetches(
            _location_responses()
        ),
        tables.MEASUREMENT_RESPONSES: _with_malformed_and_duplicate_fetches(
            _measurement_responses(rng)
        ),
        tables.WEATHER_RESPONSES: _with_malformed_and_duplicate_fetches(
            _weather_responses(rng)
        ),
        tables.INDICATOR_RECORDS: _indicator_records(),
    }


def _with_malformed_and_duplicate_fetches(responses: list[dict]) -> list[dict]:
    """Append the malformed bodies, assign fetch ids and duplicate every fourth row."""
    all_responses = [*responses, *({"api_result": body} for body in MALFORMED_BODIES)]
    rows = [
        {"fetch_id": 2**40 + index, **row} for index, row in enumerate(all_responses)
    ]
    return rows + rows[::4]


def _hours(start: datetime, count: int) -> list[str]:
    return [
        (start + step * HOUR).isoformat(timespec="minutes") for step in range(count)
    ]


def _countries() -> Rows:
    rows = (
        (1, "FRA", "Twin", "Europe", True),
        (2, "IND", "Twin", "Asia", True),
        (3, "SEN", "Asleep", "Unknown", False),
        (4, "BRA", "Unwatched", "Other", True),
        (2**62, "EGY", "Asleep too", "Africa", False),
    )
    return [dict(zip(tables.COUNTRIES.columns, row, strict=True)) for row in rows]


def _stations() -> Rows:
    station_overrides = (
        {"ville": "Ville", "timezone_name": "Europe/Paris"},
        {"ville": "ville", "timezone_name": "Asia/Kathmandu", "id_pays": 2},
        {"latitude": 1.01, "is_active": False, "timezone_name": "europe/paris"},
        {"latitude": 1.017, "id_pays": 5, "location_id": 1, "timezone_name": "+02:00"},
        {
            "latitude": 1.034,
            "id_pays": 3,
            "datetime_last_utc": "2024-07-07 23:59:59.999999",
        },
        {
            "longitude": 179.999,
            "datetime_last_utc": "2024-07-08",
            "type_zone": "z" * 31,
        },
        {
            "longitude": -179.999,
            "datetime_last_utc": "2026-01-01",
            "timezone_name": "PST",
        },
        {"latitude": 90, "datetime_first_utc": "2025-01-01 00:00:00.5"},
        {"latitude": 89.995, "longitude": 180, "datetime_first_utc": "2025-01-03"},
        {"latitude": 89.995, "longitude": 0, "datetime_first_utc": "2010-01-01"},
    )
    return [
        {
            "id_station": station_id,
            "station_code": code,
            "location_id": station_id,
            **overrides,
        }
        for station_id, (code, overrides) in enumerate(
            zip(STATION_CODES, station_overrides, strict=True), start=1
        )
    ]


def _hourly_facts(rng: Random) -> Rows:
    """Build series across a year end and both DST transitions, with gaps, ties and orphan keys."""
    facts = {}
    for station in (1, 2, 3, 4, 5, 7, 11):
        for pollutant in rng.sample(range(2, 8), 3) + [1]:
            for start in (
                "2021-03-27 10:00",
                "2023-10-28 20:00",
                "2023-12-31",
                "2024-12-20",
            ):
                for step in range(rng.choice((1, 30, 50))):
                    if rng.random() < 0.9:
                        offset = timedelta(minutes=rng.choice((0,) * 30 + (20,)))
                        time = at(start) + step * HOUR + offset
                        facts[station, pollutant, time] = _fact_measures(rng)
    for station in (9, 10):
        for hours in (0, 169, 339):
            facts[station, 1, at("2022-05-01") + hours * HOUR] = {
                "indice_aqi": 500,
                "valeur": 0.1,
            }
    facts[1, 1, START] = {
        "valeur": "99999999.9999",
        "inserted_at_utc": "2024-12-31 02:00",
    }
    return [
        {
            "id_station": station,
            "id_polluant": pollutant,
            "date_heure_utc": time,
            **measures,
        }
        for (station, pollutant, time), measures in facts.items()
    ]


def _fact_measures(rng: Random) -> dict:
    value = rng.choice((15, 25, 25, 0, -3.5, round(rng.uniform(0, 120), 4)))
    return {
        "id_meteo_classe": rng.choice((1, 1, 2, 3, 2**63 - 1)),
        "valeur": value,
        "indice_aqi": rng.choice((0, 60, 60, 500)),
        "seuil_oms_depasse": value > 15,
        "temperature_c": round(rng.uniform(-9, 30), 2),
        "humidite_relative_pct": rng.randint(20, 100),
        "vitesse_vent_10m_ms": round(rng.uniform(0, 9), 2),
        "precipitation_mm": rng.choice((0,) * 40 + (2.5,)),
        "inserted_at_utc": rng.choice(("2024-12-30", "2024-12-31 01:59:59.999999")),
    }


def _annual_facts(rng: Random) -> Rows:
    return [
        {
            "id_pays": country,
            "annee": year,
            "indicator_code": code,
            "indicator_valeur": rng.choice((10.1, 10.1, round(rng.uniform(1, 90), 6))),
        }
        for country in (1, 2, 3, 4, 5)
        for year in (2016, 2017, 2018, 2019, 2021, 2023, 2024)
        for code in ("PM25_EXPOSURE", "AIR_POLLUTION_DEATH_RATE", "pm25_exposure")
        if year == 2019 or rng.random() < 0.8
    ]


def _refresh_log() -> Rows:
    unfinished = dict.fromkeys(
        (
            "finished_at_utc",
            "pollution_rows_after",
            "annual_indicator_rows_after",
            "message",
        )
    )
    running = {"refresh_type": "incremental", "status": "running", **unfinished}
    return [
        {
            "id_refresh": 2**40,
            "started_at_utc": "2024-10-01",
            "pollution_rows_before": 9,
        },
        {"id_refresh": 3, "started_at_utc": "2024-12-31", **running},
        {"id_refresh": 5, "started_at_utc": "2024-12-31", **running},
        {"id_refresh": 8, "started_at_utc": "2024-12-30", **running},
        {
            "id_refresh": 9,
            "started_at_utc": "2025-01-02",
            **running,
            "refresh_type": "backfill",
        },
    ]


def _readings(rng: Random) -> Rows:
    rows = [
        {
            "station_code": rng.choice(
                (*STATION_CODES, "A", "A", "a", " A", "UNKNOWN")
            ),
            "sensor_id": rng.choice((1, 2, 2**62)),
            "parameter_code": rng.choice(
                ("pm25", "pm25", "co", "nox", "o3", "PM25", "bc")
            ),
            "date_heure_utc": START + timedelta(minutes=30 * rng.randrange(24)),
            "valeur": rng.choice(
                (15, "15.0001", -999, 9999, round(rng.uniform(-1, 40), 4))
            ),
            "unite": rng.choice(UNITS),
            "received_at_utc": START + timedelta(milliseconds=rng.randrange(10**8)),
        }
        for _ in range(900)
    ]
    redelivered = [{**row, "received_at_utc": "2025-01-03"} for row in rows[:100]]
    with_nulls = [
        {**row, rng.choice(("valeur", "date_heure_utc")): None} for row in rows[:40]
    ]
    stuck_sensor = [
        {
            "sensor_id": 5,
            "date_heure_utc": START - step * 7 * HOUR,
            "valeur": int(step in (12, 24)),
        }
        for step in range(60)
    ]
    backlog = [
        {"station_code": "B", "date_heure_utc": at("2024-12-19") + step * 5 * HOUR}
        for step in range(60)
    ]
    edge_cases = [
        {"station_code": "MUTE", "valeur": None, "date_heure_utc": None},
        {"sensor_id": 6, "date_heure_utc": "2025-01-03 02:00"},
        {
            "station_code": "D",
            "date_heure_utc": "2021-01-01 00:00:00.5",
            "received_at_utc": "2021-01-01",
        },
    ]
    return (
        rows
        + rows[:50]
        + redelivered
        + with_nulls
        + stuck_sensor
        + backlog
        + edge_cases
    )


def _location_responses() -> list[dict]:
    stale_time = {"utc": "2024-07-08T01:59:59+02:00"}
    sensors = [
        {"id": sensor_id, "parameter": {"name": name}}
        for sensor_id, name in (
            (12, "NO2"),
            ("0013", "co"),
            (14.0, "co"),
            (-15, "co"),
            (2**63, "co"),
            (None, "co"),
            (16, "o3 "),
            (17, "temperature"),
        )
    ] + [{"id": 18, "parameter": "pm25"}, None]
    flat_coords = {
        "coordinates": {"latitude": "", "longitude": ""},
        "latitude": "1e1",
        "longitude": -5e-7,
    }
    overflow_coords = {"latitude": 999.9999996, "longitude": 1}
    rows = (
        (
            "A",
            "FRA",
            "Zeta",
            results(location(id=2, name="Other"), location(sensors=sensors)),
        ),
        (
            "A",
            "FRA",
            "Zeta",
            results(location(id="x1", name="Later but not asked for")),
        ),
        (
            "B",
            "IND",
            "India",
            results(location(datetimeLast=stale_time), location(id=2)),
        ),
        (
            "C",
            "SEN",
            "Awake",
            "\n" + json.dumps(location(name="", locality="", city="Town")),
        ),
        (
            "NEW",
            "FRA",
            "Éta",
            results(location(id="001", timezone="z" * 60, **flat_coords)),
        ),
        (
            "NEWER",
            "CHN",
            "China",
            results(location(locality=None, locationType="🌍" * 40)),
        ),
        ("POLE", "fra", "Lower", results(location())),
        ("WEST", "FRA\n", "Broken", results(location())),
        ("D", "FRA", "Zeta", results(location(coordinates=overflow_coords))),
        (
            "E",
            "FRA",
            "Zeta",
            results(location(coordinates=None, latitude=1, longitude=1)),
        ),
        ("EAST", "FRA", "Zeta", results(location(datetimeFirst={"utc": "2024"}))),
    )
    columns = ("station_code", "pays_code", "pays_nom", "api_result")
    return [dict(zip(columns, row, strict=True), city=None) for row in rows]


def _measurement_responses(rng: Random) -> list[dict]:
    values = (
        "21",
        " 7 ",
        "1e1",
        5e-5,
        -5e-5,
        1e8,
        "",
        None,
        "n/a",
        "NaN",
        True,
        [1],
        "１２",
    )
    times = (
        "2025-01-01T05:30:00+05:30",
        "2024-12-31T22:15-0200",
        "2025-01-01T00:10:00.123456",
        "2025-02-30T00:00:00Z",
        "2025",
        "pending",
        "",
        None,
    )
    schema_variants = (
        {"value": 8, "datetimeTo": {"utc": "2025-01-01T01:00:00Z"}},
        reading(500, parameter="CO", unit="µg/m3"),
        reading(501, parameter={"name": "co", "units": ""}, unit="é" * 40),
        reading(1, parameter={"units": "ppb"}),
        reading(2, parameter={"name": ""}),
        reading(3, parameter=""),
        reading(4, parameter="pm25 "),
        reading(5, "", datetimeFrom={"utc": "2025-01-01T02:00:00Z"}),
        reading(6, "pending", datetimeFrom={"utc": "2025-01-01T02:00:00Z"}),
        reading(7, period="none", datetimeFrom={"utc": "2025-01-01T02:00:00Z"}),
    )
    edge_case_body = results(
        *map(reading, values), *(reading(9, time) for time in times), *schema_variants
    )
    well_formed = [
        {
            "station_code": code,
            "sensor_id": sensor_id,
            "api_result": results(
                *(
                    reading(round(rng.uniform(-1, 130), 5), time, parameter=pollutant)
                    for time in _hours(START, 8)
                    for pollutant in ("pm25", "nox", "no2")
                )
            ),
        }
        for sensor_id in (1, 2)
        for code in ("A", "B", "C", "NEW", "UNKNOWN")
    ]
    return [
        {"api_result": edge_case_body},
        {"api_result": edge_case_body, "sensor_id": 2},
        *well_formed,
    ]


def _weather_responses(rng: Random) -> list[dict]:
    def random_response(code: str, start: datetime, count: int, end_date: str) -> dict:
        def sample_values(*boundary_values: object) -> list:
            invalid_values = (None, "", "n/a", 9999.995, True, [1, 2], "1,5", "null")
            return [
                rng.choice(boundary_values * 12 + invalid_values) for _ in range(count)
            ]

        body = weather(
            _hours(start, count),
            temperature_2m=sample_values(-0.004, -0.005, 0, "9.995", 10, 19.99, 2e1),
            relative_humidity_2m=sample_values(39.99, 39.995, 40, 70, 70.004, 70.005),
            wind_speed_10m=sample_values(0.09, -0.09, 9.99, 10, 30, 30.01),
            precipitation=sample_values(0, 0.004, 0.005, -1, 2, 10),
        )
        return {"station_code": code, "end_date": end_date, "api_result": body}

    duplicate_times = [
        "2025-01-01T00:00",
        "2025-01-01T01:00+01:00",
        "2025-01-01T01:30",
        "--",
        None,
    ]
    return [
        random_response("A", START, 10, "2025-01-01"),
        random_response("B", at("2024-12-19"), 320, "2025-01-02"),
        random_response("C", START, 12, "2025-01-01"),
        random_response("EAST", START, 12, "2025-13-40"),
        random_response(STATION_CODES[-1], START, 12, "2024-12-30\n"),
        random_response(STATION_CODES[-2], START, 12, ""),
        random_response("NEW", START, 8, "20250101"),
        random_response("A", START + 2 * HOUR, 6, "2024-12-31"),
        {"api_result": weather(duplicate_times, temperature_2m=[1, 2, 3, 4, 5])},
        {
            "station_code": "D",
            "api_result": weather(_hours(START, 3), precipitation=[0, 0]),
        },
        {
            "station_code": "E",
            "api_result": weather(["2020-02-29T23:00"], precipitation=...),
        },
        {"station_code": "E", "api_result": weather(...)},
        {
            "station_code": "E",
            "api_result": weather(_hours(at("2021-01-03"), 1), precipitation=""),
        },
    ]


def _indicator_records() -> Rows:
    csv_records = (
        "Header,FRA,2000,1",
        "France,FRA,2024,10.25",
        "France again,FRA,2024,10.2500004",
        "France,FRA,2023,1",
        "France,FRA,2023,2",
        "France,FRA,2022,-0.0000005",
        "France,FRA,2022,no data",
        '"Ind, ""ia""\r\nrevised", IND ," 2019 ",\t7 ,extra,"more"',
        "Senegal,SEN,2020,3\r",
        "Line\nbreak,CHN,2020,4",
        "Egypt,EGY,2020,5",
        "World,OWID_WRL,2024,31.0",
        "Europe,,2024,14.0",
        "Brazil,BRA,19,1",
        "Brazil,BRA,２０１２,1",
        "Brazil,BRA,2011,1e3",
        "Brazil,BRA,2012,.5",
        "Brazil,BRA,2013,99999999.9999995",
        "Brazil,BRA,2014",
        '"Unclosed,BRA,2015,1',
        'Str"ay,BRA,2015,1',
        ' "Padded",BRA,2015,1',
        "Back\\slash,BRA,2015,1",
        '"Ends in backslash\\",BRA,2010,1',
        "#not a comment",
        ",,,",
        '""',
        "",
        " \t\n",
    )
    return [
        {"dataset": dataset, "record_no": record_no, "record_text": text}
        for dataset in ("pm25", "air_death", "other")
        for record_no, text in enumerate(csv_records, start=1)
    ]
