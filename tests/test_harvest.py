"""Tests for API ingestion against stubbed services. No test opens a network connection."""

from __future__ import annotations

import http.client
import io
import json
import time
import urllib.error
import urllib.request
from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pytest

from hazemart import tables
from hazemart.operators.readings import PAGE_SIZE, parse_measurements
from hazemart.operators.stations import SENSOR_KEY
from hazemart.plans import harvest, loads, refresh
from hazemart.sources.services import (
    HttpSession,
    Service,
    Transport,
    fetch_responses,
    http_get,
)
from hazemart.sources.store import TableStore
from tests.bodies import GATEWAY_ERROR, location, reading, results, weather
from tests.support import at, create_df, rows_of

# Dummy credential for these tests.
FAKE_API_KEY = "not-a-real-key"
NOW = at("2025-01-04 02:00")


def service(send, credential: str | None = None) -> Service:
    return Service(
        "https://service.example", credential, Transport(send, 2), backoff_seconds=0
    )


def test_retries_only_transient_failures(spark):
    attempts = Counter()

    def fake_send(request, headers, timeout):
        url = request["full_url"]
        attempts[url] += 1
        if url == "dead" or (url == "slow" and attempts[url] == 1):
            raise TimeoutError
        if url == "bug":
            raise RuntimeError(headers)
        return {"gone": 404, "busy": 429, "slow": 200}[
            url
        ], f"try {attempts[url]} in {timeout}"

    requests_df = spark.sql(
        "SELECT explode(array('bug', 'busy', 'dead', 'gone', 'slow')) AS full_url"
    )
    responses_df = fetch_responses(
        requests_df, service(fake_send, FAKE_API_KEY), last_fetch_id=41
    )
    assert rows_of(responses_df.drop("fetch_id")) == [
        ("bug", None, None, "RuntimeError"),
        ("busy", 429, "try 3 in 10.0", None),
        ("dead", None, None, "TimeoutError"),
        ("gone", 404, "try 1 in 10.0", None),
        ("slow", 200, "try 2 in 10.0", None),
    ]
    assert (
        len({row.fetch_id for row in responses_df.collect() if row.fetch_id > 41}) == 5
    )


def test_retry_respects_retry_after_delay(spark):
    call_times = []

    def fake_send(request, headers, timeout):
        call_times.append(time.monotonic())
        return (
            (429, "", 0.5)
            if len(call_times) == 1
            else (200, str(call_times[1] - call_times[0]))
        )

    [response] = fetch_responses(
        spark.sql("SELECT 'busy' AS full_url"), service(fake_send)
    ).collect()
    assert float(response.api_result) >= 0.5


def test_session_reuses_connection_and_closes_it_on_error(monkeypatch):
    events = []

    def fake_connect(host, timeout):
        def fake_request(method, target, headers):
            events.append(target)
            if target == "/broken":
                raise ConnectionResetError

        events.append((host, timeout))
        response = SimpleNamespace(
            status=429, read=lambda: b"wait", headers={"Retry-After": "7"}
        )
        return SimpleNamespace(
            request=fake_request,
            getresponse=lambda: response,
            close=lambda: events.append("closed"),
        )

    monkeypatch.setattr(http.client, "HTTPSConnection", fake_connect)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    session = HttpSession()
    for target in ("/a?b=1", "/c"):
        assert session({"full_url": f"https://service.example{target}"}, {}, 10) == (
            429,
            "wait",
            7,
        )
    with pytest.raises(ConnectionResetError):
        session({"full_url": "https://service.example/broken"}, {}, 10)
    assert events == [("service.example", 10), "/a?b=1", "/c", "/broken", "closed"]


def test_http_get_returns_error_body_and_omits_credential_on_redirect(monkeypatch):
    def fake_urlopen(http_request, timeout):
        assert (
            http_request.headers,
            list(http_request.unredirected_hdrs.values()),
        ) == ({}, [FAKE_API_KEY])
        raise urllib.error.HTTPError(
            http_request.full_url, 503, "", {}, io.BytesIO("fermé".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    request = {"full_url": "https://service.example"}
    assert http_get(request, {"X-API-Key": FAKE_API_KEY}, 10) == (503, "fermé", 0)


def test_default_transport_runs_on_executors(spark):
    requests_df = spark.sql("SELECT 'data:,caf%C3%A9' AS full_url")
    assert rows_of(
        fetch_responses(requests_df, Service("", attempts=1)), "api_result"
    ) == [("café",)]


def test_request_is_sent_once_and_credential_is_not_leaked(spark, warehouse, tmp_path):
    log_path = tmp_path / "sent"

    def fake_send(request, headers, timeout):
        with log_path.open("a") as log_file:
            print(
                request["full_url"],
                headers == {"X-API-Key": FAKE_API_KEY},
                file=log_file,
            )
        return 200, "{}"

    registry_df = create_df(spark, tables.STATION_REGISTRY, [{"location_id": 2**40}])
    authenticated_service = service(fake_send, FAKE_API_KEY)
    responses_df = harvest.fetch_locations(
        warehouse, registry_df, authenticated_service
    )
    artifacts = (
        authenticated_service,
        responses_df.collect(),
        warehouse.read(tables.LOCATION_RESPONSES).collect(),
    )
    assert FAKE_API_KEY not in repr(artifacts)
    assert (
        log_path.read_text() == "https://service.example/locations/1099511627776 True\n"
    )


def test_weather_errors_are_not_staged_and_existing_rows_are_preserved(
    spark, warehouse
):
    responses = {
        "0": (200, weather([])),
        "1": (200, GATEWAY_ERROR),
        "2": (400, weather([])),
    }
    staging_table = tables.WEATHER_RESPONSES
    warehouse.append(
        staging_table,
        create_df(spark, staging_table, [{"fetch_id": 7, "end_date": "old"}]),
    )
    windows_df = create_df(
        spark, staging_table, [{"end_date": end_date} for end_date in responses]
    )
    weather_service = service(lambda request, *_: responses[request["end_date"]])
    harvest.fetch_weather(
        warehouse, windows_df.drop("fetch_id", "api_result"), weather_service
    )
    staged_rows = rows_of(warehouse.read(staging_table), "end_date", "fetch_id > 7")
    assert staged_rows == [("0", True), ("old", False)]


def test_pagination_stops_at_partial_or_duplicate_page(spark, warehouse):
    pages = {
        "1": results(*[1] * PAGE_SIZE),
        "2": results(*[2] * PAGE_SIZE),
        "3": results(3),
    }

    def fake_send(request, headers, timeout):
        [page] = parse_qs(urlsplit(request["full_url"]).query).get("page", ["1"])
        return 200, pages[page if request["sensor_id"] == 1 else "1"]

    sensors_df = create_df(spark, tables.READINGS, [{"sensor_id": 1}, {"sensor_id": 2}])
    windows_df = sensors_df.selectExpr(
        *SENSOR_KEY, "'a' AS datetime_from", "'b' AS datetime_to"
    )
    harvest.fetch_measurements(
        warehouse, windows_df, service(fake_send), all_pages=True
    )
    staged_rows = rows_of(
        warehouse.read(tables.MEASUREMENT_RESPONSES), "sensor_id", "api_result"
    )
    assert staged_rows == [*((1, body) for body in pages.values()), (2, pages["1"])]


def test_harvest_fetches_new_station_then_resumes_incrementally(
    spark, warehouse, awkward, tmp_path
):
    bodies = {
        "/locations/1": results(location()),
        "/sensors/11/measurements": results(reading(20)),
        "": weather(["2025-01-01T00:00"]),
    }
    registry_df = create_df(spark, tables.STATION_REGISTRY, [{}])

    def run_harvest(folder: Path) -> tuple[TableStore, list[str]]:
        log_path = folder.with_suffix(".log")

        def fake_send(request, headers, timeout):
            url = urlsplit(request["full_url"])
            with log_path.open("a") as log_file:
                print(url.query, file=log_file)
            return 200, bodies[url.path]

        delivery = TableStore(spark, str(folder))
        summary_df = harvest.harvest(
            warehouse,
            delivery,
            registry_df,
            service(fake_send),
            service(fake_send),
            NOW,
        )
        assert set(rows_of(summary_df, "station_code", "requests", "landed")) == {
            ("A", 1, 1)
        }
        return delivery, sorted(log_path.read_text().split())

    delivery, query_strings = run_harvest(tmp_path / "first")
    assert query_strings == [
        "latitude=48.500000&longitude=2.250000&start_date=2024-01-01&end_date=2025-01-02&hourly="
        "temperature_2m%2Crelative_humidity_2m%2Cwind_speed_10m%2Cprecipitation&timezone=GMT",
        "limit=1000&datetime_from=2024-12-28T02:00:00Z&datetime_to=2025-01-04T00:00:00Z",
    ]
    loads.load_pollution(warehouse, delivery, NOW)
    assert rows_of(warehouse.read(tables.HOURLY_FACT), "valeur") == [(20,)]

    incremental_delivery, query_strings = run_harvest(tmp_path / "second")
    assert query_strings == [
        "limit=1000&datetime_from=2025-01-01T01:00:00Z&datetime_to=2025-01-04T00:00:00Z"
    ]
    with pytest.raises(ValueError, match="from scratch"):
        refresh.full_rebuild(
            warehouse, incremental_delivery, NOW, TableStore(spark, awkward)
        )
    assert rows_of(warehouse.read(tables.HOURLY_FACT), "valeur") == [(20,)]


def test_harvest_lands_all_backlog_pages_and_records_failures(
    spark, warehouse, tmp_path
):
    start = at("2024-12-14 01:00")
    times = [start + timedelta(minutes=1 + 5 * step) for step in range(1200)]
    times += [start + timedelta(days=days) for days in (8, 15, 20)]
    backlog = [
        reading(i, f"{timestamp.isoformat()}Z") for i, timestamp in enumerate(times)
    ]
    location_body = results(location())

    def fake_send(request, headers, timeout):
        url = urlsplit(request["full_url"])
        params = {name: value for name, (value,) in parse_qs(url.query).items()}
        if "limit" not in params:
            return 200, {"/locations/1": location_body}[url.path]
        window_start = params["datetime_from"]
        window_end = params["datetime_to"]
        in_window = [
            row
            for row in backlog
            if window_start <= row["period"]["datetimeFrom"]["utc"] <= window_end
        ]
        return 200, json.dumps(
            {"results": in_window[1000 * (int(params.get("page", 1)) - 1) :][:1000]}
        )

    for table in (tables.STATIONS, tables.POLLUTANTS, tables.HOURLY_FACT):
        warehouse.replace(
            table, create_df(spark, table, [{"date_heure_utc": "2024-12-14"}])
        )
    delivery = TableStore(spark, str(tmp_path / "delivery"))
    registry_df = create_df(spark, tables.STATION_REGISTRY, [{}])
    summary_df = harvest.harvest(
        warehouse, delivery, registry_df, service(fake_send), service(fake_send), NOW
    )

    assert rows_of(summary_df) == [
        ("location", "A", 1, 1, None),
        ("measurement", "A", 4, 4, 1203),
        ("weather", "A", 1, 0, 0),
    ]
    landed_df = parse_measurements(delivery.read(tables.MEASUREMENT_RESPONSES))
    assert rows_of(landed_df, "date_heure_utc") == [(timestamp,) for timestamp in times]
    failed_df = delivery.read(tables.FAILED_REQUESTS)
    assert rows_of(failed_df, "source", "http_status", "error") == [
        ("weather", None, "KeyError")
    ]
