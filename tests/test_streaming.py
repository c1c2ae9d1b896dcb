"""Micro-batch tests for the streaming jobs: late data, out-of-order arrival and batch retries."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from hazemart import tables
from hazemart.functions.times import HOUR
from hazemart.sources.store import TableStore
from hazemart.streaming import alerts, enrichment, hourly_means, sensor_status
from hazemart.streaming.landing import consume_stream, landed, replay
from hazemart.streaming.refresh import streaming_refresh
from tests.bodies import GATEWAY_ERROR, reading, results, weather
from tests.support import at, list_data_files, create_df, write_landing_file, rows_of

NOW = at("2025-01-04 02:00")
MIDNIGHT = ["2025-01-01T00:00"]


class CrashAfterWriteStore(TableStore):
    """Store that raises after rewriting the given table, before the micro-batch is committed."""

    def __init__(self, store: TableStore, table: tables.Table) -> None:
        super().__init__(store.spark, store.root)
        self._fatal = table

    def rewrite(self, table, df):
        super().rewrite(table, df)
        if table is self._fatal:
            raise RuntimeError("crash")


def crash_and_resume(
    job, target: TableStore, landing: TableStore, table, *args
) -> None:
    with pytest.raises(StreamingQueryException, match="crash"):
        job(CrashAfterWriteStore(target, table), landing, *args)
    job(target, landing, *args)


@pytest.fixture
def landing(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "landing"))


def land_readings(landing: TableStore, values_by_time: dict[str, float]) -> None:
    rows = [
        {"date_heure_utc": f"2025-01-01 {time}", "valeur": v}
        for time, v in values_by_time.items()
    ]
    write_landing_file(landing, tables.READINGS, rows)


def test_hourly_mean_aggregates_readings_across_batches(warehouse, landing):
    table = hourly_means.HOURLY_MEANS
    land_readings(landing, {"00:00": 10, "05:00": 1})
    hourly_means.update_hourly_means(warehouse, landing)
    assert rows_of(warehouse.read(table), "valeur", "readings") == [(1, 1), (10, 1)]

    land_readings(landing, {"00:00": 10, "00:30": 20})
    crash_and_resume(hourly_means.update_hourly_means, warehouse, landing, table)
    assert rows_of(warehouse.read(table), "valeur", "readings") == [(1, 1), (15, 2)]


def test_late_reading_is_counted_once_and_does_not_overwrite_latest_value(
    warehouse, landing
):
    land_readings(landing, {"05:00": 1})
    sensor_status.update_sensor_states(warehouse, landing)
    land_readings(landing, {"00:00": 9})
    job = sensor_status.update_sensor_states
    table = sensor_status.SENSOR_STATES
    crash_and_resume(job, warehouse, landing, table)
    status_df = sensor_status.sensor_status(warehouse, at("2025-01-02 05:00"))
    assert rows_of(status_df, "rows_received", "latest_value", "is_silent") == [
        (2, 1, False)
    ]


def test_late_reading_merges_alerts_across_partition_boundary(warehouse, landing):
    start_time = at("2024-12-31 23:00")
    end_time = at("2025-01-01 02:00")
    rows = [
        {"date_heure_utc": start_time, "valeur": 16},
        {"date_heure_utc": end_time, "valeur": 30},
    ]
    write_landing_file(landing, tables.READINGS, rows)
    alerts.update_alerts(warehouse, landing)
    assert alerts.read_current_alerts(warehouse).count() == 2

    land_readings(landing, {"00:30": 17, "03:00": 15})
    crash_and_resume(alerts.update_alerts, warehouse, landing, alerts.ALERTS)
    columns = ("start_utc", "end_utc", "peak_value", "is_superseded")
    assert rows_of(warehouse.read(alerts.ALERTS), *columns) == [
        (start_time, end_time, 30, False),
        (end_time, end_time, 30, True),
    ]


def test_alert_stays_superseded_when_superseding_alert_is_not_read(warehouse, landing):
    for timestamps in (["2024-10-31 23:00", "2024-11-01 02:00"], ["2024-11-01 00:30"]):
        write_landing_file(
            landing,
            tables.READINGS,
            [{"date_heure_utc": ts, "valeur": 16} for ts in timestamps],
        )
        alerts.update_alerts(warehouse, landing)
    files_before = list_data_files(warehouse, alerts.ALERTS)
    distant_dates = ["2024-08-15", "2024-11-20"]
    write_landing_file(
        landing,
        tables.READINGS,
        [{"date_heure_utc": ts, "valeur": 16} for ts in distant_dates],
    )
    alerts.update_alerts(warehouse, landing)
    assert alerts.read_current_alerts(warehouse).count() == 3
    assert files_before < list_data_files(warehouse, alerts.ALERTS)


def test_enrichment_backfills_late_weather_and_uses_latest_fetch(warehouse, landing):
    job = enrichment.update_enriched_readings
    table = enrichment.ENRICHED_READINGS

    def land_weather(*fetch_ids: int) -> None:
        rows = [
            {
                "fetch_id": fetch_id,
                "api_result": weather(MIDNIGHT, temperature_2m=[fetch_id]),
            }
            for fetch_id in fetch_ids
        ]
        write_landing_file(landing, tables.WEATHER_RESPONSES, rows)

    def read_enriched_rows() -> list:
        return rows_of(warehouse.read(table), "has_weather", "temperature_c")

    land_readings(landing, {"00:30": 5})
    land_weather()
    job(warehouse, landing)
    assert read_enriched_rows() == [(False, None)]
    land_weather(2)
    crash_and_resume(job, warehouse, landing, table)
    assert read_enriched_rows() == [(True, 2)]
    for fetch_id, expected_temperature in ((1, 2), (3, 3)):
        land_weather(fetch_id)
        job(warehouse, landing)
        assert read_enriched_rows() == [(True, expected_temperature)]


def test_streaming_refresh_loads_hourly_fact_after_weather_arrives(
    spark, warehouse, landing
):
    def land_responses(table: tables.Table, *bodies: str) -> None:
        write_landing_file(landing, table, [{"api_result": body} for body in bodies])

    def read_fact_rows() -> list:
        return rows_of(warehouse.read(tables.HOURLY_FACT), "valeur", "inserted_at_utc")

    warehouse.replace(tables.STATIONS, create_df(spark, tables.STATIONS, [{}]))
    land_responses(tables.MEASUREMENT_RESPONSES, results(reading(10)))
    land_responses(tables.WEATHER_RESPONSES)
    streaming_refresh(warehouse, landing, NOW - HOUR)
    assert read_fact_rows() == []

    land_responses(tables.WEATHER_RESPONSES, weather(MIDNIGHT))
    streaming_refresh(warehouse, landing, NOW)
    assert read_fact_rows() == [(10, NOW)]

    land_responses(
        tables.MEASUREMENT_RESPONSES, results(reading(10), reading(30)), GATEWAY_ERROR
    )
    crash_and_resume(
        streaming_refresh, warehouse, landing, tables.HOURLY_FACT, NOW + HOUR
    )
    assert read_fact_rows() == [(20, NOW)]
    assert rows_of(warehouse.read(tables.MEASUREMENT_QUARANTINE), "reason") == [
        ("not_json",)
    ]


def test_backlog_is_processed_in_size_limited_batches(warehouse, landing):
    for value in range(3):
        land_readings(landing, {"00:00": value})
    batch_sizes = []
    stream_df = landed(landing, tables.READINGS, batch_bytes=1)
    consume_stream(
        stream_df,
        lambda batch_df: batch_sizes.append(batch_df.count()),
        warehouse,
        "sizes",
    )
    assert batch_sizes == [1, 1, 1]


def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, awkward, warehouse, landing
):
    source, batches = TableStore(spark, awkward), []
    for _ in replay(source, landing, [tables.READINGS], deliveries=3):
        stream_df = landed(landing, tables.READINGS)
        consume_stream(
            stream_df,
            lambda batch_df: batches.append(batch_df.collect()),
            warehouse,
            "rows",
        )
    assert len(batches) == 3
    replayed_rows = [row for batch in batches for row in batch]
    assert sorted(map(repr, replayed_rows)) == sorted(
        map(repr, source.read(tables.READINGS).collect())
    )
