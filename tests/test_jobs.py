"""Tests for batch job output, idempotency, and recovery from failed or killed runs."""

from __future__ import annotations

import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazemart import tables
from hazemart.functions.times import HOUR
from hazemart.operators.indicators import DEATH_RATE, EXPOSURE
from hazemart.operators.views import denormalize_hourly_fact
from hazemart.plans import (
    dimensions,
    loads,
    maintenance,
    refresh,
    staging,
    warehouse_setup,
)
from hazemart.queries import audits, monitoring
from hazemart.sources.store import TableStore
from tests.bodies import GATEWAY_ERROR, location, reading, results, weather
from tests.support import at, list_data_files, create_df, rows_of, write_tables

NOW = at("2025-01-04 02:00")
HOURS = ["2025-01-01T00:00", "2025-01-01T01:00"]


def create_landing_store(
    spark, folder: Path, readings: list, weather_bodies: list
) -> TableStore:
    """Create a delivery for one French station, with an error page in each response table."""

    def build_response_rows(bodies: list[str]) -> list[dict]:
        return [
            {"fetch_id": n, "api_result": b}
            for n, b in enumerate([GATEWAY_ERROR, *bodies])
        ]

    responses_by_table = {
        tables.LOCATION_RESPONSES: build_response_rows([results(location())]),
        tables.MEASUREMENT_RESPONSES: build_response_rows([results(*readings)]),
        tables.WEATHER_RESPONSES: build_response_rows(weather_bodies),
    }
    write_tables(folder, responses_by_table)
    (folder / EXPOSURE.file_name).write_text(
        "Entity,Code,Year,Value\nFrance,FRA,2025,10.25\nEurope,,2025,14.0\nBrazil,BRA,2025,11.5\n"
    )
    (folder / DEATH_RATE.file_name).write_text("Entity,Code,Year,Value\n")
    return TableStore(spark, str(folder))


@pytest.fixture
def delivery(spark, tmp_path) -> TableStore:
    readings = [
        reading(10),
        reading("21", "2025-01-01T00:30:00Z"),
        reading(8, HOURS[1]),
    ]
    body = weather(HOURS, temperature_2m=[4.5, None], precipitation=[None, 0.4])
    return create_landing_store(spark, tmp_path / "delivery", readings, [body])


def snapshot_warehouse(warehouse: TableStore) -> dict[str, list]:
    """Return the rows of every table except the refresh log, without load timestamps."""
    return {
        table.name: rows_of(
            warehouse.read(table).drop("received_at_utc", "inserted_at_utc")
        )
        for table in tables.WAREHOUSE_TABLES
        if table is not tables.REFRESH_LOG and warehouse.exists(table)
    }


def test_rebuild_resets_all_tables_except_refresh_log(spark, warehouse, delivery):
    for table in (
        tables.HOURLY_FACT,
        tables.STATIONS,
        tables.WEATHER_HOURS,
        tables.REFRESH_LOG,
    ):
        warehouse.replace(table, create_df(spark, table, [{"bucket_utc": HOURS[1]}]))
    log_before = rows_of(warehouse.read(tables.REFRESH_LOG))

    refresh.full_rebuild(warehouse, delivery, NOW)

    expected_reading = ("A", at(HOURS[0]), "pm25", Decimal("15.5"), "ug/m3", 62, True)
    expected_weather = (
        Decimal("4.5"),
        70,
        5,
        0,
        False,
        "froid",
        "normal",
        "modere",
        "aucune",
    )
    assert rows_of(denormalize_hourly_fact(warehouse)) == [
        (*expected_reading, *expected_weather, NOW)
    ]
    assert [warehouse.read(table).count() for table in tables.FACTS] == [1, 1]
    assert [warehouse.read(table).count() for table in tables.DIMENSIONS] == [
        1,
        1,
        2,
        8,
        3,
    ]
    assert rows_of(warehouse.read(tables.REFRESH_LOG)) == log_before
    pm25_diff_df = spark.sql(
        "SELECT ecart_station_vs_pays_pm25 FROM vw_correlation_sante_pollution"
    )
    assert rows_of(pm25_diff_df) == [(5.25,)]
    for table in tables.DATA_QUALITY_TABLES[:3]:
        rejected_rows = rows_of(warehouse.read(table), *tables.REJECT_COLUMNS)
        assert (0, "A", None, "not_json", GATEWAY_ERROR) in rejected_rows
    assert rows_of(warehouse.read(tables.INDICATOR_QUARANTINE), "reason") == [
        ("bad_country_code",)
    ]


def test_next_refresh_recovers_from_killed_run(
    spark, warehouse, delivery, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(loads, "load_staged_indicators", simulate_crash)
        refresh.incremental_refresh(warehouse, delivery, NOW)
    refresh.incremental_refresh(warehouse, delivery, NOW + HOUR)

    count_columns = (
        "pollution_rows_before",
        "pollution_rows_added",
        "annual_indicator_rows_added",
    )
    assert rows_of(
        spark.table("vw_etl_refresh_status"), "id_refresh", "status", *count_columns
    ) == [
        (1, "running", 0, None, None),
        (2, "success", 1, 0, 1),
    ]
    insert_timestamps = [
        rows_of(warehouse.read(fact), "inserted_at_utc") for fact in tables.FACTS
    ]
    assert insert_timestamps == [[(NOW,)], [(NOW + HOUR,)]]
    baseline_warehouse = TableStore(spark, str(tmp_path / "unbroken"))
    refresh.incremental_refresh(baseline_warehouse, delivery, NOW)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(baseline_warehouse)


def test_failed_refresh_aborts_and_is_logged(warehouse, delivery):
    Path(delivery.path(tables.WEATHER_RESPONSES)).write_text(
        "made-up bytes that are not Parquet"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh.incremental_refresh(warehouse, delivery, NOW, clock=lambda: NOW + HOUR)
    [log_entry] = warehouse.read(tables.REFRESH_LOG).collect()
    assert (log_entry.status, log_entry.finished_at_utc) == ("failed", NOW + HOUR)
    assert "FAILED_READ_FILE" in log_entry.message
    assert refresh.count_fact_rows(warehouse) == (0, 0)


def test_rebuild_writes_no_stations_or_readings_when_weather_load_fails(
    warehouse, delivery
):
    # Synthetic content that is deliberately not valid Parquet.
    Path(delivery.path(tables.WEATHER_RESPONSES)).write_text("not Parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh.full_rebuild(warehouse, delivery, NOW)
    assert warehouse.read(tables.STATIONS).isEmpty() and not warehouse.exists(
        tables.READINGS
    )


def test_malformed_quote_in_csv_file_rejects_only_affected_record(warehouse, delivery):
    # Synthetic records: one with an unclosed quote and one with a stray quote.
    malformed = ['"France,FRA,2016,1', 'Fra"nce,FRA,2019,77']
    lines = [
        "Header",
        malformed[0],
        "France,FRA,2017,2",
        '"Fr,\nance",FRA,2018,3',
        malformed[1],
    ]
    Path(delivery.root, EXPOSURE.file_name).write_text(
        "\n".join([*lines, "France,FRA,2020,4"])
    )
    staging.stage_indicators(warehouse, delivery)
    assert rows_of(warehouse.read(EXPOSURE.staging), "year_value", "entity") == [
        ("2017", "France"),
        ("2018", "Fr,\nance"),
        ("2020", "France"),
    ]
    rejected_df = warehouse.read(tables.INDICATOR_QUARANTINE)
    assert rows_of(rejected_df, "reason", "content") == [
        ("bad_quotes", record) for record in malformed
    ]


def test_quarantine_scan_prunes_content_column_and_older_fetches(
    spark, warehouse, capsys
):
    table = tables.WEATHER_QUARANTINE
    for fetch_id in (1, 5, 5):
        staging.quarantine_rejects(
            warehouse, table, create_df(spark, table, [{"fetch_id": fetch_id}])
        )
    assert rows_of(warehouse.read(table), "fetch_id") == [(1,), (5,)]

    warehouse.append = lambda table, rows: rows.explain("formatted")
    staging.quarantine_rejects(
        warehouse, table, create_df(spark, table, [{"fetch_id": 9}])
    )
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(fetch_id,9)" in plan and "content:string" not in plan


def test_appending_weather_for_new_day_does_not_rewrite_existing_files(
    spark, warehouse, delivery, tmp_path
):
    loads.append_weather(warehouse, delivery)
    files_before = list_data_files(warehouse, tables.WEATHER_HOURS)
    loads.append_weather(
        warehouse,
        create_landing_store(spark, tmp_path / "next", [], [weather(["2025-01-02"])]),
    )
    assert files_before < list_data_files(warehouse, tables.WEATHER_HOURS)


def test_station_load_reports_violations_without_truncating_values(spark, warehouse):
    body = results(location(name="é" * 151, locality="é" * 100))
    rows = [{"api_result": body, "pays_nom": "n" * 101}]
    warehouse.replace(
        tables.STATIONS, create_df(spark, tables.STATIONS, [{"station_code": "OLD"}])
    )
    responses_df = create_df(spark, tables.LOCATION_RESPONSES, rows)
    dimensions.load_stations(
        warehouse, staging.select_station_records(warehouse, responses_df, NOW)
    )
    assert rows_of(warehouse.read(tables.RULE_VIOLATIONS)) == [
        ("dim_pays", "FRA", "pays_nom", "length", 101, 100),
        ("dim_station", "A", "location_id", "unique", 2, 1),
        ("dim_station", "A", "station_nom", "length", 151, 150),
        ("dim_station", "OLD", "location_id", "unique", 2, 1),
    ]
    assert rows_of(warehouse.read(tables.STATIONS), "length(station_nom)") == [
        (1,),
        (151,),
    ]


def test_rebuild_does_not_truncate_tables_when_delivery_is_invalid(
    spark, warehouse, delivery
):
    warehouse.replace(tables.HOURLY_FACT, create_df(spark, tables.HOURLY_FACT, [{}]))
    with pytest.raises(FileNotFoundError, match=EXPOSURE.file_name):
        refresh.full_rebuild(warehouse, delivery, NOW, indicators=warehouse)
    with pytest.raises(ValueError, match="own folder"):
        refresh.full_rebuild(
            warehouse, TableStore(spark, f"file:{warehouse.root}/"), NOW
        )
    assert warehouse.read(tables.HOURLY_FACT).count() == 1


def test_pollution_load_uses_imported_weather_and_upserts_hourly_fact(
    spark, warehouse, delivery, tmp_path
):
    warehouse_setup.import_warehouse(warehouse, delivery)
    for value, now in ((10, NOW), (30, NOW + HOUR)):
        without_weather = create_landing_store(
            spark, tmp_path / str(value), [reading(value)], []
        )
        loads.load_pollution(warehouse, without_weather, now)
    assert rows_of(warehouse.read(tables.HOURLY_FACT), "valeur", "inserted_at_utc") == [
        (30, NOW)
    ]
    assert warehouse.read(tables.WEATHER_RESPONSES).count() == 2


def test_weather_load_overwrites_staged_weather(spark, warehouse, delivery):
    for table in (tables.WEATHER_RESPONSES, tables.WEATHER_HOURS):
        warehouse.replace(table, create_df(spark, table, [{"station_code": "OLD"}]))
    loads.load_weather(warehouse, delivery)
    staged_rows = rows_of(warehouse.read(tables.WEATHER_RESPONSES))
    assert staged_rows == rows_of(delivery.read(tables.WEATHER_RESPONSES))
    assert rows_of(warehouse.read(tables.WEATHER_HOURS), "station_code") == [("A",)]
    assert rows_of(warehouse.read(tables.HOURS), "heure") == [(0,), (1,)]


def test_summarizes_rejects_without_loading(spark, delivery):
    assert rows_of(audits.reject_summary(spark, delivery.root)) == [
        ("location", "not_json", 1, 1),
        ("measurement", "not_json", 1, 1),
        ("weather", "bad_temperature", 1, 1),
        ("weather", "not_json", 1, 1),
    ]


def test_migration_rewrites_only_partitions_missing_audit_column(spark, warehouse):
    hourly_fact = tables.HOURLY_FACT
    legacy_columns = {
        name: sql_type
        for name, sql_type in hourly_fact.columns.items()
        if name != "inserted_at_utc"
    }
    legacy_table = replace(hourly_fact, columns=legacy_columns, descriptions={})
    warehouse.append(
        legacy_table, create_df(spark, legacy_table, [{"date_heure_utc": "2020-01-01"}])
    )
    for fact in tables.FACTS:
        warehouse.append(fact, create_df(spark, fact, [{}]))

    def list_fact_files() -> set[str]:
        return set().union(*(list_data_files(warehouse, fact) for fact in tables.FACTS))

    files_before = list_fact_files()
    maintenance.add_audit_column(warehouse, NOW)
    files_after = list_fact_files()
    maintenance.add_audit_column(warehouse, NOW + HOUR)

    assert [Path(file).parent.name for file in files_before - files_after] == [
        "period=2020-01"
    ]
    assert list_fact_files() == files_after
    assert rows_of(warehouse.read(hourly_fact), "inserted_at_utc") == [
        (at("2025-01-01"),),
        (NOW,),
    ]
    for fact in tables.FACTS:
        descriptions_json = Path(
            warehouse.path(fact), maintenance.DESCRIPTIONS_FILE
        ).read_text()
        assert json.loads(descriptions_json) == {
            "inserted_at_utc": tables.AUDIT_DESCRIPTION
        }
        audit_field = spark.read.parquet(warehouse.path(fact)).schema["inserted_at_utc"]
        assert audit_field.metadata == {"comment": tables.AUDIT_DESCRIPTION}


def test_export_drops_legacy_columns_and_preserves_unknown_columns(spark, tmp_path):
    rows_by_table = dict.fromkeys(maintenance.UNUSED_COLUMNS, [{}, {}])
    annual_fact = tables.ANNUAL_FACT
    extended_columns = {
        **annual_fact.columns,
        "charge_le_utc": "timestamp_ntz",
        "note": "string",
    }
    rows_by_table[replace(annual_fact, columns=extended_columns)] = rows_by_table.pop(
        annual_fact
    )
    export_store = TableStore(spark, str(tmp_path / "export"))
    maintenance.export_slim_tables(
        TableStore(spark, write_tables(tmp_path, rows_by_table)), export_store
    )
    exported = pq.read_table(export_store.path(annual_fact))
    assert (exported.num_rows, exported.column_names) == (
        2,
        [*annual_fact.columns, "note"],
    )


def test_validation_report_is_sorted_by_code(spark, awkward, tmp_path):
    monitoring.validation_report(spark, awkward, str(tmp_path / "report"))
    for section, expected_count in (("countries", 5), ("station_coverage", 10)):
        codes = pq.read_table(tmp_path / "report" / section)[0].to_pylist()
        assert codes == sorted(codes) and len(codes) == expected_count
