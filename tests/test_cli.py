"""End-to-end tests for the warehouse command-line interface."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest

from hazemart.cli import main
from hazemart.queries.specs import load_spec_sql
from hazemart.sources.services import Transport
from hazemart.sources.store import TableStore
from hazemart.streaming.alerts import read_current_alerts
from hazemart.tables import HOURLY_FACT, MEASUREMENT_RESPONSES, READINGS
from tests.bodies import location, reading, results, weather
from tests.support import write_landing_file, rows_of, run_duckdb_query


def test_import_refresh_and_read(spark, awkward, tmp_path, capsys):
    def run_cli(command: str, *args: object) -> str:
        cli_args = map(str, (tmp_path / "warehouse", *args))
        main([command, *cli_args, "--now", "2025-01-04T02:00"])
        return capsys.readouterr().out

    run_cli("import", awkward, "--period", "year")
    run_cli("refresh", awkward)
    columns, log_rows = run_duckdb_query(awkward, load_spec_sql("incremental_refresh"))
    fact_count = max(log_rows)[columns.index("pollution_rows_after")]
    assert f"|{fact_count} " in run_cli(
        "sql", "SELECT count(*) FROM fait_pollution_heure"
    )
    assert f"|{fact_count} " in run_cli("report", tmp_path / "report")

    run_cli("preview", awkward, "--output", tmp_path / "preview")
    assert pq.read_table(tmp_path / "preview").num_rows == 0

    run_cli("compact")
    run_cli("migrate")
    run_cli("retire")
    assert "false" in run_cli(
        "sql", "SELECT is_active FROM dim_station WHERE station_code = 'E'"
    )
    run_cli("export", tmp_path / "export")
    exported = pq.read_table(tmp_path / "export" / "fait_pollution_heure.parquet")
    assert exported.num_rows == fact_count and "period" not in exported.column_names
    run_cli("query", "dashboards.coverage_kpis", "--output", tmp_path / "kpis")
    assert pq.read_table(tmp_path / "kpis")["fact_rows"].to_pylist() == [fact_count]


def test_harvest_and_rebuild(spark, warehouse, awkward, tmp_path, monkeypatch):
    # Dummy credential for this test.
    monkeypatch.setenv("AIR_API_KEY", "not-a-real-key")
    bodies = {
        ("air/locations/1", "not-a-real-key"): results(location()),
        ("air/sensors/11/measurements", "not-a-real-key"): results(reading(20)),
        ("weather", None): weather(["2025-01-01T00:00"]),
    }

    def fake_send(request, headers, timeout):
        return (
            200,
            bodies[request["full_url"].partition("?")[0], headers.get("X-API-Key")],
        )

    monkeypatch.setattr("hazemart.cli.Transport", partial(Transport, fake_send))
    registry_path = tmp_path / "stations.csv"
    registry_path.write_text(
        "pays_code,pays_nom,station_code,city,location_id\nFRA,France,A,,1\n"
    )
    delivery = TableStore(spark, str(tmp_path / "delivery"))
    common_args = [warehouse.root, delivery.root, "--now", "2025-01-04T02:00"]
    service_args = [
        "--air-url=air",
        "--weather-url=weather",
        "--credential-variable=AIR_API_KEY",
    ]

    main(
        [
            "harvest",
            *common_args,
            *service_args,
            f"--registry={registry_path}",
            "--look-back=20",
        ]
    )
    main(["rebuild", *common_args, "--indicators", awkward])

    assert delivery.read(MEASUREMENT_RESPONSES).count() == 3
    assert rows_of(warehouse.read(HOURLY_FACT), "valeur") == [(20,)]

    facts_before = rows_of(warehouse.read(HOURLY_FACT))
    refetch_args = [
        warehouse.root,
        str(tmp_path / "again"),
        *common_args[2:],
        f"--indicators={awkward}",
    ]
    main(["refetch", *refetch_args, *service_args, f"--registry={registry_path}"])
    assert rows_of(warehouse.read(HOURLY_FACT)) == facts_before


def test_stream(spark, warehouse, tmp_path):
    landing = TableStore(spark, str(tmp_path / "landing"))
    write_landing_file(landing, READINGS, [{"valeur": 16}])
    main(["stream", warehouse.root, landing.root, "alerts"])
    assert read_current_alerts(warehouse).count() == 1


def test_invalid_command_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        main(["refresh", "warehouse"])
