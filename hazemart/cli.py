"""The command line, for a scheduler or a shell. A failed job exits with an error."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from hazemart.operators.request_windows import LOOK_BACK
from hazemart.plans import catalog, harvest, maintenance, refresh, warehouse_setup
from hazemart.plans.preview import preview_refresh
from hazemart.queries.monitoring import validation_report
from hazemart.session import apply_preferred_settings
from hazemart.sources.registry import read_registry
from hazemart.sources.services import Service, Transport
from hazemart.sources.store import PERIOD_PREFIX_LENGTHS, TableStore
from hazemart.streaming.alerts import ALERTS, update_alerts
from hazemart.streaming.enrichment import ENRICHED_READINGS, update_enriched_readings
from hazemart.streaming.hourly_means import (
    AVERAGED_READINGS,
    HOURLY_MEANS,
    update_hourly_means,
)
from hazemart.streaming.refresh import streaming_refresh
from hazemart.streaming.sensor_status import update_sensor_states
from hazemart.tables import DATA_QUALITY_TABLES, STAGING_TABLES, WAREHOUSE_TABLES

READING_STREAMS = {
    "hourly-means": update_hourly_means,
    "enrichment": update_enriched_readings,
    "sensor-status": update_sensor_states,
    "alerts": update_alerts,
}
HISTORY_TABLES = [
    *(table for table in WAREHOUSE_TABLES if table.time_column),
    *(AVERAGED_READINGS, HOURLY_MEANS, ENRICHED_READINGS, ALERTS),
]
MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    spark = apply_preferred_settings(
        SparkSession.builder.appName(f"hazemart {options.command}").getOrCreate()
    )
    warehouse = TableStore(spark, options.warehouse, options.period, options.database)
    result = options.run(warehouse, options)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _import(warehouse: TableStore, options: argparse.Namespace) -> None:
    """Take over the tables of an existing warehouse."""
    warehouse_setup.import_warehouse(
        warehouse, TableStore(warehouse.spark, options.source)
    )


def _harvest(warehouse: TableStore, options: argparse.Namespace) -> DataFrame:
    """Fetch all that is due from the services into a new delivery folder."""
    resumed = None if options.from_scratch else warehouse
    sources = _build_harvest_sources(warehouse.spark, options)
    return harvest.harvest(
        resumed, *sources, options.now, timedelta(days=options.look_back)
    )


def _refetch(warehouse: TableStore, options: argparse.Namespace) -> DataFrame:
    """Fetch everything from scratch into a new delivery folder, and rebuild from that."""
    return refresh.rebuild_from_services(
        warehouse,
        *_build_harvest_sources(warehouse.spark, options),
        TableStore(warehouse.spark, options.indicators),
        options.now,
        timedelta(days=options.look_back),
    )


def _rebuild(warehouse: TableStore, options: argparse.Namespace) -> None:
    """Empty the warehouse, except for its run log, and load it from a delivery."""
    delivery, indicators = _open_landing_stores(warehouse.spark, options)
    refresh.full_rebuild(warehouse, delivery, options.now, indicators)


def _refresh(warehouse: TableStore, options: argparse.Namespace) -> None:
    """Merge a delivery into the warehouse, and log the run."""
    delivery, indicators = _open_landing_stores(warehouse.spark, options)
    lag = datetime.now(UTC) - options.now
    refresh.incremental_refresh(
        warehouse,
        delivery,
        options.now,
        indicators,
        clock=lambda: datetime.now(UTC) - lag,
    )


def _preview(warehouse: TableStore, options: argparse.Namespace) -> DataFrame | None:
    """List the rows that a refresh with a delivery would add or alter, without changing any."""
    delivery, indicators = _open_landing_stores(warehouse.spark, options)
    changes = preview_refresh(warehouse, delivery, options.now, indicators)
    return _write_or_return(changes, options.output)


def _stream(warehouse: TableStore, options: argparse.Namespace) -> None:
    """Take in the files that have landed since a streaming job last ran."""
    landing = TableStore(warehouse.spark, options.landing)
    if options.job == "refresh":
        streaming_refresh(warehouse, landing, options.now)
    else:
        READING_STREAMS[options.job](warehouse, landing)


def _retire(warehouse: TableStore, options: argparse.Namespace) -> None:
    """Switch off long-silent stations, and countries left without an active one."""
    maintenance.deactivate_stale_stations(warehouse, options.now)


def _compact(warehouse: TableStore, options: argparse.Namespace) -> None:
    """Merge the small files that loads and stream batches leave in the stored histories."""
    for table in filter(warehouse.exists, HISTORY_TABLES):
        maintenance.compact_table(warehouse, table)


def _migrate(warehouse: TableStore, options: argparse.Namespace) -> None:
    """Give an insert time to facts that were stored without one."""
    maintenance.add_audit_column(warehouse, options.now)


def _export(warehouse: TableStore, options: argparse.Namespace) -> None:
    """Copy five tables to a new folder, without the columns that no report reads."""
    maintenance.export_slim_tables(
        warehouse, TableStore(warehouse.spark, options.output)
    )


def _report(warehouse: TableStore, options: argparse.Namespace) -> DataFrame:
    """Write the validation report to a new folder."""
    return validation_report(warehouse.spark, warehouse.root, options.output)


def _query(warehouse: TableStore, options: argparse.Namespace) -> DataFrame | None:
    """Run a named query, such as dashboards.annual_trend."""
    module, _, name = options.name.partition(".")
    query = getattr(import_module(f"hazemart.queries.{module}"), name)
    return _write_or_return(query(warehouse.spark, warehouse.root), options.output)


def _sql(warehouse: TableStore, options: argparse.Namespace) -> DataFrame | None:
    """Run a SQL statement over the published tables and views, the staging and the quarantine."""
    catalog.publish_views(warehouse)
    for table in filter(warehouse.exists, (*STAGING_TABLES, *DATA_QUALITY_TABLES)):
        warehouse.read(table).createOrReplaceTempView(table.name)
    return _write_or_return(warehouse.spark.sql(options.statement), options.output)


def _write_or_return(result: DataFrame, output: str | None) -> DataFrame | None:
    if output is None:
        return result
    result.write.parquet(output)
    return None


def _build_harvest_sources(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[TableStore, DataFrame, Service, Service]:
    """The delivery, the registry and both services of a harvest."""
    credential = (
        os.environ[options.credential_variable] if options.credential_variable else None
    )
    transport = Transport(connections=options.connections)
    return (
        TableStore(spark, options.delivery),
        read_registry(spark, options.registry),
        Service(options.air_url, credential, transport),
        Service(options.weather_url, transport=transport),
    )


def _open_landing_stores(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[TableStore, TableStore]:
    indicators = options.indicators or options.delivery
    return TableStore(spark, options.delivery), TableStore(spark, indicators)


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazemart", description="An air-quality warehouse."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[..., DataFrame | None], *operands: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        one = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        one.set_defaults(run=run)
        for operand in ("warehouse", *operands):
            one.add_argument(operand)
        one.add_argument(
            "--now", type=_utc_time, default=datetime.now(UTC), help="an ISO time"
        )
        one.add_argument(
            "--period",
            choices=PERIOD_PREFIX_LENGTHS,
            default="month",
            help="partition span of new tables",
        )
        one.add_argument(
            "--database", help="where views are published, if not the current one"
        )
        return one

    command(_import, "source")
    harvesting = command(_harvest, "delivery")
    refetching = command(_refetch, "delivery")
    harvesting.add_argument(
        "--from-scratch", action="store_true", help="ignore what is stored"
    )
    refetching.add_argument(
        "--indicators", required=True, help="folder of the CSV files"
    )
    for option in (harvesting.add_argument, refetching.add_argument):
        option("--registry", required=True, help="CSV file of the stations to track")
        option("--air-url", required=True, help="base URL of the air-quality service")
        option("--weather-url", required=True, help="URL of the weather archive")
        option("--credential-variable", help="environment variable with the API key")
        option("--connections", type=int, help="requests under way at once per service")
        option(
            "--look-back", type=int, default=LOOK_BACK.days, help="days of a new series"
        )
    previewing = command(_preview, "delivery")
    for load in (
        command(_rebuild, "delivery"),
        command(_refresh, "delivery"),
        previewing,
    ):
        load.add_argument(
            "--indicators", help="folder of the CSV files, if not the delivery"
        )
    command(_stream, "landing").add_argument(
        "job", choices=["refresh", *READING_STREAMS]
    )
    command(_retire)
    command(_compact)
    command(_migrate)
    command(_export, "output")
    command(_report, "output")
    for reading in (command(_query, "name"), command(_sql, "statement"), previewing):
        reading.add_argument(
            "--output", help="write all rows as Parquet instead of showing some"
        )
    return parser
