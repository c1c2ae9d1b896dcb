"""Top-level jobs: full rebuild and incremental refresh with run logging."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from textwrap import shorten

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.operators.indicators import INDICATORS
from hazemart.operators.refresh_log import (
    FactRowCounts,
    close_run,
    get_latest_active_run,
    open_run,
)
from hazemart.operators.request_windows import LOOK_BACK
from hazemart.plans import catalog, harvest, loads, staging, warehouse_setup
from hazemart.session import run_in_parallel
from hazemart.sources.files import StoragePath
from hazemart.sources.services import Service
from hazemart.sources.store import TableStore
from hazemart.tables import FACTS, INDICATOR_RECORDS, REFRESH_LOG, RESPONSE_TABLES

# Truncate logged errors to keep the cause but drop the stack trace that follows it.
MAX_MESSAGE_LENGTH = 500


def full_rebuild(
    warehouse: TableStore,
    delivery: TableStore,
    now: datetime,
    indicators: TableStore | None = None,
) -> None:
    """Truncate all warehouse tables except the run log and reload them from a delivery.

    The delivery is validated before anything is truncated; incomplete and incremental deliveries
    are rejected. The job stops at the first failed step and does not write to the run log.

    Args:
        indicators: the folder with the annual CSV files, if they are not in the delivery.
    """
    _validate_delivery(warehouse, delivery, indicators or delivery)
    if harvest.is_incremental_delivery(delivery):
        raise ValueError(
            f"{delivery.root} lacks what was stored before: harvest from scratch"
        )
    warehouse.restore_lost_periods()
    warehouse_setup.reset_warehouse(warehouse)
    run_in_parallel(
        warehouse.spark,
        lambda: loads.load_weather(warehouse, delivery),
        lambda: loads.load_stations_and_readings(warehouse, delivery, now),
        lambda: staging.stage_indicators(warehouse, indicators or delivery),
    )
    loads.load_staged_readings(warehouse, now)
    loads.load_staged_indicators(warehouse, now)
    catalog.publish_views(warehouse, catalog.ANALYTICAL_VIEWS)


def rebuild_from_services(
    warehouse: TableStore,
    delivery: TableStore,
    registry: DataFrame,
    air_quality: Service,
    weather: Service,
    indicators: TableStore,
    now: datetime,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Run a full extract into a new delivery, ignoring stored data, and rebuild from it.

    The warehouse is reset only after the API responses have landed. Returns the harvest summary.
    """
    summary = harvest.harvest(
        None, delivery, registry, air_quality, weather, now, look_back
    )
    full_rebuild(warehouse, delivery, now, indicators)
    return summary


def incremental_refresh(
    warehouse: TableStore,
    delivery: TableStore,
    now: datetime,
    indicators: TableStore | None = None,
    clock: Callable[[], datetime] | None = None,
) -> int:
    """Merge a delivery into the warehouse and return the logged run id.

    The first error aborts the run, is logged with status ``failed`` and is re-raised. A killed run
    stays ``running``. To recover from either, rerun the job: every step is idempotent and depends
    only on the delivery and the stored data.

    Args:
        now: the run's start time, also used as the insert timestamp of new facts.
        indicators: the folder with the annual CSV files, if they are not in the delivery.
        clock: returns the run's end time. If omitted, the end time is ``now``.
    """
    get_end_time = clock or (lambda: now)
    warehouse.restore_lost_periods()
    warehouse_setup.create_missing_tables(warehouse)
    run_id = start_run(warehouse, count_fact_rows(warehouse), now)
    try:
        _validate_delivery(warehouse, delivery, indicators or delivery)
        run_in_parallel(
            warehouse.spark,
            lambda: loads.load_pollution(warehouse, delivery, now),
            lambda: staging.stage_indicators(warehouse, indicators or delivery),
        )
        loads.load_staged_indicators(warehouse, now)
        catalog.publish_views(warehouse)
        finish_run(warehouse, run_id, count_fact_rows(warehouse), get_end_time())
    except Exception as error:
        error_message = shorten(f"{type(error).__name__}: {error}", MAX_MESSAGE_LENGTH)
        run_log = warehouse.read(REFRESH_LOG)
        updated_log = close_run(
            run_log,
            run_id,
            FactRowCounts(None, None),
            get_end_time(),
            "failed",
            error_message,
        )
        warehouse.rewrite(REFRESH_LOG, updated_log)
        raise
    return run_id


def count_fact_rows(warehouse: TableStore) -> FactRowCounts:
    """Count the rows in both fact tables. Only Parquet footers are read."""
    return FactRowCounts(
        *run_in_parallel(
            warehouse.spark, *[warehouse.read(fact).count for fact in FACTS]
        )
    )


def start_run(warehouse: TableStore, row_counts: FactRowCounts, now: datetime) -> int:
    """Add a ``running`` entry to the run log and return its new run id."""
    run_log = warehouse.read(REFRESH_LOG)
    run_id = (run_log.agg(F.max("id_refresh")).first()[0] or 0) + 1
    warehouse.rewrite(REFRESH_LOG, open_run(run_log, run_id, row_counts, now))
    return run_id


def finish_run(
    warehouse: TableStore, run_id: int, row_counts: FactRowCounts, now: datetime
) -> None:
    """Mark a logged run as successful."""
    warehouse.rewrite(
        REFRESH_LOG, close_run(warehouse.read(REFRESH_LOG), run_id, row_counts, now)
    )


def finish_latest_run(
    warehouse: TableStore, row_counts: FactRowCounts, now: datetime
) -> None:
    """Mark the latest active incremental run, if any, as successful."""
    if run := get_latest_active_run(warehouse.read(REFRESH_LOG)).first():
        finish_run(warehouse, run.id_refresh, row_counts, now)


def _validate_delivery(
    warehouse: TableStore, delivery: TableStore, indicators: TableStore
) -> None:
    """Raise if the delivery is incomplete or would be overwritten during staging."""
    spark = warehouse.spark
    if StoragePath(spark, delivery.root).is_same(StoragePath(spark, warehouse.root)):
        raise ValueError("a delivery cannot be loaded into its own folder")
    required_paths = [delivery.path(table) for table in RESPONSE_TABLES]
    if not indicators.exists(INDICATOR_RECORDS):
        required_paths += [
            f"{indicators.root}/{indicator.file_name}" for indicator in INDICATORS
        ]
    if missing_paths := [
        path for path in required_paths if not StoragePath(spark, path).exists()
    ]:
        raise FileNotFoundError(f"the delivery lacks {', '.join(missing_paths)}")
