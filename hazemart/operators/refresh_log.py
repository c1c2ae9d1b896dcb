"""Record the start and end of refresh runs, and query the run log."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemart.functions.times import timestamp_literal

STARTED_MESSAGE = "Incremental refresh started"
FINISHED_MESSAGE = "Incremental refresh finished successfully"
STATUS_COLUMNS = (
    *("id_refresh", "refresh_type", "status", "started_at_utc", "finished_at_utc"),
    *(
        template.format(prefix)
        for prefix in ("pollution_rows", "annual_indicator_rows")
        for template in (
            "{0}_before",
            "{0}_after",
            "{0}_after - {0}_before AS {0}_added",
        )
    ),
    "message",
)


class FactRowCounts(NamedTuple):
    """Row counts of the hourly and annual fact tables."""

    hourly: int | None
    annual: int | None


def open_run(
    log: DataFrame, run_id: int, row_counts: FactRowCounts, now: datetime
) -> DataFrame:
    """Return the log with a new incremental run appended and marked as running."""
    new_run = log.sparkSession.range(1, numPartitions=1).select(
        F.lit(run_id).alias("id_refresh"),
        F.lit("incremental").alias("refresh_type"),
        F.lit("running").alias("status"),
        timestamp_literal(now).alias("started_at_utc"),
        F.lit(row_counts.hourly).alias("pollution_rows_before"),
        F.lit(row_counts.annual).alias("annual_indicator_rows_before"),
        F.lit(STARTED_MESSAGE).alias("message"),
    )
    return log.unionByName(new_run, allowMissingColumns=True)


def close_run(
    log: DataFrame,
    run_id: int,
    row_counts: FactRowCounts,
    now: datetime,
    status: str = "success",
    message: str = FINISHED_MESSAGE,
) -> DataFrame:
    """Return the log with the given run marked as finished and all other rows unchanged."""
    updates = {
        "status": F.lit(status),
        "finished_at_utc": timestamp_literal(now),
        "pollution_rows_after": F.lit(row_counts.hourly),
        "annual_indicator_rows_after": F.lit(row_counts.annual),
        "message": F.lit(message),
    }
    is_target_run = F.col("id_refresh") == run_id
    return log.withColumns(
        {
            name: F.when(is_target_run, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def get_recent_runs(log: DataFrame, limit: int) -> DataFrame:
    """Return the latest runs by start time, breaking ties by descending id."""
    return log.orderBy(F.desc("started_at_utc"), F.desc("id_refresh")).limit(limit)


def get_latest_active_run(log: DataFrame) -> DataFrame:
    """Return the latest incremental run that is still marked as running, if any."""
    return get_recent_runs(
        log.filter("refresh_type = 'incremental' AND status = 'running'"), 1
    )


def with_rows_added(log: DataFrame) -> DataFrame:
    """Add each run's net row count change for both fact tables. Updated rows are not counted."""
    return log.selectExpr(*STATUS_COLUMNS)


def with_recency_rank(log: DataFrame) -> DataFrame:
    """Add ``recency``, which ranks the runs from 1, latest first.

    Runs are ranked within their month and offset by the run counts of later months, so the
    unpartitioned window processes only one row per month.
    """
    log_with_month = log.withColumn("month", F.trunc("started_at_utc", "month"))
    offset_window = Window.orderBy(F.desc("month"))
    offsets = (
        log_with_month.groupBy("month")
        .count()
        .select(
            "month",
            (F.sum("count").over(offset_window) - F.col("count")).alias("later_runs"),
        )
    )
    month_window = Window.partitionBy("month").orderBy(
        F.desc("started_at_utc"), F.desc("id_refresh")
    )
    return log_with_month.join(offsets, "month").select(
        *log.columns,
        (F.col("later_runs") + F.row_number().over(month_window)).alias("recency"),
    )
