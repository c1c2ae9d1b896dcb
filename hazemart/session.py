"""Spark session settings and helpers for running job steps."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Required for correct results, so these override any existing session values.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only. The session owner opts in through `apply_preferred_settings`.
PREFERRED_SETTINGS = {
    # Split join partitions skewed by a high-volume station, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of a cached batch by data volume, as for any other shuffle.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The large aggregations have nearly one group per row, so the first-level hash map is overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Readings take only a few bytes each in Parquet, so one megabyte is enough to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    # A response can be hundreds of kilobytes, and each batch must fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Listing ten years of monthly partitions on the driver is faster than starting a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Codes and units do not need ICU case mappings, which take seconds to load in each JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Sorting or grouping a million rows takes a few hundred MB. Tiny tasks are not worth the overhead.
MAX_TASK_ROWS = 1_000_000
MIN_TASK_ROWS = 20_000

# One error list for each enclosing group of parallel steps that the current thread belongs to.
_FAILURES: ContextVar[tuple[list[BaseException], ...]] = ContextVar(
    "failures", default=()
)
CANCEL_INTERVAL_SECONDS = 0.05


class StepCancelled(Exception):
    """Raised when a step is skipped because another step in the same job failed."""


def apply_required_settings(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to a caller-provided session."""
    _set_active_session(spark)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def apply_preferred_settings(spark: SparkSession) -> SparkSession:
    """Apply the preferred performance settings without overriding values that are already set."""
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def estimate_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Estimate a task count for ``num_rows`` rows that keeps the cores busy and avoids spills."""
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // MIN_TASK_ROWS)
    return max(1, parallelism, math.ceil(num_rows / MAX_TASK_ROWS))


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark SQL setting inside a ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` inside a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def precomputed(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`persisted`, but cache eagerly so parallel steps do not each compute ``rows``."""
    with persisted(rows):
        rows.count()
        yield rows


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Concurrently run steps that write to different tables, and return their results.

    If a step fails, the other steps' Spark jobs are cancelled and they start no new writes. The
    first error is raised after all steps have stopped, so no write is in flight when the caller
    resumes.
    """
    sc = spark.sparkContext
    job_tag = f"steps-{uuid.uuid4().hex}"
    failures: list[BaseException] = []
    failure_lists = (*_FAILURES.get(), failures)

    def run_step(step: Callable[[], Any]) -> Any:
        _set_active_session(spark)
        _FAILURES.set(failure_lists)
        sc.addJobTag(job_tag)
        try:
            raise_if_cancelled()
            return step()
        except BaseException as error:
            for failure_list in failure_lists:
                failure_list.append(error)
            raise

    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        # Wrap the target once per thread; otherwise all threads would share the same job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_step), step)
            for step in steps
        ]
        pending = wait(futures, return_when=FIRST_EXCEPTION).not_done
        while pending:
            sc.cancelJobsWithTag(job_tag)
            pending = wait(pending, CANCEL_INTERVAL_SECONDS).not_done
    if failures:
        raise failures[0]
    return [future.result() for future in futures]


def raise_if_cancelled() -> None:
    """Raise :class:`StepCancelled` if a concurrent :func:`run_in_parallel` step has failed."""
    if any(_FAILURES.get()):
        raise StepCancelled


def _set_active_session(spark: SparkSession) -> None:
    """Set ``spark`` as the active session for the current thread.

    Spark keys cached plans by the active session's settings, so cache lookups would otherwise miss.
    """
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
