"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hazemart.session import apply_required_settings, apply_preferred_settings
from hazemart.sources.store import TableStore
from tests.awkward_tables import build_edge_case_tables
from tests.support import write_tables

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # The suite runs thousands of tiny queries, so compilation dominates the run time.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.buffer.pageSize", "1m")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield apply_preferred_settings(apply_required_settings(session))
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest shared sample dataset."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Path to a sample dataset with enough history for model tests."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small edge-case tables with nulls, duplicates, ties, orphans and malformed bodies."""
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(build_edge_case_tables(), [])
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> TableStore:
    """An empty warehouse."""
    return TableStore(spark, str(tmp_path / "warehouse"))


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
