"""Helpers for capturing a job's Parquet writes and inspecting their physical plans."""

from __future__ import annotations

import io
from collections import defaultdict
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, with one operator per line."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture
def written(monkeypatch) -> dict[str, list[DataFrame]]:
    """Capture every DataFrame written to Parquet during the test, keyed by output path."""
    dfs_by_path = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        dfs_by_path[path].append(writer._df)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs_by_path
