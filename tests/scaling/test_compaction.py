"""Tests for compacting partitions that are too large to sort in a single task."""

from __future__ import annotations

from hazemart.plans import maintenance
from hazemart.tables import HOURLY_FACT
from tests.scaling.conftest import get_physical_plan
from tests.support import list_data_files, create_df, rows_of


def test_large_partitions_are_compacted_without_shuffle_or_sort(
    spark, warehouse, monkeypatch, written
):
    monkeypatch.setattr(maintenance, "MAX_SORTED_BYTES", 0)
    for timestamps in (["2024-01-01", "2024-02-01", None], ["2024-01-01", None]):
        rows = [{"date_heure_utc": timestamp} for timestamp in timestamps]
        warehouse.append(HOURLY_FACT, create_df(spark, HOURLY_FACT, rows))
    rows_before = rows_of(warehouse.read(HOURLY_FACT))
    written.clear()

    file_counts = maintenance.compact_table(warehouse, HOURLY_FACT)
    compacted_files = list_data_files(warehouse, HOURLY_FACT)
    maintenance.compact_table(warehouse, HOURLY_FACT)

    assert file_counts == {"2024-01": (2, 1), "2024-02": (1, 1), "none": (2, 1)}
    assert rows_of(warehouse.read(HOURLY_FACT)) == rows_before
    assert list_data_files(warehouse, HOURLY_FACT) == compacted_files
    plans = [get_physical_plan(df) for df in written[warehouse.path(HOURLY_FACT)]]
    assert len(plans) == 2 and not any(
        "Sort" in plan or "Exchange" in plan for plan in plans
    )
