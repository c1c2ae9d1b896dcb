"""Tests that a merge prunes the inputs to its joins."""

from __future__ import annotations

from hazemart.operators import merge
from hazemart.plans import writes
from hazemart.tables import HOURLY_FACT
from tests.support import at, create_df, rows_of


def test_merge_joins_only_overlapping_days(spark, warehouse, monkeypatch):
    def create_facts(days, value):
        rows = [{"date_heure_utc": f"2024-01-0{day}", "valeur": value} for day in days]
        return create_df(spark, HOURLY_FACT, rows)

    def record_input_counts(join_fn):
        def wrapper(existing_df, batch_df, *args):
            input_counts.append((existing_df.count(), batch_df.count()))
            return join_fn(existing_df, batch_df, *args)

        return wrapper

    input_counts = []
    monkeypatch.setattr(writes, "changed_rows", record_input_counts(merge.changed_rows))
    monkeypatch.setattr(merge, "without_keys", record_input_counts(merge.without_keys))
    warehouse.replace(HOURLY_FACT, create_facts([1, 2, 3], 1))
    writes.merge_facts(
        warehouse, HOURLY_FACT, create_facts([3, 4], 9), at("2025-01-04")
    )
    assert input_counts == [(1, 1), (1, 1)]
    merged = rows_of(warehouse.read(HOURLY_FACT), "day(date_heure_utc)", "valeur")
    assert merged == [(1, 1), (2, 1), (3, 9), (4, 9)]
