"""Tests that weather classification limits the number of rows sorted per task."""

from __future__ import annotations

import re

from hazemart.queries.transforms import weather_class_upsert
from hazemart.sources import store
from hazemart.tables import WEATHER_CLASSES, WEATHER_RESPONSES
from tests.bodies import weather
from tests.scaling.conftest import get_physical_plan
from tests.support import rows_of, write_tables


def test_weather_classification_uses_bounded_partitions(
    spark, tmp_path, monkeypatch, written
):
    body = weather(["2025-01-01T00:00"])
    rows = [
        {"fetch_id": n, "station_code": f"S{n % 50}", "api_result": body}
        for n in range(100)
    ]
    folder = write_tables(tmp_path, {WEATHER_RESPONSES: rows, WEATHER_CLASSES: []})
    size_bytes = (tmp_path / f"{WEATHER_RESPONSES.name}.parquet").stat().st_size
    monkeypatch.setattr(store, "MAX_TASK_BYTES", size_bytes // 20)
    assert rows_of(weather_class_upsert(spark, folder), "temp_bande", "hours") == [
        ("froid", 50)
    ]
    [[classes_df]] = [dfs for path, dfs in written.items() if "/classes-" in path]
    assert (
        int(
            re.search(
                r"hashpartitioning\(fetch_id.*, (\d+)\)", get_physical_plan(classes_df)
            )[1]
        )
        >= 20
    )


def test_weather_sort_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, written
):
    body = weather(["2025-01-01T00:00"])
    rows = [
        {"fetch_id": n, "station_code": f"S{n % 50}", "api_result": body}
        for n in range(100)
    ]
    folder = write_tables(tmp_path, {WEATHER_RESPONSES: rows, WEATHER_CLASSES: []})
    size_bytes = (tmp_path / f"{WEATHER_RESPONSES.name}.parquet").stat().st_size
    monkeypatch.setattr(store, "MAX_TASK_BYTES", size_bytes // 20)
    assert rows_of(weather_class_upsert(spark, folder), "hours") == [(50,)]
    [[classes_df]] = [dfs for path, dfs in written.items() if "/classes-" in path]
    [num_partitions] = re.findall(
        r"hashpartitioning\(station_code\S* bucket_utc\S* (\d+)",
        get_physical_plan(classes_df),
    )
    assert int(num_partitions) >= 20
