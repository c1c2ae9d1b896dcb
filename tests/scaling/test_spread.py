"""Tests for how responses are partitioned across parsing tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from hazemart.sources import store
from hazemart.sources.files import StoragePath
from hazemart.tables import WEATHER_RESPONSES
from tests.support import rows_of, write_tables


def test_partition_count_scales_with_table_size_despite_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    source = store.TableStore(
        spark, write_tables(tmp_path, {WEATHER_RESPONSES: [{}] * 4000})
    )
    _, size_bytes = StoragePath(spark, source.path(WEATHER_RESPONSES)).files_and_bytes()
    monkeypatch.setattr(store, "MAX_TASK_BYTES", size_bytes // 40)
    repartitioned_df = source.read_spread(WEATHER_RESPONSES)
    partition_sizes = [
        count
        for _, count in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) >= 40 and max(partition_sizes) < 200
    assert rows_of(repartitioned_df) == rows_of(source.read(WEATHER_RESPONSES))
