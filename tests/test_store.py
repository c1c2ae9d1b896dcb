"""Tests for partitioned table storage, validated merges and the shared scratch directory."""

from __future__ import annotations

import threading
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazemart.operators.merge import surrogate_id
from hazemart.plans.maintenance import compact_table, get_partition_file_sizes
from hazemart.plans.warehouse_setup import import_tables
from hazemart.plans.writes import (
    IntegrityError,
    read_watermark_rows,
    merge_facts,
    upsert_dimension,
)
from hazemart.session import PREFERRED_SETTINGS, run_in_parallel
from hazemart.sources.scratch import materialize, get_shared_folder
from hazemart.sources.store import TableStore
from hazemart.tables import HOURLY_FACT, POLLUTANTS, READINGS, STREAMED_READINGS
from tests.support import (
    create_arrow_table,
    at,
    list_data_files,
    create_df,
    rows_of,
    write_tables,
)

STORED_TIMESTAMPS = [
    "2023-12-31 23:00",
    "2024-01-01 00:00",
    "2024-01-15 00:00",
    "2024-02-01 00:00",
]
NOW = at("2025-01-04 02:00")


def make_hourly_facts_df(spark, timestamps, **values):
    return create_df(
        spark, HOURLY_FACT, [{"date_heure_utc": ts, **values} for ts in timestamps]
    )


@pytest.mark.parametrize(
    ("period", "untouched"),
    [
        ("year", {"2023"}),
        ("month", {"2023-12", "2024-02"}),
        ("day", {"2023-12-31", "2024-01-15", "2024-02-01"}),
    ],
)
def test_merge_rewrites_only_affected_partitions(spark, warehouse, period, untouched):
    TableStore(spark, warehouse.root, period).replace(
        HOURLY_FACT, make_hourly_facts_df(spark, STORED_TIMESTAMPS)
    )
    files_before = list_data_files(warehouse, HOURLY_FACT)

    batch_df = make_hourly_facts_df(
        spark, ["2024-01-01 00:00", "2024-01-01 01:00"], valeur=9
    )
    merge_facts(warehouse, HOURLY_FACT, batch_df, NOW)

    unchanged_files = files_before & list_data_files(warehouse, HOURLY_FACT)
    assert {
        Path(file).parent.name.removeprefix("period=") for file in unchanged_files
    } == untouched
    initial_load_time = at("2025-01-01")
    assert rows_of(
        warehouse.read(HOURLY_FACT), "date_heure_utc", "valeur", "inserted_at_utc"
    ) == [
        (at(STORED_TIMESTAMPS[0]), 1, initial_load_time),
        (at(STORED_TIMESTAMPS[1]), 9, initial_load_time),
        (at("2024-01-01 01:00"), 9, NOW),
        (at(STORED_TIMESTAMPS[2]), 1, initial_load_time),
        (at(STORED_TIMESTAMPS[3]), 1, initial_load_time),
    ]


def test_merge_is_idempotent_and_appends_new_keys_without_rewriting(spark, warehouse):
    warehouse.replace(HOURLY_FACT, make_hourly_facts_df(spark, STORED_TIMESTAMPS))
    files_before = list_data_files(warehouse, HOURLY_FACT)
    batch_df = make_hourly_facts_df(
        spark, [*STORED_TIMESTAMPS, "2024-01-20", "2024-05-01"]
    )

    merge_facts(warehouse, HOURLY_FACT, batch_df, NOW)
    files_after_merge = list_data_files(warehouse, HOURLY_FACT)
    merge_facts(warehouse, HOURLY_FACT, batch_df, at("2026-01-01"))

    assert files_before < files_after_merge == list_data_files(warehouse, HOURLY_FACT)
    assert warehouse.read(HOURLY_FACT).count() == 6
    assert rows_of(read_watermark_rows(warehouse)) == [(1, 1, at("2024-05-01"))]


def test_append_ignores_temporary_files_from_killed_job(spark, warehouse):
    warehouse.replace(HOURLY_FACT, make_hourly_facts_df(spark, STORED_TIMESTAMPS))
    stale_dir = Path(
        warehouse.path(HOURLY_FACT), "_temporary/0/task_1_0000_m_000000/period=2024-05"
    )
    stale_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table(HOURLY_FACT, [{"date_heure_utc": "2024-05-01"}]),
        stale_dir / "0.parquet",
    )
    merge_facts(
        warehouse, HOURLY_FACT, make_hourly_facts_df(spark, ["2024-05-01"]), NOW
    )
    assert warehouse.read(HOURLY_FACT).count() == 5


def test_upsert_skips_write_when_dimension_is_unchanged(spark, warehouse):
    members_df = create_df(spark, POLLUTANTS, [{}])
    upsert_dimension(warehouse, POLLUTANTS, members_df)
    files_before = list_data_files(warehouse, POLLUTANTS)
    upsert_dimension(warehouse, POLLUTANTS, members_df)
    assert list_data_files(warehouse, POLLUTANTS) == files_before


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, warehouse):
    table = STREAMED_READINGS
    for timestamps in (
        STORED_TIMESTAMPS,
        STORED_TIMESTAMPS[1:3],
        [None, STORED_TIMESTAMPS[1]],
        [None],
    ):
        warehouse.append(
            table,
            create_df(spark, table, [{"date_heure_utc": ts} for ts in timestamps]),
        )
    rows_before = rows_of(warehouse.read(table))
    files_before = list_data_files(warehouse, table)

    file_counts = compact_table(warehouse, table)
    files_after = list_data_files(warehouse, table)
    compact_table(warehouse, table)

    assert file_counts == {
        "2023-12": (1, 1),
        "2024-01": (3, 1),
        "2024-02": (1, 1),
        "none": (2, 1),
    }
    assert (
        len(files_before & files_after) == 2
        and list_data_files(warehouse, table) == files_after
    )
    assert rows_of(warehouse.read(table)) == rows_before


def test_compaction_splits_large_partition_into_multiple_files(spark, warehouse):
    table = STREAMED_READINGS
    target_file_bytes = 30_000
    for batch_index in range(8):
        rows = [{"sensor_id": batch_index * 2000 + i} for i in range(2000)]
        warehouse.append(table, create_df(spark, table, rows))
    compact_table(warehouse, table, target_file_bytes)
    [file_sizes] = get_partition_file_sizes(warehouse, table).values()
    assert 1 < len(file_sizes) <= -(-sum(file_sizes) // target_file_bytes)
    assert (
        warehouse.read(table).distinct().count()
        == warehouse.read(table).count()
        == 16_000
    )


def test_read_periods_selects_partitions_by_day_month_or_year(spark, warehouse):
    warehouse.replace(HOURLY_FACT, make_hourly_facts_df(spark, STORED_TIMESTAMPS))
    for dates, expected_count in (
        (["2024-01-20"], 2),
        (["2024"], 3),
        (["2023-12", "2025"], 1),
        ([], 0),
    ):
        assert warehouse.read_periods(HOURLY_FACT, dates).count() == expected_count


@pytest.mark.parametrize(
    ("times", "values", "complaint"),
    [
        (STORED_TIMESTAMPS[:1] * 2, {}, "1 rows repeat"),
        (STORED_TIMESTAMPS[:2], {"unite": None}, "2 rows lack"),
    ],
)
def test_merge_rejects_invalid_batch_before_writing(
    spark, warehouse, times, values, complaint
):
    warehouse.replace(HOURLY_FACT, make_hourly_facts_df(spark, STORED_TIMESTAMPS))
    files_before = list_data_files(warehouse, HOURLY_FACT)
    with pytest.raises(IntegrityError, match=complaint):
        merge_facts(
            warehouse, HOURLY_FACT, make_hourly_facts_df(spark, times, **values), NOW
        )
    assert list_data_files(warehouse, HOURLY_FACT) == files_before


def test_failed_rewrite_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(POLLUTANTS, create_df(spark, POLLUTANTS, [{}]))
    failing_df = warehouse.read(POLLUTANTS).withColumn(
        "parameter_nom", F.raise_error("lost")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.rewrite(POLLUTANTS, failing_df)
    assert rows_of(warehouse.read(POLLUTANTS)) == [(1, "pm25", "x", "x")]


def test_restores_lost_partitions_only_from_committed_staging_dirs(spark, warehouse):
    warehouse.replace(HOURLY_FACT, make_hourly_facts_df(spark, STORED_TIMESTAMPS))
    table_dir = Path(warehouse.path(HOURLY_FACT))
    for job_id, partition in (
        ("committed", "period=2024-01"),
        ("unfinished", "period=2024-02"),
    ):
        (table_dir / f".spark-staging-{job_id}").mkdir()
        (table_dir / partition).rename(
            table_dir / f".spark-staging-{job_id}" / partition
        )
    (table_dir / ".spark-staging-committed" / "_SUCCESS").touch()

    warehouse.restore_lost_periods()

    assert rows_of(warehouse.read(HOURLY_FACT), "date_heure_utc") == [
        (at(ts),) for ts in STORED_TIMESTAMPS[:3]
    ]


def test_upsert_avoids_surrogate_key_collision(spark, warehouse):
    new_member_df = create_df(spark, POLLUTANTS, [{"parameter_code": "nox"}])
    [(colliding_id,)] = new_member_df.select(surrogate_id(POLLUTANTS.key)).collect()
    warehouse.replace(
        POLLUTANTS, create_df(spark, POLLUTANTS, [{"id_polluant": colliding_id}])
    )
    upsert_dimension(warehouse, POLLUTANTS, new_member_df)
    ids_by_code = dict(
        rows_of(warehouse.read(POLLUTANTS), "parameter_code", "id_polluant")
    )
    assert ids_by_code["pm25"] == colliding_id != ids_by_code["nox"]


def test_upsert_rejects_duplicate_keys(spark, warehouse):
    with pytest.raises(IntegrityError, match="repeat"):
        upsert_dimension(
            warehouse,
            POLLUTANTS,
            create_df(spark, POLLUTANTS, [{}, {"parameter_nom": "y"}]),
        )
    assert not warehouse.exists(POLLUTANTS)


@pytest.mark.parametrize(
    "table", [HOURLY_FACT, POLLUTANTS, READINGS], ids=lambda table: table.name
)
def test_create_writes_empty_table_with_schema_readable_outside_spark(
    spark, warehouse, table
):
    warehouse.replace(table, create_df(spark, table, [{}]))
    warehouse.create(table)
    arrow_table = pq.read_table(warehouse.path(table), partitioning=None)
    assert (arrow_table.num_rows, arrow_table.column_names) == (0, list(table.columns))


def test_external_tables_are_rejected_as_merge_or_import_targets(spark, tmp_path):
    external_store = TableStore(spark, write_tables(tmp_path, {HOURLY_FACT: [{}]}))
    with pytest.raises(ValueError, match="import it first"):
        merge_facts(
            external_store,
            HOURLY_FACT,
            make_hourly_facts_df(spark, STORED_TIMESTAMPS),
            NOW,
        )
    with pytest.raises(FileExistsError):
        import_tables(external_store, external_store, [HOURLY_FACT])
    assert external_store.read(HOURLY_FACT).count() == 1


def test_materialize_writes_to_shared_folder(spark):
    [file] = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_parallel_step_cancels_other_steps_and_prevents_later_writes(
    spark, warehouse
):
    started = threading.Event()
    df = create_df(spark, POLLUTANTS, [{}])

    def fail():
        started.wait()
        raise ZeroDivisionError

    def write_after_cancellation():
        started.set()
        with suppress(Exception):
            spark.range(10**15, numPartitions=1).selectExpr(
                "max(xxhash64(id))"
            ).collect()
        warehouse.replace(POLLUTANTS, df)

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: run_in_parallel(spark, write_after_cancellation), fail
        )
    assert not warehouse.exists(POLLUTANTS)
    assert run_in_parallel(spark, df.count) == [1]


def test_table_store_does_not_change_session_tuning_settings(spark, tmp_path):
    session = spark.newSession()
    TableStore(session, str(tmp_path))
    assert not any(session.conf.get(key, None) for key in PREFERRED_SETTINGS)
