"""Read landing folders as streams, and replay stored tables into landing folders."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.times import epoch_micros
from hazemart.session import run_in_parallel, setting
from hazemart.sources.files import StoragePath
from hazemart.sources.scratch import create_scratch_folder
from hazemart.sources.store import TableStore
from hazemart.tables import RESPONSE_TABLES, Table

# Process a backlog in micro-batches of about this size, so that an interruption loses little work.
BATCH_BYTES = 64 * 1024**3


def landed(
    landing: TableStore, table: Table, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return a stream of the Parquet files in the table's landing folder and its subfolders.

    Files are read regardless of age, since a copied backlog keeps its modification times.
    """
    return (
        landing.spark.readStream.schema(table.schema)
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=batch_bytes,
            maxFileAge="36500d",
        )
        .parquet(landing.path(table))
    )


def consume_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    target: TableStore,
    job_name: str,
    state_partitions: int | None = None,
) -> None:
    """Process all data that has landed since the job last ran, then return.

    The checkpoint is stored under the target's root. An interrupted batch is reprocessed on
    restart, so ``apply_batch`` must be idempotent.
    """
    spark = stream.sparkSession
    target.restore_lost_periods()
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: apply_batch(batch_df))
        .option("checkpointLocation", f"{target.root}/_checkpoints/{job_name}")
        .trigger(availableNow=True)
    )
    shuffle_partitions_key = "spark.sql.shuffle.partitions"
    with setting(
        spark,
        shuffle_partitions_key,
        state_partitions or spark.conf.get(shuffle_partitions_key),
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_stream_pair(
    first_stream: DataFrame,
    second_stream: DataFrame,
    apply_batch: Callable[[DataFrame, DataFrame], None],
    target: TableStore,
    job_name: str,
) -> None:
    """Run :func:`consume_stream` on two streams in one query, so each table has a single writer."""

    def split_and_apply(batch_df: DataFrame) -> None:
        apply_batch(
            batch_df.filter("is_first").select(first_stream.columns),
            batch_df.filter("NOT is_first").select(second_stream.columns),
        )

    combined_stream = first_stream.withColumn("is_first", F.lit(True)).unionByName(
        second_stream.withColumn("is_first", F.lit(False)), allowMissingColumns=True
    )
    consume_stream(combined_stream, split_and_apply, target, job_name)


def replay(
    source: TableStore, landing: TableStore, tables: Sequence[Table], deliveries: int
) -> Iterator[int]:
    """Replay stored tables into the landing folder in arrival order, yielding after each delivery.

    Each delivery is staged and then moved into place, so a stream never sees a partial file.
    """
    spark = source.spark
    staging_dir = create_scratch_folder(spark, "replay")
    split_tasks = [
        partial(
            _split_into_deliveries,
            source,
            table,
            deliveries,
            f"{staging_dir}/{table.name}",
        )
        for table in tables
    ]
    run_in_parallel(spark, *split_tasks)
    for table in tables:
        StoragePath(spark, landing.path(table)).make_folder()
    for index in range(deliveries):
        for table in tables:
            staged_path = StoragePath(
                spark, f"{staging_dir}/{table.name}/delivery={index}"
            )
            if staged_path.exists():
                staged_path.move_to(
                    StoragePath(spark, f"{landing.path(table)}/delivery-{index}")
                )
        yield index


def _split_into_deliveries(
    source: TableStore, table: Table, deliveries: int, path: str
) -> None:
    """Write each delivery separately, since a single partitioned write would sort all rows first."""
    source_df = source.read(table)
    if table in RESPONSE_TABLES:
        output_df, arrival_order = source.read_spread(table), F.col("fetch_id")
    else:
        output_df, arrival_order = source_df, epoch_micros("received_at_utc")
    probabilities = [index / deliveries for index in range(1, deliveries)]
    boundaries = source_df.select(arrival_order.alias("at")).approxQuantile(
        "at", probabilities, 0.01
    )
    delivery_index = sum(
        (F.when(arrival_order > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )

    def write_delivery(index: int) -> None:
        if not source_df.filter(delivery_index == index).isEmpty():
            output_df.filter(delivery_index == index).write.parquet(
                f"{path}/delivery={index}"
            )

    run_in_parallel(
        source.spark, *[partial(write_delivery, index) for index in range(deliveries)]
    )
