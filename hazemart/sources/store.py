"""A folder of Parquet tables, such as a warehouse, a landing zone or an export."""

from __future__ import annotations

import math
import secrets
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from hazemart.functions.times import format_iso_date
from hazemart.operators.merge import get_unchanged_rows
from hazemart.session import (
    apply_required_settings,
    raise_if_cancelled,
    estimate_num_tasks,
)
from hazemart.sources.files import StoragePath
from hazemart.tables import Table

PARTITION_COLUMN = "period"
# Partition values are ISO date prefixes: 2024, 2024-12 or 2024-12-30.
PERIOD_PREFIX_LENGTHS = {"year": 4, "month": 7, "day": 10}
# The only partition of a table that has no time column.
UNDATED_PARTITION = "all"
# The partition for rows with a null time column.
NULL_TIME_PARTITION = "none"
ROW_GROUP_BYTES = 128 * 1024**2
MIN_TASK_BYTES = 128 * 1024
# This many bytes of compressed response bodies parse into a few hundred thousand rows.
MAX_TASK_BYTES = 2 * 1024**2


class TableStore:
    """Reads and writes ``<root>/<table name>.parquet`` with the table's declared schema.

    Any file or folder layout can be read. Tables that batches are merged into are written in
    ``period=`` partitions and updated by dynamic partition overwrite. Spark swaps a partition only
    after all tasks have succeeded, so a merge may read the partitions it replaces, a retried task
    still finds its input, and a failed job leaves the table unchanged. Concurrent writers to the
    same table are not supported.

    Args:
        period: partition granularity for new tables: ``year``, ``month`` or ``day``.
            A table that already has partitions keeps its existing granularity.
        database: SQL database to publish the tables to; defaults to the session's current one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: str = "month",
        database: str | None = None,
    ) -> None:
        self.spark = apply_required_settings(spark)
        self.root = str(root).rstrip("/")
        self.database = database
        self._period_length = PERIOD_PREFIX_LENGTHS[period]

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table.name}.parquet"

    def period_path(self, table: Table, period: str) -> str:
        """Return the storage path of one partition of the table."""
        return f"{self.path(table)}/{PARTITION_COLUMN}={period}"

    def periods(self, table: Table) -> list[str]:
        """List the table's partition values. Raise ``ValueError`` if it uses another layout."""
        periods = self._periods(table)
        if periods is None:
            raise ValueError(
                f"{self.path(table)} is not partitioned by period: import it first"
            )
        return periods

    def period_of(self, table: Table, time: str | None = None) -> Column:
        """Return the partition value expression for ``time``, or for the table's time column."""
        dated_periods = [
            name
            for name in self.periods(table)
            if name not in (UNDATED_PARTITION, NULL_TIME_PARTITION)
        ]
        if table.time_column is None:
            return F.lit(UNDATED_PARTITION)
        prefix_length = len(dated_periods[0]) if dated_periods else self._period_length
        iso_date = format_iso_date(time or table.time_column)
        return F.coalesce(
            F.substring(iso_date, 1, prefix_length), F.lit(NULL_TIME_PARTITION)
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created."""
        return self._location(table).exists()

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_exprs = [
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def read(self, table: Table) -> DataFrame:
        """Read the full table."""
        return self._scan(table, self.path(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it does not exist yet."""
        return self.read(table) if self.exists(table) else self.empty(table)

    def read_periods(self, table: Table, dates: Collection[str]) -> DataFrame:
        """Read in full the partitions that overlap ``dates``, which are ISO days, months or years.

        Other partitions are pruned without listing their files. A table that is not partitioned
        by time is read in full, and a missing table yields an empty DataFrame.
        """
        if not self.exists(table):
            return self.empty(table)
        periods = self._periods(table)
        if periods is None or table.time_column is None:
            return self.read(table)
        date_prefixes = tuple(dates)
        enclosing_periods = {
            date[:length] for date in dates for length in PERIOD_PREFIX_LENGTHS.values()
        }
        paths = [
            self.period_path(table, period)
            for period in periods
            if period in enclosing_periods or period.startswith(date_prefixes)
        ]
        return self._scan(table, *paths) if paths else self.empty(table)

    def spread_tasks(self, table: Table) -> int:
        """Return the number of tasks to use for the table's response bodies or their parsed rows."""
        _, size_bytes = self._location(table).files_and_bytes()
        usable_cores = min(
            self.spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
        )
        return max(1, usable_cores, math.ceil(size_bytes / MAX_TASK_BYTES))

    def read_spread(self, table: Table) -> DataFrame:
        """Read the full table, repartitioned to use all cores and keep each task small.

        The shuffle is worthwhile for rows that are expensive to process and explode into many
        more, such as JSON bodies. It is skipped if the table's files already yield enough tasks.
        """
        df = self.read(table)
        num_files, size_bytes = self._location(table).files_and_bytes()
        num_tasks = self.spread_tasks(table)
        if num_tasks <= 1 or num_tasks <= min(
            num_files + size_bytes // ROW_GROUP_BYTES, df.rdd.getNumPartitions()
        ):
            return df
        # Hashing the row index also spreads duplicates, without the sort that round-robin needs.
        return df.repartition(num_tasks, df.columns[0], "_metadata.row_index")

    def create(self, table: Table) -> None:
        """Create or truncate the table, leaving one empty file so readers can infer its schema."""
        raise_if_cancelled()
        empty_df = self.empty(table)
        if not _is_partitioned(table):
            empty_df.write.mode("overwrite").parquet(self.path(table))
            return
        if self.exists(table):
            self.replace(table, empty_df)
        empty_df.write.parquet(self.period_path(table, UNDATED_PARTITION))

    def keep_schema(self, table: Table) -> None:
        """Write an empty file to preserve the schema if a write left the table with no files."""
        if not any(self._location(table).children()):
            self.create(table)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the full table with ``df``, which must not be derived from the table."""
        self._writer(table, df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` as new files, creating the table if it is missing."""
        # With a shared attempt ID, the commit would also pick up files left by a killed append.
        self._writer(table, df).mode("append").option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(self.path(table))

    def rewrite(
        self, table: Table, df: DataFrame, files: Mapping[str, int] | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Args:
            files: maximum number of files to write per partition. By default Spark sizes them.
        """
        if not _is_partitioned(table):
            raise ValueError(
                f"{table.name} has no key or time column and cannot be rewritten"
            )
        self._writer(table, df, files).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path(table))

    def concatenate(self, table: Table, period: str, files: int) -> None:
        """Compact one partition into at most ``files`` files.

        Rows are copied from the old files to the new ones without a shuffle or sort.
        Different partitions of a table may be compacted concurrently.
        """
        df = self._scan(table, self.period_path(table, period)).coalesce(files)
        raise_if_cancelled()
        df.withColumn(PARTITION_COLUMN, F.lit(period)).write.partitionBy(
            PARTITION_COLUMN
        ).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path(table)
        )

    def apply_changes(self, table: Table, changes: DataFrame) -> None:
        """Upsert ``changes`` by key: rows flagged ``is_new`` are inserts, the rest are updates.

        Only partitions with updates are rewritten. Insert-only partitions are appended to, and
        all others are left untouched. ``changes`` is read more than once and must not be
        derived from the table.
        """
        period = self.period_of(table)
        df = changes.select(*table.columns)
        insert_only_by_period = dict(
            changes.groupBy(period).agg(F.bool_and("is_new")).collect()
        )
        if updated_periods := [
            name
            for name, insert_only in insert_only_by_period.items()
            if not insert_only
        ]:
            unchanged_df = get_unchanged_rows(
                table, self.read_periods(table, updated_periods), changes
            )
            self.rewrite(
                table, unchanged_df.unionByName(df.filter(period.isin(updated_periods)))
            )
        if any(insert_only_by_period.values()):
            self.append(table, df.filter(~period.isin(updated_periods)))

    def restore_lost_periods(self) -> None:
        """Recover partitions lost to a crash during the commit of a dynamic partition overwrite.

        Such a crash can occur after Spark deletes a partition but before it moves in the
        replacement, which is complete in a hidden staging folder. Jobs call this before merging so
        they do not treat the partition as empty. It must not run while another job is writing.
        """
        for success_marker in StoragePath(
            self.spark, f"{self.root}/*/.spark-staging-*/_SUCCESS"
        ).matches():
            table_path, staging_dir, _ = success_marker.rsplit("/", 2)
            for name in StoragePath(
                self.spark, f"{table_path}/{staging_dir}"
            ).children():
                partition_path = StoragePath(self.spark, f"{table_path}/{name}")
                if not partition_path.exists():
                    StoragePath(
                        self.spark, f"{table_path}/{staging_dir}/{name}"
                    ).move_to(partition_path)

    def _location(self, table: Table) -> StoragePath:
        return StoragePath(self.spark, self.path(table))

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(table.schema).parquet(*paths).drop(PARTITION_COLUMN)
        )

    def _periods(self, table: Table) -> list[str] | None:
        """List the table's partition values, or return None if it uses another layout."""
        location, periods = self._location(table), []
        for name in location.children() if location.exists() else ():
            column, _, period = name.partition("=")
            if column != PARTITION_COLUMN:
                return None
            periods.append(period)
        return periods

    def _writer(
        self, table: Table, df: DataFrame, files: Mapping[str, int] | None = None
    ) -> DataFrameWriter:
        raise_if_cancelled()
        typed_df = df.selectExpr(
            *[
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in table.columns.items()
            ]
        )
        for name, description in table.descriptions.items():
            typed_df = typed_df.withMetadata(name, {"comment": description})
        if not _is_partitioned(table):
            return typed_df.write
        partitioned_df = typed_df.withColumn(PARTITION_COLUMN, self.period_of(table))
        if files:
            files_per_period = F.map_from_arrays(
                F.lit(list(files)), F.lit(list(files.values()))
            )
            file_index = F.pmod(
                F.xxhash64(*table.columns), files_per_period[F.col(PARTITION_COLUMN)]
            )
            partitioned_df = partitioned_df.repartition(
                sum(files.values()), PARTITION_COLUMN, file_index
            )
        elif table.time_column and PARTITION_COLUMN not in df.columns:
            # Rebalancing packs small partitions into few files and splits skewed ones across tasks.
            partitioned_df = partitioned_df.hint("rebalance", PARTITION_COLUMN)
        return partitioned_df.sortWithinPartitions(
            PARTITION_COLUMN, *table.key
        ).write.partitionBy(PARTITION_COLUMN)


def repartition_by_period(
    df: DataFrame, period: Column, num_rows: int, *key: str
) -> DataFrame:
    """Add the ``period`` column and range-partition by it and ``key``, sized for ``num_rows`` rows.

    Aggregations and windows keyed on these columns need no further shuffle. Neither does writing:
    each task holds few periods, so ``TableStore`` skips rebalancing if the column is still present.
    """
    num_tasks = estimate_num_tasks(df.sparkSession, num_rows)
    return df.withColumn(PARTITION_COLUMN, period).repartitionByRange(
        num_tasks, PARTITION_COLUMN, *key
    )


def _is_partitioned(table: Table) -> bool:
    return bool(table.key or table.time_column)
