"""Helpers for recomputing the hours affected by a micro-batch from stored history.

Readings may be duplicated, corrected or months late, and none may be dropped, so no watermark could
ever expire their state. They are kept in a table partitioned by time instead of in a state store,
and a batch reads only the partitions in which it has rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame

from hazemart.functions.times import collect_distinct_dates
from hazemart.operators.readings import with_hour_bucket
from hazemart.operators.weather import STATION_HOUR_KEY
from hazemart.plans.writes import upsert_rows
from hazemart.session import precomputed
from hazemart.sources.scratch import materialize
from hazemart.sources.store import TableStore, repartition_by_period
from hazemart.tables import Table

# Up to this many rows, the keys can be broadcast, so a merge does not shuffle the stored table.
MAX_MERGED_ROWS = 50_000


class AffectedPartitions:
    """The table partitions affected by a batch, classified by the cheaper update strategy.

    ``quiet`` partitions receive few rows in total and are upserted. Upserting ``busy`` partitions
    would shuffle their stored rows several times, so they are recomputed in a single shuffle.
    """

    def __init__(self, store: TableStore, table: Table, *batches: DataFrame) -> None:
        self._period = store.period_of(table, "bucket_utc")
        hours = reduce(
            DataFrame.union, [batch.select("bucket_utc") for batch in batches]
        )
        hourly_counts = hours.groupBy("bucket_utc").count()
        row_counts = dict(hourly_counts.groupBy(self._period).sum("count").collect())
        periods_by_size = sorted(row_counts, key=row_counts.get)
        num_mergeable = sum(
            total <= MAX_MERGED_ROWS
            for total in accumulate(map(row_counts.get, periods_by_size))
        )
        self.quiet = set(periods_by_size[:num_mergeable])
        if num_mergeable < len(periods_by_size):
            self.quiet &= set(store.periods(table))
        self.busy = row_counts.keys() - self.quiet
        self.busy_rows = sum(map(row_counts.get, self.busy))

    def of_quiet(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the partitions that will be upserted."""
        return df.filter(self._period.isin(self.quiet))

    def of_busy(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the partitions that will be recomputed."""
        return df.filter(self._period.isin(self.busy))

    def dealt(self, df: DataFrame, num_rows: int) -> DataFrame:
        """Repartition about ``num_rows`` rows by period and station-hour, to group and write."""
        return repartition_by_period(df, self._period, num_rows, *STATION_HOUR_KEY)


class AffectedHours:
    """The station-hours affected by a batch, with methods to read and upsert their stored rows.

    The keys are materialized so that Spark knows their size. It then filters the stored rows with
    a broadcast join for small batches and shuffles them only for large ones.
    """

    def __init__(self, *batches: DataFrame) -> None:
        hours = reduce(
            DataFrame.union, [batch.select(STATION_HOUR_KEY) for batch in batches]
        )
        self._hours = materialize(hours.distinct(), "touched-hours")
        self._days = collect_distinct_dates(self._hours, "bucket_utc")

    def rows(self, store: TableStore, table: Table) -> DataFrame:
        """Read the table's rows for the affected hours."""
        stored_df = store.read_periods(table, self._days)
        bucketed_df = (
            stored_df if "bucket_utc" in table.columns else with_hour_bucket(stored_df)
        )
        return bucketed_df.join(self._hours, STATION_HOUR_KEY, "left_semi")

    def merge(self, store: TableStore, table: Table, df: DataFrame) -> None:
        """Upsert recomputed rows for the affected hours, writing only those that changed."""
        with precomputed(df.select(*table.columns)) as batch_df:
            upsert_rows(store, table, batch_df, self._days)
