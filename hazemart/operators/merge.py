"""Merge a batch into stored rows by key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.times import collect_distinct_dates, is_null_or_on_dates
from hazemart.tables import Table


def surrogate_id(key: Sequence[str], salt: int = 0) -> Column:
    """Hash the natural key to a non-negative 63-bit surrogate id.

    Unlike a sequence, it needs no global ordering, is stable across task retries and reloads, and
    does not reuse the id of a deleted member that old facts still reference.
    """
    return F.expr(f"shiftrightunsigned(xxhash64({salt}, {', '.join(key)}), 1)")


def changed_rows(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    keep: Collection[str] = (),
    is_small: bool = True,
) -> DataFrame:
    """Return the batch rows that would insert or update a stored row, using null-safe equality.

    Updates preserve the stored values of the ``keep`` columns. The result has the stored columns,
    an ``is_new`` flag, and the previously stored row as ``before``.

    Args:
        is_small: whether the batch's keys are small enough to broadcast. If so, a semi join
            prefilters the stored rows to avoid shuffling the table. Otherwise the semi join is
            skipped, so that the batch is read only once.
    """
    candidates = stored
    if is_small:
        candidates = stored.alias("a").join(
            batch.select(*key).alias("b"), _null_safe_join_condition(key), "left_semi"
        )
    existing = candidates.selectExpr(*key, "struct(*) AS before").alias("b")
    compared_columns = [column for column in stored.columns if column not in keep]
    return (
        batch.alias("a")
        .join(existing, _null_safe_join_condition(key), "left")
        .filter(
            " OR ".join(
                [
                    "before IS NULL",
                    *(f"NOT a.{c} <=> before.{c}" for c in compared_columns),
                ]
            )
        )
        .selectExpr(
            *(
                (
                    f"if(before IS NULL, a.{name}, before.{name}) AS {name}"
                    if name in keep
                    else f"a.{name}"
                )
                for name in stored.columns
            ),
            "before IS NULL AS is_new",
            "before",
        )
    )


def without_keys(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the stored rows whose key is not in the batch, using a null-safe anti join."""
    return stored.alias("a").join(
        batch.select(*key).alias("b"), _null_safe_join_condition(key), "left_anti"
    )


def get_unchanged_rows(
    table: Table, stored: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the stored rows not updated by ``changes``, the output of :func:`changed_rows`.

    Inserts are excluded from the join, as are dates with no updates if the key includes the
    table's time column.
    """
    updates = changes.filter("NOT is_new")
    if table.time_column not in table.key:
        return without_keys(stored, updates, table.key)
    is_candidate = is_null_or_on_dates(
        table.time_column, collect_distinct_dates(updates, table.time_column)
    )
    return stored.filter(~is_candidate).union(
        without_keys(stored.filter(is_candidate), updates, table.key)
    )


def upsert(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the stored rows with the batch upserted. The batch must have one row per key."""
    return without_keys(stored, batch, key).union(batch.select(stored.columns))


def get_new_rows(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch rows whose ``key`` expressions match no stored row (null-safe)."""
    row_key_sql = f"struct({', '.join(key)}) AS row_key"
    stored_keys = stored.selectExpr(row_key_sql)
    return (
        batch.selectExpr("*", row_key_sql)
        .join(stored_keys, "row_key", "left_anti")
        .drop("row_key")
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key: the one with the greatest ``order_by`` values.

    Uses an aggregate instead of a window, so each task shuffles only one row per key regardless
    of the number of versions or duplicates.
    """
    non_key_columns = ", ".join(column for column in df.columns if column not in key)
    top_row = F.expr(
        f"max_by(struct({non_key_columns}), struct({', '.join(order_by)})) AS best"
    )
    return df.groupBy(*key).agg(top_row).select(*key, "best.*")


def _null_safe_join_condition(key: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"a.{column} <=> b.{column}" for column in key))
