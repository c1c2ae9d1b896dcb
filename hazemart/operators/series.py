"""Order-dependent time series operators that avoid sorting a whole series in one task.

Each operator partitions a series into time blocks and processes them in parallel. Dependencies
across block boundaries are resolved from at most two rows per block, or from a short overlap.
Results do not depend on the block duration.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazemart.functions.times import epoch_micros, interval_literal, timedelta_to_micros

BLOCK_DURATION = timedelta(days=32)

# Takes an ordered window and returns whether a row continues the previous row's run.
LinkCondition = Callable[[WindowSpec], Column]


def link_within_gap(max_gap: timedelta) -> LinkCondition:
    """Link a span to earlier spans if it starts at most ``max_gap`` after their latest end."""

    def is_linked(window: WindowSpec) -> Column:
        max_previous_end = F.max("end_utc").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.col("start_utc") <= max_previous_end + interval_literal(max_gap)

    return is_linked


def link_if_unchanged(column: str) -> LinkCondition:
    """Link a row to the previous row if both have the same value in ``column``."""
    return lambda window: F.col(column) == F.lag(column).over(window)


def merge_spans(
    spans: DataFrame,
    key: Sequence[str],
    is_linked: LinkCondition,
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Merge linked spans (``start_utc`` to ``end_utc``) within each key.

    All spans of a key are sorted in a single task, so the caller must bound their number.
    ``aggregations`` maps each additional column to the name of its aggregate function.
    """
    window = Window.partitionBy(*key).orderBy("start_utc")
    return _aggregate_runs(_assign_run_ids(spans, window, is_linked), key, aggregations)


def find_runs(
    points: DataFrame,
    key: Sequence[str],
    time_col: str,
    is_linked: LinkCondition,
    aggregations: Mapping[str, str],
    min_points: int = 1,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Return the maximal runs of linked points in each series, with a ``points`` count.

    Runs are first found within each block. Only runs that touch a block boundary can continue in
    another block, so only those are shuffled to the single task that merges a series.
    """
    aggregations = {"points": "sum", **aggregations}
    block_window = Window.partitionBy(*key, "block").orderBy("start_utc")
    spans = (
        points.selectExpr(
            "*", f"{time_col} AS start_utc", f"{time_col} AS end_utc", "1L AS points"
        )
        .withColumn("block", _block_index(time_col, block))
        .withColumn("at_end", _is_block_boundary(block_window))
    )
    with_run_ids = _assign_run_ids(spans, block_window, is_linked)
    if min_points > 1:
        # Single-point runs are usually most of the data, so filter them out before aggregating.
        is_singleton = F.col("opens_run") & F.lead("opens_run").over(block_window)
        with_run_ids = with_run_ids.withColumn("is_lone", is_singleton).filter(
            "at_end OR NOT is_lone"
        )
    # Interior runs are already complete, so each gets a unique key that prevents further merging.
    block_runs = (
        _aggregate_runs(
            with_run_ids, [*key, "block"], {**aggregations, "at_end": "bool_or"}
        )
        .filter(f"at_end OR points >= {min_points}")
        .withColumn("inner_start", F.expr("if(at_end, NULL, start_utc)"))
    )
    runs = merge_spans(
        block_runs,
        [*key, "inner_start"],
        lambda window: is_linked(window)
        & (F.col("block") != F.lag("block").over(window)),
        aggregations,
    )
    return runs.drop("inner_start").filter(f"points >= {min_points}")


def find_gaps(
    points: DataFrame,
    key: Sequence[str],
    time_col: str,
    step: timedelta,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Return gaps longer than ``step``, bounded by ``last_before_utc`` and ``first_after_utc``."""
    block_window = Window.partitionBy(*key, "block").orderBy("first_after_utc")
    previous_time = F.lag("first_after_utc")
    is_gap = F.col("first_after_utc") > F.col("last_before_utc") + interval_literal(
        step
    )
    # The predecessor of a block's first point is looked up among the boundary points of all blocks.
    boundary_window = Window.partitionBy(*key, "inner_block").orderBy("first_after_utc")
    return (
        points.select(*key, F.col(time_col).alias("first_after_utc"))
        .withColumn("block", _block_index("first_after_utc", block))
        .withColumns(
            {
                "last_before_utc": previous_time.over(block_window),
                "inner_block": F.when(
                    ~_is_block_boundary(block_window), F.col("block")
                ),
            }
        )
        .filter(is_gap | F.isnull("inner_block"))
        .withColumn(
            "last_before_utc",
            F.coalesce("last_before_utc", previous_time.over(boundary_window)),
        )
        .filter(is_gap)
        .select(*key, "last_before_utc", "first_after_utc")
    )


def with_trailing_window(
    points: DataFrame,
    key: Sequence[str],
    time_col: str,
    lookback: timedelta,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    block: timedelta = BLOCK_DURATION,
    pace: Column | int = 1,
) -> DataFrame:
    """Add window columns that depend on at most ``lookback`` of history before each point.

    ``build_columns`` receives a window ordered by epoch microseconds; each column may reference
    earlier ones. Points near the end of a block are replicated into the next block as history
    only. A series' timestamps are multiplied by its ``pace``, which effectively divides every
    duration by that factor.
    """
    own_block_sql, last_block_sql = (
        f"(at + {offset}) div {timedelta_to_micros(block)}"
        for offset in (0, timedelta_to_micros(lookback))
    )
    replicated = points.withColumn("at", epoch_micros(time_col) * pace).withColumn(
        "block", F.expr(f"explode(sequence({own_block_sql}, {last_block_sql}))")
    )
    for name, column in build_columns(
        Window.partitionBy(*key, "block").orderBy("at")
    ).items():
        replicated = replicated.withColumn(name, column)
    return replicated.filter(f"block = {own_block_sql}").drop("at", "block")


def trailing_total(
    aggregate: Column, window: WindowSpec, duration: timedelta
) -> Column:
    """Return an exact rolling sum or count over the interval ``(t - duration, t]``.

    It is computed as the difference of two running totals, so its cost is independent of
    ``duration``. A sliding frame would re-aggregate the whole interval for every point.
    """
    running_total = aggregate.over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_total = aggregate.over(
        window.rangeBetween(Window.unboundedPreceding, -timedelta_to_micros(duration))
    )
    return running_total - F.coalesce(expired_total, F.lit(0))


def lag_by_time(column: str, window: WindowSpec, offset: timedelta) -> Column:
    """Return the value of the point exactly ``offset`` earlier, or null if there is none."""
    return F.max(column).over(
        window.rangeBetween(-timedelta_to_micros(offset), -timedelta_to_micros(offset))
    )


def _assign_run_ids(
    spans: DataFrame, window: WindowSpec, is_linked: LinkCondition
) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = spans.withColumn(
        "opens_run", ~F.coalesce(is_linked(window), F.lit(False))
    )
    return flagged.withColumn("run", F.count_if("opens_run").over(cumulative_window))


def _aggregate_runs(
    spans: DataFrame, key: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    all_aggregations = {"start_utc": "min", "end_utc": "max", **aggregations}
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in all_aggregations.items()
    ]
    return spans.groupBy(*key, "run").agg(*agg_exprs).drop("run")


def _is_block_boundary(block_window: WindowSpec) -> Column:
    return (
        F.lag("block").over(block_window).isNull()
        | F.lead("block").over(block_window).isNull()
    )


def _block_index(time_col: str, block: timedelta) -> Column:
    return F.floor(epoch_micros(time_col) / timedelta_to_micros(block))
