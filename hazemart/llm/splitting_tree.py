"""Randomly allocate each source's blocks to shards, as a shuffle would, using only counts.

The root of a binary tree holds every source's block quota. Each node allocates a proportional share
of its blocks to the left half of its shards, with per-source counts sampled from the multivariate
hypergeometric distribution (Sanders et al., "Efficient parallel random sampling", 2018). All
randomness comes from hashing the seed and the node, so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.llm.frames import bind_once

# Number of tree levels to expand between repartitions of the nodes.
LEVELS_PER_STAGE = 6
# Tail cutoff in standard deviations. Probabilities beyond it are negligible in double precision.
TAIL_WIDTH = 10


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split the ``blocks`` of each ``source_no`` across shards whose sizes differ by at most one.

    Returns:
        A DataFrame with ``shard``, ``source_no``, ``first`` and ``blocks``. A source's slot ranges
        ``[first, first + blocks)`` are disjoint and cover its quota exactly.
    """
    quota = F.struct("source_no", F.lit(0).cast("long").alias("first"), "blocks")
    nodes = quotas.filter("blocks > 0").select(
        F.lit(0).cast("long").alias("low"),
        F.lit(n_shards).cast("long").alias("high"),
        F.array_sort(F.collect_list(quota)).alias("quotas"),
    )
    children = _split_node(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children))
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "low"
            )
    return nodes.select(F.col("low").alias("shard"), F.inline("quotas"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of the ``successes`` are among ``draws`` items drawn without replacement.

    Uses the Gumbel-max trick: the count that maximises log probability plus Gumbel noise has
    exactly this distribution. The log probabilities follow a recurrence, so one pass finds it.
    """
    mean = draws.cast("double") * successes / population
    margin = TAIL_WIDTH * (F.sqrt(mean) + 1)
    min_count = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - margin)
    )
    max_count = F.least(successes, draws, F.ceil(mean + margin))

    def make_state(log_prob: Column, score: Column, count: Column) -> Column:
        return F.struct(
            log_prob.alias("log_chance"), score.alias("score"), count.alias("count")
        )

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, k), 12) + 0.5) / 2**52
        score = acc["log_chance"] - F.log(-F.log(uniform))
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return make_state(
            acc["log_chance"] + F.log(pmf_ratio),
            F.greatest(score, acc["score"]),
            F.when(score > acc["score"], k).otherwise(acc["count"]),
        )

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), min_count)
    return F.aggregate(F.sequence(min_count, max_count), initial_state, update_state)[
        "count"
    ]


def _split_node(seed: int) -> Column:
    """Return a node's two children, or the node itself if it covers a single shard."""
    low = F.col("low")
    high = F.col("high")
    quotas = F.col("quotas")
    middle = F.shiftright(low + high, 1)
    total = F.aggregate(quotas["blocks"], F.lit(0).cast("long"), lambda acc, x: acc + x)
    left_blocks = F.call_function(
        "div", total.cast("decimal(19,0)") * (middle - low), high - low
    )

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return F.struct(
            population.alias("population"), draws.alias("draws"), counts.alias("counts")
        )

    def sample_source(acc: Column, quota: Column) -> Column:
        key = F.xxhash64(F.lit(seed), low, high, quota["source_no"])
        return bind_once(
            sample_hypergeometric(
                acc["population"], quota["blocks"], acc["draws"], key
            ),
            lambda count: make_state(
                acc["population"] - quota["blocks"],
                acc["draws"] - count,
                F.array_append(acc["counts"], count),
            ),
        )

    def make_node(start: Column, end: Column, node_quotas: Column) -> Column:
        node_quotas = F.filter(node_quotas, lambda quota: quota["blocks"] > 0)
        return F.struct(
            start.alias("low"), end.alias("high"), node_quotas.alias("quotas")
        )

    def slice_quota(quota: Column, offset: Column | int, blocks: Column) -> Column:
        return quota.withField("first", quota["first"] + offset).withField(
            "blocks", blocks
        )

    def build_children(counts: Column) -> Column:
        left = F.zip_with(quotas, counts, lambda quota, n: slice_quota(quota, 0, n))
        right = F.zip_with(
            quotas, counts, lambda quota, n: slice_quota(quota, n, quota["blocks"] - n)
        )
        children = F.array(make_node(low, middle, left), make_node(middle, high, right))
        return F.filter(children, lambda child: child["low"] < child["high"])

    sampled = F.aggregate(
        quotas,
        make_state(total, left_blocks, F.array().cast("array<long>")),
        sample_source,
    )
    return bind_once(sampled["counts"], build_children)
