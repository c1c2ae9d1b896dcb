"""Mix sources to target weights using only built-in Spark expressions.

Each source becomes a stream of its documents in seeded random order, repeated as needed to reach
its target and divided into equal-sized blocks. A splitting tree allocates the blocks to shards, and
each shard is randomly ordered independently. The plan is built from ids and sizes, so texts are
only shuffled when it is applied.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemart.llm.frames import (
    WORD_PATTERN,
    document_key,
    wrap_documents,
    stored,
    text_or_empty,
    unwrap_documents,
)
from hazemart.llm.splitting_tree import split_quotas

# Cumulative sizes are computed in 2**14 hash ranges, so that no task sorts a whole source.
RANGE_BITS = 14
# Passes that reduce the gap to a target left by sampling whole documents, each one severalfold.
CORRECTION_PASSES = 2
# A prime larger than any block count, so that modular multiplication by it permutes the blocks.
PERMUTATION_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding parameters of a mix. Sizes are word counts.

    Attributes:
        share: size of the mix as a multiple of the corpus size.
        max_repeats: maximum number of times a document may be sampled.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 1024
    blocks_per_shard: int = 1024
    seed: int = 0


class MixPlan(NamedTuple):
    """Sampling plan for a mix. ``doc`` is the :func:`~hazemart.llm.frames.document_key`.

    Attributes:
        documents: ``doc``, ``source``, ``size``, ``source_size`` and the source's ``target``.
        order: ``shard``, ``position`` and ``doc``, with one row each time a document is sampled.
    """

    documents: DataFrame
    order: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` by ``doc_id``, with words sampled (repeats included) as ``taken``."""
        repeat_counts = self.order.groupBy("doc").agg(F.count("*").alias("repeats"))
        return self.documents.join(repeat_counts, "doc", "left").selectExpr(
            "doc.id AS doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(repeats, 0) AS taken",
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``. Each partition holds whole shards, in plan order."""
        dedup_rank = F.row_number().over(
            Window.partitionBy("doc").orderBy("extras.source")
        )
        sampled = (
            wrap_documents(docs)
            .withColumn("copy", dedup_rank)
            .filter("copy = 1")
            .join(self.order, "doc")
        )
        return unwrap_documents(
            sampled.repartition("shard").sortWithinPartitions("shard", "position"), docs
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan each document's sample count and positions, given a ``weight`` per ``source``.

    Targets are proportional to weight and capped at ``max_repeats`` times the source's size; the
    excess is redistributed to the other sources. Documents are sampled whole regardless of length,
    and sample counts within a source differ by at most one. A source misses its target by at most
    half the size of its largest document. The plan is deterministic for a given input and seed,
    regardless of partitioning.

    A null source is treated like any other, and sources without a positive weight are not sampled.
    Null and empty texts have size 0 and are never sampled. Rows with the same id and text are
    deduplicated and assigned to the first of their sources in sort order. Empty input gives an
    empty plan. Other columns are ignored.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("origin")
    doc_sizes = docs.select(document_key(), size, source_key).groupBy("doc", "size")
    doc_sizes = stored(doc_sizes.agg(F.min("origin").alias("origin")), "sizes")
    weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_targets = stored(
        _compute_source_targets(doc_sizes, weights, settings), "targets"
    )
    documents = stored(doc_sizes.join(source_targets, "origin"), "sized-documents")
    streams = stored(_build_source_streams(documents, settings), "streams")
    return MixPlan(
        documents.select("doc", "origin.source", "size", "source_size", "target"),
        _shuffle_into_shards(streams, settings),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size and its target by water-filling.

    Sources are sorted by the level (words per unit of weight) at which they reach capacity. Each
    row computes the level the remaining sources would reach if all preceding ones were at capacity.
    The highest such level allocates the mix exactly. The unpartitioned windows only process one
    row per source.
    """
    capacity = F.col("source_size") * float(settings.max_repeats)
    weight = F.greatest("weight", F.lit(0.0))
    saturation_order = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "origin"
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mix_size = F.sum("source_size").over(all_rows) * settings.share
    remaining_size = mix_size - F.zeroifnull(F.sum(capacity).over(preceding_rows))
    remaining_weight = F.sum(weight).over(all_rows) - F.zeroifnull(
        F.sum(weight).over(preceding_rows)
    )
    return (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn(
            "level",
            F.when(weight > 0, remaining_size / remaining_weight).otherwise(0.0),
        )
        .select(
            "origin",
            F.row_number().over(saturation_order).alias("source_no"),
            "source_size",
            F.least(capacity, weight * F.max("level").over(all_rows)).alias("target"),
        )
    )


def _build_source_streams(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per sample of a document, with its ``epoch`` and starting ``block``."""
    candidates = documents.filter("size > 0").selectExpr(
        "doc",
        "size",
        "source_no",
        "source_size",
        f"xxhash64({settings.seed}, doc) AS lot",
        "floor(target / source_size) AS epochs",
        "target - floor(target / source_size) * source_size AS rest",
    )
    # Extra documents are sampled once more in the final epoch, which is truncated at the target.
    is_extra = F.expr("before + size / 2 < rest")
    candidates = _with_cumulative_size(candidates, "before").withColumn(
        "is_extra", is_extra
    )
    for _ in range(CORRECTION_PASSES):
        candidates = _adjust_to_targets(stored(candidates, "drawn-documents"))
    n_samples = F.col("epochs") + F.col("is_extra").cast("long")
    start_sql = (
        "epoch * source_size + if(epoch < epochs, before, least(before, floor(rest)))"
    )
    return (
        candidates.filter(n_samples > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_samples - 1)))
        .selectExpr(
            "doc",
            "source_no",
            "epoch",
            f"({start_sql}) div {settings.block_words} AS block",
        )
    )


def _adjust_to_targets(candidates: DataFrame) -> DataFrame:
    """Reduce each source's gap to its target by toggling ``is_extra`` on documents that fit it."""
    gaps = candidates.groupBy("source_no").agg(
        F.expr("max(rest) - sum(if(is_extra, size, 0)) AS gap")
    )
    # Materialize so that both sides of the join are shuffled and a skewed source can be split.
    with_gaps = candidates.join(stored(gaps, "gaps"), "source_no")
    reduces_gap = F.expr("is_extra = (gap < 0) AND size <= abs(gap)")
    adjusted = _with_cumulative_size(
        with_gaps.filter(reduces_gap), "switched"
    ).withColumn("is_extra", F.expr("is_extra <> (switched + size / 2 < abs(gap))"))
    return (
        with_gaps.filter(~reduces_gap)
        .select(candidates.columns)
        .union(adjusted.select(candidates.columns))
    )


def _with_cumulative_size(df: DataFrame, output_col: str) -> DataFrame:
    """Add the cumulative size of the preceding rows of the same source, ordered by ``lot``."""
    df = df.withColumn("lots", F.shiftright("lot", 64 - RANGE_BITS))
    source_window = Window.partitionBy("source_no").orderBy("lots")
    range_offsets = (
        df.groupBy("source_no", "lots")
        .agg(F.sum("size").alias("words"))
        .select(
            "source_no",
            "lots",
            (F.sum("words").over(source_window) - F.col("words")).alias("start"),
        )
    )
    range_window = Window.partitionBy("source_no", "lots").orderBy("lot", "doc")
    preceding_size = F.col("start") + F.sum("size").over(range_window) - F.col("size")
    return (
        df.join(range_offsets, ["source_no", "lots"])
        .withColumn(output_col, preceding_size)
        .drop("lots", "start")
    )


def _shuffle_into_shards(streams: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each block to one shard and randomly order the documents within each shard."""
    quotas = stored(
        streams.groupBy("source_no").agg(F.expr("max(block) + 1 AS blocks")), "quotas"
    )
    n_blocks = quotas.agg(F.sum("blocks")).first()[0] or 1
    shard_quotas = split_quotas(
        quotas, math.ceil(n_blocks / settings.blocks_per_shard), settings.seed
    )
    shift_sql = f"xxhash64({settings.seed}, source_no)"
    permutation_sql = f"CAST(slot AS decimal(18,0)) * {PERMUTATION_PRIME} + {shift_sql}"
    block_assignments = (
        shard_quotas.join(quotas.withColumnRenamed("blocks", "quota"), "source_no")
        .withColumn("slot", F.explode(F.expr("sequence(first, first + blocks - 1)")))
        .selectExpr(
            "shard",
            "source_no",
            f"CAST(pmod({permutation_sql}, quota) AS long) AS block",
        )
    )
    sort_key = F.xxhash64(F.lit(settings.seed), "epoch", "doc")
    position = (
        F.row_number().over(
            Window.partitionBy("shard").orderBy(sort_key, "doc", "epoch")
        )
        - 1
    )
    return streams.join(block_assignments, ["source_no", "block"]).select(
        "shard", position.cast("long").alias("position"), "doc"
    )
