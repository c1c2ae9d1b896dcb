"""Tests for per-source targets, the quota splitting tree and the resulting data mix."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hazemart.llm.mixing import MixSettings, plan_mix
from hazemart.llm.queries import round_robin_weights
from hazemart.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_df,
    get_physical_plan,
    random_words,
    with_colliding_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"
SMALL_BLOCK_SETTINGS = MixSettings(block_words=50, blocks_per_shard=40)
# Sorted by code point, these sources get round-robin weights 1, 2, 3, 1 and 2.
DOCS_PER_SOURCE = {"Web": 400, "books": 120, "code": 8, "émail": 60, None: 30}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = [
        source for source, n_docs in DOCS_PER_SOURCE.items() for _ in range(n_docs)
    ]
    return [
        (i, " ".join(random_words(rng, rng.randrange(80))), name)
        for i, name in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_colliding_columns(create_df(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, round_robin_weights(docs), SMALL_BLOCK_SETTINGS)


def reference_capped_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(3 * sizes[source], scale * weights[source])
                for source in sizes
            }
        capped |= over_cap


def test_hypergeometric_samples_match_exact_distribution(spark):
    population = 30
    successes = 12
    draws = 20
    trials = 20_000
    params = [F.lit(number).cast("long") for number in (population, successes, draws)]
    samples_df = spark.range(trials).select(
        sample_hypergeometric(*params, F.col("id")).alias("k")
    )
    observed = dict(samples_df.groupBy("k").count().collect())
    assert observed.keys() <= set(range(2, 13))
    for k in range(2, 13):
        n_combinations = math.comb(successes, k) * math.comb(
            population - successes, draws - k
        )
        expected = trials * n_combinations / math.comb(population, draws)
        assert abs(observed.get(k, 0) - expected) <= 4 * math.sqrt(expected) + 1


@pytest.mark.parametrize("n_shards", [1, 77])
def test_split_quotas_preserves_totals_and_balances_shards(spark, n_shards):
    quotas = {1: 3_000_000, 2: 1_000_000, 3: 5, 4: 0}
    quotas_df = create_df(spark, quotas.items(), "source_no int, blocks long")
    end_offsets, shard_sizes = Counter(), Counter()
    for row in split_quotas(quotas_df, n_shards, seed=0).orderBy("first").collect():
        assert row.first == end_offsets[row.source_no]
        assert row.blocks == pytest.approx(
            quotas[row.source_no] / n_shards, rel=0.05, abs=2
        )
        end_offsets[row.source_no] += row.blocks
        shard_sizes[row.shard] += row.blocks
    assert end_offsets == Counter(quotas)
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def test_sources_reach_capped_targets(mix, rows):
    sizes = Counter()
    sampled_words = Counter()
    repeats = defaultdict(set)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_capped_targets(
        sizes, dict(zip(DOCS_PER_SOURCE, (1, 2, 3, 1, 2), strict=True))
    )
    usage = mix.usage().collect()
    assert sorted((row.doc_id, row.size) for row in usage) == [
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    ]
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
        repeats[row.source] |= {row.taken / row.size} if row.size else set()
    assert all(abs(sampled_words[source] - targets[source]) <= 10 for source in sizes)
    assert repeats["code"] == {3} and repeats["Web"] == {0, 1}
    assert all(
        max(counts) - min(counts) <= 1 and max(counts) <= 3
        for counts in repeats.values()
    )
    assert not any(
        keyword in get_physical_plan(mix.usage())
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_every_shard_interleaves_multiple_sources(mix, rows):
    sources_by_shard = defaultdict(list)
    for row in mix.order.orderBy("position").collect():
        assert row.position == len(sources_by_shard[row.shard])
        sources_by_shard[row.shard].append(rows[row.doc.id][2])
    assert len(sources_by_shard) > 10
    for sources in sources_by_shard.values():
        assert len(set(sources)) >= 4
        assert sum(a != b for a, b in zip(sources, sources[1:])) > len(sources) / 3


def test_plan_depends_on_seed_but_not_partitioning(docs, mix):
    def collect_order(settings):
        repartitioned_mix = plan_mix(
            docs.repartition(5), round_robin_weights(docs), settings
        )
        return sorted(repartitioned_mix.order.collect())

    assert (
        collect_order(SMALL_BLOCK_SETTINGS)
        == sorted(mix.order.collect())
        != collect_order(replace(SMALL_BLOCK_SETTINGS, seed=1))
    )


def test_apply_returns_rows_in_planned_order(docs, mix):
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    actual = mixed_df.collect()
    assert_colliding_columns_preserved(actual)
    planned = mix.order.orderBy("shard", "position").collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row.doc.id for row in planned
    )
    first_shard_ids = ",".join(str(row.doc.id) for row in planned if row.shard == 0)
    assert first_shard_ids in ",".join(str(row.doc_id) for row in actual)


def test_edge_cases(spark):
    rows = [(1, None, "empty"), (2, " \n", "empty"), (3, "x " * 300_000, "a")]
    rows += [
        (3, "x " * 300_000, "b"),
        (None, "y " * 300_000, None),
        (4, "not wanted", "other"),
    ]
    docs = create_df(spark, rows, SCHEMA)
    weights_df = create_df(
        spark, [("empty", 5), ("a", 1), (None, 1)], "source string, weight int"
    )
    mix = plan_mix(docs, weights_df)
    sampled_words = {row.doc_id: row.taken for row in mix.usage().collect()}
    assert sampled_words == {1: 0, 2: 0, 3: 300_000, None: 300_000, 4: 0}
    assert set(mix.apply(docs).select("doc_id", "source").collect()) == {
        (3, "a"),
        (None, None),
    }


def test_empty_input(spark):
    docs = create_df(spark, [], SCHEMA)
    mix = plan_mix(docs, round_robin_weights(docs))
    assert mix.usage().collect() == [] and mix.apply(docs).collect() == []
