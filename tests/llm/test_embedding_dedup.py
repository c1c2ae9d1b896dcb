"""Tests for list decoding and embedding deduplication, checked against brute force."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazemart.llm import embedding_dedup
from hazemart.llm.embedding_dedup import (
    EmbeddingDedupSettings,
    group_similar_embeddings,
)
from hazemart.llm.product_code import ProductCode, unit
from tests.llm.corpus import (
    create_df,
    reference_connected_components,
    with_colliding_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def vectors_with_cosine_similarity(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    return adjacency.sum(axis=1), reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )


def collect_embedding_groups(
    spark, vectors, settings=EmbeddingDedupSettings(), schema=SCHEMA
):
    df = create_df(spark, enumerate(vectors.tolist()), schema)
    return sorted(group_similar_embeddings(df, settings).collect())


@pytest.mark.parametrize("cap_share", [0.01, 0.0001])
def test_decode_returns_exactly_the_filters_above_threshold(cap_share):
    code = ProductCode.random(20, cap_share, per_vector=30, seed=1)
    vectors = unit(np.random.default_rng(2).standard_normal((40, 20)))
    rows, filters = code.decode(vectors)
    for row, vector in enumerate(vectors):
        scores = reduce(np.add.outer, vector @ code.words).ravel()
        expected = np.flatnonzero(scores >= code.limit)
        assert sorted(filters[rows == row]) == expected.tolist()
        assert code.nearest(vectors)[row] == scores.argmax()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(3)
    originals = unit(rng.standard_normal((1200, 64)))
    neighbours = vectors_with_cosine_similarity(
        rng, originals, np.repeat([[0.9001], [0.8999]], 600, axis=0)
    )
    vectors = np.concatenate([originals, neighbours * 7])
    n_links, _ = brute_force(vectors)
    actual = np.array([row.n_links for row in collect_embedding_groups(spark, vectors)])
    assert (actual <= n_links).all() and n_links.sum() == 1200
    assert actual.sum() >= 0.97 * n_links.sum()


def test_clusters_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = unit(rng.standard_normal((3, 32)))
    tight_cluster = vectors_with_cosine_similarity(
        rng, np.repeat(centres[:1], 400, axis=0), 0.995
    )
    loose_cluster = vectors_with_cosine_similarity(
        rng, np.repeat(centres[1:2], 60, axis=0), 0.975
    )
    chain = [centres[2:]]
    for _ in range(12):
        chain.append(vectors_with_cosine_similarity(rng, chain[-1], 0.945))
    parts = [
        tight_cluster,
        loose_cluster,
        *chain,
        np.repeat(tight_cluster[:2], 30, axis=0),
        rng.standard_normal((200, 32)),
    ]
    vectors = rng.permutation(np.concatenate(parts))
    n_links, component = brute_force(vectors)
    expected = [
        (i, n_links[i], component[i], component[i] == i) for i in range(len(vectors))
    ]
    assert (
        collect_embedding_groups(
            spark, vectors, EmbeddingDedupSettings(recall=0.999, max_ball=64)
        )
        == expected
    )


def test_dense_cluster_split_into_small_balls_and_tiles_matches_brute_force(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    centre = unit(rng.standard_normal((1, 32)))
    core = vectors_with_cosine_similarity(rng, np.repeat(centre, 300, axis=0), 0.999)
    border = vectors_with_cosine_similarity(rng, np.repeat(centre, 40, axis=0), 0.93)
    vectors = np.concatenate([core, core[:25], border])
    n_links, component = brute_force(vectors)
    original_verify = embedding_dedup._verify
    verified_pairs = []

    def spy_verify(balls, pairs, settings):
        verified_pairs.extend(pairs.collect())
        return original_verify(balls, pairs, settings)

    monkeypatch.setattr(embedding_dedup, "_verify", spy_verify)
    settings = EmbeddingDedupSettings(
        recall=0.9999,
        min_ball=2,
        max_ball=16,
        filters_per_join=99,
        part_balls=4,
        tile_balls=4,
    )
    higher_dim_rows = [
        (1000 + i, [*vector, 0.0]) for i, vector in enumerate(core[:20].tolist())
    ]
    df = create_df(spark, [*enumerate(vectors.tolist()), *higher_dim_rows], SCHEMA)
    expected = [
        (i, n_links[i], component[i], component[i] == i) for i in range(len(vectors))
    ]
    expected += [(i, 19, 1000, i == 1000) for i, _ in higher_dim_rows]
    assert sorted(group_similar_embeddings(df, settings).collect()) == expected
    n_core_balls = len(core) // settings.max_ball
    core_pairs = [
        pair for pair in verified_pairs if max(pair.host, pair.ball) < len(core)
    ]
    assert len(core_pairs) < math.comb(n_core_balls, 2) / 2


def test_float32_is_compared_in_float64_regardless_of_filters_per_join(spark):
    rng = np.random.default_rng(5)
    originals = unit(rng.standard_normal((150, 16)))
    vectors = np.concatenate(
        [originals, vectors_with_cosine_similarity(rng, originals, 0.9)]
    ).astype(np.float32)
    float32_groups = collect_embedding_groups(
        spark, vectors, schema="vec_id long, embedding array<float>"
    )
    assert float32_groups == collect_embedding_groups(
        spark, vectors, EmbeddingDedupSettings(filters_per_join=1000)
    )
    n_links, _ = brute_force(vectors.astype(np.float64))
    actual = np.array([row.n_links for row in float32_groups])
    assert (actual <= n_links).all() and actual.sum() >= 0.9 * n_links.sum() > 0


def test_edge_case_rows(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 0.0],
    ]
    rows = [*enumerate(singletons + singletons[:-1]), (None, [1.0, 2.0])]
    rows += [
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0]),
        (22, [1.0, 2.0]),
    ]
    df = with_colliding_columns(create_df(spark, rows, SCHEMA)).withColumn(
        "vector", F.lit(1)
    )
    expected = [(i, 0, i, True) for i in [*range(13), None]]
    expected += [(i, 3, 20, i == 20) for i in (20, 21, 22, 22)]
    actual = map(tuple, group_similar_embeddings(df).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert group_similar_embeddings(create_df(spark, [], SCHEMA)).collect() == []
