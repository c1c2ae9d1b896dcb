"""Tests for connected components, checked against a union-find reference."""

from __future__ import annotations

import random
from itertools import pairwise

from hazemart.llm.frames import connected_components
from tests.llm.corpus import create_df, reference_connected_components


def test_matches_union_find_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((150, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(300)]
    expected = reference_connected_components(range(600), edges).items()
    actual = connected_components(
        create_df(spark, edges + edges[:9], "a long, b long")
    ).collect()
    assert sorted(actual) == [(node, root) for node, root in expected if node > root]
