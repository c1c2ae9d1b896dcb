"""Tests for the count-vector tree and Jaccard similarity join against a brute-force reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hazemart.llm.count_tree import CountTree, build_count_vectors
from hazemart.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    group_similar_documents,
)
from hazemart.llm.shingles import shingle_sets
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    reference_connected_components,
    random_words,
    with_colliding_columns,
    split_words,
)


def shingles_of(text, n=5):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}


def brute_force(rows, settings):
    shingles = {
        doc_id: shingles_of(text, settings.shingle_words) for doc_id, text in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= settings.threshold * len(shingles[a] | shingles[b])
    ]
    components = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )


def generate_overlapping_texts(rng):
    """Generate exact duplicates, near-threshold edits, edit chains, excerpts and texts sharing a passage."""
    base = random_words(rng, 120)
    passage = random_words(rng, 40)
    texts = [base] * 20 + [
        apply_random_edits(rng, base, rng.randrange(1, 6)) for _ in range(120)
    ]
    texts += [
        base[: rng.randrange(3, 120)] + rng.choice([[], passage]) for _ in range(40)
    ]
    for _ in range(4):
        texts.append(random_words(rng, rng.randrange(30, 200)))
        for _ in range(15):
            texts.append(apply_random_edits(rng, texts[-1], rng.randrange(1, 3)))
    texts += [random_words(rng, rng.randrange(60)) + passage for _ in range(40)]
    texts += [random_words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(60)]
    return [" ".join(words) for words in texts]


def test_tree_search_finds_all_similar_sets_with_few_false_positives():
    rng = random.Random(1)
    originals = [random_words(rng, 200) for _ in range(300)]
    texts = [
        " ".join(words)
        for words in originals + [apply_random_edits(rng, w, 4) for w in originals]
    ]
    tokens, offsets = shingle_sets(pa.array(texts), 5)
    vectors = build_count_vectors(tokens, np.diff(offsets))
    shingles = list(map(shingles_of, texts))
    tree = CountTree(vectors, np.arange(len(texts)))
    for probe, probe_set in enumerate(shingles[:300]):
        candidates = set(
            tree.search(vectors[probe], Fraction(4, 5), np.ones(len(texts), bool))
        )
        is_similar = 5 * len(probe_set & shingles[probe + 300]) >= 4 * len(
            probe_set | shingles[probe + 300]
        )
        assert {probe, probe + 300 * is_similar} <= candidates <= {probe, probe + 300}


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(),
        JaccardSettings(shard_bytes=20_000, page_shingles=8000),
        JaccardSettings(
            shingle_words=2, threshold=Fraction(1, 2), page_shingles=20_000
        ),
    ],
)
def test_groups_match_brute_force(spark, settings):
    rng = random.Random(settings.page_shingles)
    texts = generate_overlapping_texts(rng)
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))
    actual = group_similar_documents(documents(spark, rows), settings).collect()
    assert sorted(actual) == brute_force(rows, settings)


def test_edge_cases_and_exact_threshold(spark):
    long_words = random_words(random.Random(2), 200_000, vocabulary=10**9)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "A b"),
        (5, "a\nB "),
        (6, "É"),
        (7, "é"),
    ]
    rows += [(8, "1 2 3 4 5 6 7 8"), (9, "1 2 3 4 5 6 7 8 9"), (10, "1 2 3 4 5 6 7")]
    rows += [(11, " ".join(long_words)), (12, " ".join(long_words[1000:]))]
    rows += [(5, "a\nB "), (None, "a b")]
    docs = with_colliding_columns(documents(spark, rows))
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
    ]
    expected += [
        (8, 4, 8),
        (9, 5, 8),
        (10, 3, 10),
        (11, 199_996, 11),
        (12, 198_996, 11),
    ]
    expected += [(5, 1, 4), (None, 1, None)]
    actual = map(tuple, group_similar_documents(docs).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    deduplicated = drop_near_duplicates(docs).collect()
    assert {row.doc_id for row in deduplicated} == {1, 2, 3, 4, 6, 7, 8, 10, 11, None}
    assert_colliding_columns_preserved(deduplicated)


def test_empty_input_and_null_text(spark):
    assert group_similar_documents(documents(spark, [])).collect() == []
    assert group_similar_documents(documents(spark, [(1, None)])).collect() == [
        (1, 0, 1)
    ]
