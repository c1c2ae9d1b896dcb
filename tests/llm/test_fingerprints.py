"""Tests for piecewise (fuzzy) hashing and signature similarity."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazemart.llm.fingerprints import (
    MAX_SYMBOLS,
    edit_distance,
    fingerprint_similarity,
    piecewise_hash,
    signature_similarity,
    with_fingerprint,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    random_words,
    with_colliding_columns,
)


def fuzzy_hash_similarity(left, right):
    return signature_similarity(
        *(piecewise_hash(" ".join(w).encode()) for w in (left, right))
    )


@settings(max_examples=300, database=None)
@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(prev_row[j + 1], row[j])
            )
    assert edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("n_words", [80, 700, 30_000])
def test_similarity_reflects_text_overlap(n_words):
    rng = random.Random(n_words)
    words = random_words(rng, n_words)
    other = random_words(rng, n_words)
    half = n_words // 2
    assert fuzzy_hash_similarity(words, words) == 1
    assert (
        0.8
        < fuzzy_hash_similarity(words, ["shifted", *apply_random_edits(rng, words, 1)])
        < 1
    )
    assert 0.3 < fuzzy_hash_similarity(words, words[:half] + other[:half]) < 0.8
    assert 0.3 < fuzzy_hash_similarity(words, other[:half] + words[half:]) < 0.8
    assert fuzzy_hash_similarity(words, other) == 0


def test_only_adjacent_block_sizes_are_compared():
    assert signature_similarity("6:abcdefgh:wxyz12", "12:wxyz34:ab") == pytest.approx(
        8 / 12
    )
    assert signature_similarity("6:abcdefgh:wxyz12", "24:abcdefgh:wxyz12") == 0


@pytest.mark.parametrize("period", [b"\0", b"a", b"ab ", bytes(range(256)) * 3 + b"!"])
def test_signature_length_is_bounded_for_periodic_text(period):
    _, *signatures = piecewise_hash(period * (500_000 // len(period))).split(":")
    assert all(0 < len(signature) <= MAX_SYMBOLS for signature in signatures)


def test_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(1), 300_000))
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, long_text)]
    docs_df = with_colliding_columns(documents(spark, rows)).withColumn(
        "fingerprint", F.lit(1)
    )
    fingerprint = F.col("fingerprint")
    null_col = F.lit(None).cast("string")
    scores = {
        "same": fingerprint_similarity(fingerprint, fingerprint),
        "none": fingerprint_similarity(fingerprint, null_col),
    }
    actual = with_fingerprint(docs_df).withColumns(scores).collect()
    assert [(row.fingerprint, row.same, row.none) for row in actual] == [
        (piecewise_hash((text or "").encode()), 1, 0) for _, text in rows
    ]
    assert actual[0].fingerprint == "3::"
    assert_colliding_columns_preserved(actual)


def test_empty_input(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []
