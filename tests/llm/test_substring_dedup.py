"""Tests for relative Lempel-Ziv substring deduplication against a sliding-window reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazemart.llm.substring_dedup import (
    Segments,
    SpanSettings,
    factorize,
    remove_repeated_spans,
)
from hazemart.session import setting
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    random_words,
    with_colliding_columns,
    split_words,
)


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        results[doc_id] = len(words), len(removed), remaining_words
    return results


def generate_overlapping_texts(rng):
    """Generate near-duplicates, shared passages close to the window size, splices and periodic texts."""
    base = random_words(rng, 150)
    texts = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(60)]
    for _ in range(80):
        starts = [rng.randrange(130) for _ in range(3)]
        texts.append(
            sum((base[start : start + rng.randrange(8, 24)] for start in starts), [])
        )
    texts += [
        random_words(rng, 15) + base[40:52] + random_words(rng, 15) for _ in range(30)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts, 40)]
    texts += [
        random_words(rng, period) * (n // period)
        for period in (1, 2, 7, 25)
        for n in (21, 22, 90)
    ]
    texts += [random_words(rng, 400, vocabulary=2) for _ in range(12)]
    return [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in text)
        for text in texts
    ]


@pytest.mark.parametrize(
    ("settings", "batch_rows"),
    [
        (SpanSettings(), 10_000),
        (SpanSettings(hot_segments=6), 7),
        (SpanSettings(window=5, anchor_words=3), 11),
    ],
)
def test_remaining_words_match_brute_force(spark, settings, batch_rows):
    rng = random.Random(batch_rows)
    texts = generate_overlapping_texts(rng)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        result = remove_repeated_spans(documents(spark, rows), settings).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_removed, split_words(row.text))
        for row in result
    }
    assert actual == brute_force(rows, settings.window)


def test_finds_match_across_factor_boundary(spark):
    rows = [(1, "a b c d e"), (2, "d e f"), (3, "x\ta b c d e f\ny  z")]
    result = remove_repeated_spans(
        documents(spark, rows), SpanSettings(window=3, anchor_words=1)
    )
    last_doc = result.filter("doc_id = 3").first()
    assert (last_doc.text, last_doc.removed_spans) == ("x\ty  z", [(1, 6)])


def test_factorize_ignores_hash_collisions():
    codes = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3])
    segments = Segments(np.zeros(3), np.array([0, 3, 6]), np.ones(3, int))
    factors = factorize(codes, np.zeros(9), segments, window=3)
    assert (factors.starts.tolist(), factors.lengths.tolist()) == ([6], [3])


def test_edge_cases(spark):
    rng = random.Random(1)
    first, second, long_text = (
        " ".join(random_words(rng, n, 10**9)) for n in (20, 30, 150_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " few words "),
        (4, first),
        (4, first),
        (5, first.upper()),
    ]
    rows += [
        (6, second),
        (None, second),
        (7, f"{long_text} {long_text}"),
        (8, "é " * 50_000),
    ]
    docs = with_colliding_columns(documents(spark, rows)).withColumn(
        "n_words", F.lit("own")
    )
    result = remove_repeated_spans(docs).collect()
    changes_by_id = {6: ("", 30), 7: (f"{long_text} ", 150_000), 8: ("é ", 49_999)}
    expected = [
        (i, len(split_words(text)), *changes_by_id.get(i, (text, 0)))
        for i, text in rows
    ]
    actual = [(row.doc_id, row.n_words, row.text, row.n_removed) for row in result]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_colliding_columns_preserved(result)


def test_empty_input_and_null_text(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    assert remove_repeated_spans(documents(spark, [(1, None)])).collect() == [
        (1, None, 0, 0, [])
    ]
