"""Tests for content-defined chunking of lines and chunk deduplication."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hazemart.llm.line_dedup import (
    ChunkingSettings,
    drop_duplicate_chunks,
    remove_repeated_chunks,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    get_physical_plan,
    random_words,
    with_colliding_columns,
)


def lines(rng, n):
    return [" ".join(random_words(rng, 6)) for _ in range(n)]


def chunks_by_id(spark, rows, chunking=ChunkingSettings()):
    return dict(
        documents(spark, rows)
        .select("doc_id", chunking.chunks(F.col("text")))
        .collect()
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingSettings(), ChunkingSettings(window=3, radius=2)]
)
def test_chunks_meet_minimum_size_and_reconstruct_text(spark, chunking):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices([*lines(rng, 9), "", " \t"], k=n)) for n in range(40)
    ]
    for doc_id, chunks in chunks_by_id(spark, enumerate(texts), chunking).items():
        non_blank_lines = [
            [line for line in chunk.split("\n") if line.strip()] for chunk in chunks
        ]
        assert all(
            len(chunk_lines) > chunking.radius for chunk_lines in non_blank_lines
        )
        if (
            sum(bool(line.strip()) for line in texts[doc_id].split("\n"))
            > chunking.radius
        ):
            assert "\n".join(chunks) == texts[doc_id]


def test_chunk_boundaries_are_shift_invariant(spark):
    rng = random.Random(2)
    passage = lines(rng, 60)
    texts = [
        "\n".join(lines(rng, shift) + passage + lines(rng, 7 - shift))
        for shift in range(8)
    ]
    common_chunks = set.intersection(
        *map(set, chunks_by_id(spark, enumerate(texts)).values())
    )
    assert sum(chunk.count("\n") + 1 for chunk in common_chunks) >= 48


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_keeps_first_occurrence_of_each_chunk_despite_hash_collisions(
    spark, digest_bits
):
    rng = random.Random(3)
    passages = [lines(rng, n) for n in (2, 9, 25)]
    texts = [
        "\n".join(sum((rng.choice([*passages, lines(rng, 4)]) for _ in range(3)), []))
        for _ in range(40)
    ]
    rows = list(zip(rng.sample(range(-50, 50), 43), texts + texts[:3], strict=True))
    seen, expected = set(), {}
    for doc_id, chunks in sorted(chunks_by_id(spark, rows).items()):
        unique_chunks = [
            chunk for chunk in chunks if not (chunk in seen or seen.add(chunk))
        ]
        n_lines = [
            sum(chunk.count("\n") + 1 for chunk in chunk_list)
            for chunk_list in (chunks, unique_chunks)
        ]
        expected[doc_id] = "\n".join(unique_chunks), n_lines[0] - n_lines[1]
    result = remove_repeated_chunks(documents(spark, rows), digest_bits=digest_bits)
    assert {
        row.doc_id: (row.text, row.removed_lines) for row in result.collect()
    } == expected
    assert sum(text == "" for text, _ in expected.values()) >= 3
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingSettings(), ChunkingSettings(window=3, radius=2)]
)
def test_run_of_identical_lines_collapses_to_a_few_lines(spark, chunking):
    rng = random.Random(4)
    head, tail = lines(rng, 5), lines(rng, 5)
    docs = documents(spark, [(1, "\n".join([*head, *["again"] * 5000, *tail]))])
    (row,) = remove_repeated_chunks(docs, chunking).collect()
    n_remaining = 5000 - row.removed_lines
    assert row.text.split("\n") == [*head, *["again"] * n_remaining, *tail]
    assert chunking.radius < n_remaining < 20


def test_edge_cases(spark):
    long_text = "\n".join(f"line {number}" for number in range(60_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "one"),
        (5, "a\nb"),
        (5, "a\nb"),
        (6, "a\nb"),
    ]
    rows += [(7, "c\nd"), (None, "c\nd"), (8, long_text), (9, long_text)]
    rows += [(10, "a\nB"), (11, "\n\n")]
    docs = with_colliding_columns(documents(spark, rows)).withColumn(
        "Removed_Lines", F.lit("own")
    )
    result = remove_repeated_chunks(docs).collect()
    removed_lines_by_id = {6: 2, 7: 2, 9: 60_000}
    expected = [
        (i, "" if i in removed_lines_by_id else text, removed_lines_by_id.get(i, 0))
        for i, text in rows
    ]
    actual = [(row.doc_id, row.text, row.removed_lines) for row in result]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_colliding_columns_preserved(result)


def test_drop_duplicate_chunks_preserves_columns_and_drops_only_emptied_rows(spark):
    docs = documents(spark, [(1, "a\nb"), (2, "a\nb"), (3, ""), (4, None)])
    result = drop_duplicate_chunks(docs.withColumn("removed_lines", F.lit("own")))
    assert sorted(result.collect()) == [
        (1, "a\nb", "own"),
        (3, "", "own"),
        (4, None, "own"),
    ]


def test_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
