"""Tests for sequence packing: cut selection against exhaustive search, and token ID round trips."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from hazemart.llm.packing import (
    PackingSettings,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    random_words,
    with_colliding_columns,
)


def get_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def random_sentences(rng, n):
    return " ".join(
        " ".join(random_words(rng, rng.randrange(2, 7))).capitalize() + "."
        for _ in range(n)
    )


def reference_encode(rows, plain_tokenizer):
    return [
        (doc_id, [*plain_tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    ]


def validate_and_unpack(pieces, max_length):
    """Validate piece offsets and lengths, then return each row's (doc_id, token IDs) in packing order."""
    sequence_lengths = defaultdict(int)
    ids_by_row = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = ids_by_row[piece.row_id, piece.doc_id, piece.doc_tokens]
        assert (piece.offset, piece.start) == (
            sequence_lengths[piece.sequence_id],
            len(token_ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        token_ids += get_token_ids(piece)
    assert max(sequence_lengths.values()) <= max_length
    assert all(len(ids) == n_tokens for (_, _, n_tokens), ids in ids_by_row.items())
    return [(doc_id, ids) for (_, doc_id, _), ids in ids_by_row.items()]


@pytest.mark.parametrize("seed", range(30))
def test_optimal_cuts_minimize_cost(seed):
    rng, length = np.random.default_rng(seed), 10
    positions = np.cumsum([0, *rng.integers(1, 8, 10)])
    penalties = rng.integers(0, 15, 11)
    penalty_by_position = dict(zip(positions, penalties, strict=True))

    def compute_cost(cuts):
        padding = length - np.diff(cuts)
        return (
            padding.sum() + sum(map(penalty_by_position.get, cuts[1:]))
            if padding.min() >= 0
            else np.inf
        )

    interior_cuts = (
        cuts for n in range(10) for cuts in combinations(positions[1:-1], n)
    )
    min_cost = min(compute_cost([0, *cuts, positions[-1]]) for cuts in interior_cuts)
    assert compute_cost(find_optimal_cuts(positions, penalties, length)) == min_cost


def test_packing_preserves_document_order_and_sentence_boundaries(
    spark, tokenizer, plain_tokenizer
):
    rng = random.Random(1)
    rows = [
        (i, random_sentences(rng, rng.randrange(1, 150)))
        for i in rng.sample(range(999), 150)
    ]
    packed_df = pack_documents(documents(spark, rows, parts=1), tokenizer)
    pieces = packed_df.collect()
    assert validate_and_unpack(pieces, 1024) == reference_encode(rows, plain_tokenizer)
    assert {get_token_ids(piece)[-1] for piece in pieces} == {
        0,
        plain_tokenizer.token_to_id("."),
    }
    n_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.98 * 1024 * n_sequences
    assert "Exchange" not in get_physical_plan(packed_df)


def test_prefers_document_boundary_when_no_extra_sequence_is_needed(spark, tokenizer):
    docs = documents(spark, [(2, "One. Two. Three."), (1, "One. Two.")], parts=1)
    pieces = pack_documents(
        docs, tokenizer, PackingSettings(length=8), end_id=9, order_by=["doc_id"]
    )
    sequences = (
        assemble_sequences(pieces, length=8, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [(row.piece_lengths, get_token_ids(row)[4:]) for row in sequences] == [
        ([5], [9, 7, 7, 7]),
        ([7], [7683, 13, 9, 7]),
    ]


def test_edge_cases(spark, tokenizer, plain_tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no stop 🙂 " * 60_000),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    pieces = pack_documents(docs, tokenizer, PackingSettings(length=16)).collect()
    assert validate_and_unpack(pieces, 16) == reference_encode(rows, plain_tokenizer)


def test_empty_input(spark, tokenizer):
    assert (
        assemble_sequences(pack_documents(documents(spark, []), tokenizer)).collect()
        == []
    )
