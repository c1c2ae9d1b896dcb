"""Tests that word-by-word encoding produces the same token IDs as encoding the full text."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

TEXT_FRAGMENTS = [" ", " ", "\n", "\t", "\r\n", "\x1f", "\x85", "\xa0", " ", " ", "　"]
TEXT_FRAGMENTS += [
    "the",
    "été",
    "'s",
    "'",
    "12",
    ".",
    "語",
    "🙂",
    "”",
    "<|endoftext|>",
    "\x00",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
    max_size=5,
)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(tokenizer, plain_tokenizer, texts):
    assert tokenizer.ranked is not None
    ids, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [
        plain_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [tokenizer.decode(token_ids) for token_ids in actual] == texts


def test_encodes_whitespace_run_exceeding_fast_encoder_limit(
    tokenizer, plain_tokenizer
):
    text = "a" + " " * 1_100_000 + "b"
    assert (
        tokenizer.encode(pa.array([text]))[0].tolist()
        == plain_tokenizer.encode(text).ids
    )
