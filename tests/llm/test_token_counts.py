"""Tests for token counting and the incrementally maintained totals in TokenLedger."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazemart.llm.token_counts import (
    TokenLedger,
    count_tokens,
    deltas_for_delete,
    deltas_for_update,
)
from hazemart.llm.tokenizer import SharedTokenizer
from tests.llm.corpus import create_df, random_words, with_colliding_columns

SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture
def counted(spark, tokenizer):
    return lambda rows: count_tokens(
        with_colliding_columns(create_df(spark, rows, SCHEMA)), tokenizer
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, tmp_path / "ledger")


def reference_token_counts(rows, plain_tokenizer):
    totals = {}
    for _, text, source, lang in rows:
        n_tokens = len(plain_tokenizer.encode(text or "", add_special_tokens=False))
        counts = totals.setdefault((source, lang), Counter())
        counts.update(docs=1, bytes=len((text or "").encode()), tokens=n_tokens)
    return {key: tuple(counts.values()) for key, counts in totals.items()}


def collect_totals(ledger, version=None):
    return {(row.source, row.lang): row[3:] for row in ledger.totals(version).collect()}


def test_totals_match_full_recount_after_insert_update_and_delete(
    counted, ledger, plain_tokenizer
):
    rng = random.Random(1)
    rows = [
        (
            i,
            " ".join(random_words(rng, i)),
            rng.choice(["web", "books", None]),
            rng.choice(["en", None]),
        )
        for i in range(30)
    ]
    rows += [(30, None, "gone", "fr"), (None, "é " * 200_000, "web", "fr"), rows[5]]
    updated_rows = [(i, f"{text} more", "moved", lang) for i, text, _, lang in rows[:4]]
    assert ledger.commit("insert", counted(rows))
    assert ledger.commit(
        "revise", deltas_for_update(counted(rows[:4]), counted(updated_rows))
    )
    assert ledger.commit("delete", deltas_for_delete(counted(rows[20:31])))
    assert collect_totals(ledger) == reference_token_counts(
        updated_rows + rows[4:20] + rows[31:], plain_tokenizer
    )
    assert collect_totals(ledger, version=1) == reference_token_counts(
        rows, plain_tokenizer
    )


def test_commit_is_idempotent_across_writers(spark, counted, ledger, tmp_path):
    batch = counted([(1, "one two", "web", "en")])
    assert ledger.commit("day/1 *", batch) and ledger.commit(2, batch)
    assert not TokenLedger(spark, tmp_path / "ledger").commit("day/1 *", batch)
    assert collect_totals(ledger) == {("web", "en"): (2, 14, 4)}


def test_failed_commit_leaves_ledger_unchanged_and_can_be_retried(counted, ledger):
    batch = counted([(1, "one two", "web", "en")])
    with pytest.raises(Exception, match="task lost"):
        ledger.commit(
            "a", batch.withColumn("n_tokens", F.raise_error("task lost").cast("long"))
        )
    with pytest.raises(ValueError, match="deletes more"):
        ledger.commit("a", deltas_for_delete(batch))
    assert ledger.version() == 0 and collect_totals(ledger) == {}
    assert ledger.commit("a", batch)
    assert collect_totals(ledger) == {("web", "en"): (1, 7, 2)}


def test_totals_are_grouped_by_tokenizer_version(
    spark, counted, ledger, tokenizer_folder
):
    rows = [(1, "One  TWO\n", "web", "en")]
    word_tokenizer = SharedTokenizer.load(spark, tokenizer_folder / "word_bpe_49k.json")
    ledger.commit(
        "both",
        counted(rows).union(
            count_tokens(create_df(spark, rows, SCHEMA), word_tokenizer)
        ),
    )
    actual = {
        row.tokenizer_version.split("@")[0]: row.n_tokens
        for row in ledger.totals().collect()
    }
    assert actual == {"byte_bpe_50k": 4, "word_bpe_49k": 2}


def test_empty_input(counted, ledger):
    assert ledger.commit("nothing", counted([]))
    assert ledger.version() == 1 and collect_totals(ledger) == {}
