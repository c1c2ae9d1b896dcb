"""Tests for language identification: worked examples, edge cases and held-out accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hazemart.llm import queries
from hazemart.llm.frames import read_table
from hazemart.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    create_df,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string"
# Two synthetic languages. The word "koko" is spelled like "bb" words but only occurs in "aa".
TRAINING_ROWS = [
    (1, "lala lali lila koko both both both", "aa"),
    (2, "kokoko kokoku kuko okok kok koku both", "bb"),
    (3, "never learned", None),
    (4, None, "cc"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_colliding_columns(create_df(spark, TRAINING_ROWS, SCHEMA))
    )


def collect_predictions(spark, model, texts):
    rows = (
        identify_language(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.score) for row in rows]


def test_known_words_take_precedence_and_unseen_words_back_off(spark, model):
    texts = ["KOKO!", "kokok", "lalila", "xlax", "xuy"]
    assert [lang for lang, _ in collect_predictions(spark, model, texts)] == [
        "aa",
        "bb",
        "aa",
        "aa",
        "bb",
    ]


def test_score_is_probability_from_word_frequencies(spark, model):
    actual = collect_predictions(spark, model, ["both", "both, both", "both 語"])
    assert actual == [("aa", pytest.approx(score)) for score in (3 / 4, 9 / 10, 3 / 8)]


def test_edge_cases(spark, model):
    long_text = "lala " * 1000 + "kuko " * 300_000
    actual = collect_predictions(
        spark, model, [None, "", "12 + 3 ́", "語", long_text, long_text]
    )
    assert actual == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("aa", 0),
        ("bb", 1),
        ("bb", 1),
    ]


def test_filter_preserves_input_columns(spark, model):
    docs = with_colliding_columns(
        documents(spark, [(None, "lala"), (2, "語"), (3, None)])
    )
    docs = docs.withColumn("score", F.lit("own"))
    (retained_row,) = filter_by_language_score(docs, model).collect()
    assert (retained_row.doc_id, retained_row.score) == (None, "own")
    assert_colliding_columns_preserved(
        [retained_row, *identify_language(docs, model).collect()]
    )


def test_training_limits_sample_and_table_sizes(spark):
    rows = [
        (i, "x" + "".join(chr(97 + int(digit)) for digit in str(i)), "aa")
        for i in range(2000)
    ]
    model = train_language_model(
        create_df(spark, rows, SCHEMA), sample_docs=200, table_entries=50
    )
    words = model.filter("level = 0").collect()
    assert len(words) == 50
    assert 150 < math.exp(-words[0].log_frequency) < 250


def test_empty_input(spark, model):
    assert collect_predictions(spark, model, []) == []
    assert collect_predictions(
        spark, train_language_model(create_df(spark, [], SCHEMA)), ["a"]
    ) == [("und", 0)]


def test_held_out_accuracy(spark, larger_sample):
    labels_df = read_table(spark, larger_sample, "documents").select("doc_id", "lang")
    held_out_df = (
        queries.language_id(spark, larger_sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    n_docs, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_docs > 150 and accuracy >= 0.97
