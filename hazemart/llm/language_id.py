"""Word-based language identification with character n-gram backoff for unseen words.

The method follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for
language identification", 2016. A word in any language's vocabulary is scored by its log frequency
in each language. An out-of-vocabulary word is scored by its longest n-grams found in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemart.llm.arrays import (
    EncodedWords,
    ngram_hashes,
    hash_strings,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    encode_words,
    is_run_start,
    slice_by_bytes,
    split_text_batches,
)
from hazemart.llm.frames import wrap_documents, stored, unwrap_documents

UNDETERMINED = "und"
# Model levels in backoff order: 0 for whole words, then n-grams by decreasing length.
WORD_LEVEL = 0
LEVELS = (WORD_LEVEL, 5, 4, 3, 2, 1)
# Default log frequency for a feature that was only seen in other languages.
UNSEEN_LOG_FREQUENCY = -18.0
# The model is broadcast, so cap its size. This many entries take about 50 MB.
MAX_MODEL_ENTRIES = 2_000_000


def train_language_model(
    labelled_docs: DataFrame, sample_docs: int = 10_000, table_entries: int = 40_000
) -> DataFrame:
    """Train a language identification model on the rows that have both ``text`` and ``lang``.

    Args:
        sample_docs: languages with more documents are downsampled by hash to about this many.
        table_entries: number of most frequent features to keep per language and level; reduced
            if the model would otherwise exceed ``MAX_MODEL_ENTRIES``.

    Returns:
        The model as a DataFrame that can be saved, with columns ``level``, ``feature`` (hashed),
        ``lang`` and ``log_frequency``.
    """
    training_docs = labelled_docs.select("doc_id", "text", "lang").where(
        "lang IS NOT NULL"
    )
    max_languages = MAX_MODEL_ENTRIES // len(LEVELS)
    doc_counts = (
        training_docs.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"a model cannot hold more than {max_languages} languages")
    sample_rates = {
        lang: sample_docs / n_docs
        for lang, n_docs in doc_counts
        if n_docs > sample_docs
    }
    if sample_rates:
        rate = F.map_from_arrays(
            F.lit(list(sample_rates)), F.lit(list(sample_rates.values()))
        )[F.col("lang")]
        uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2**53
        training_docs = training_docs.where(rate.isNull() | (uniform_hash < rate))
    feature_counts = (
        training_docs.select("text", "lang")
        .mapInArrow(_count_features, "level int, feature long, lang string, count long")
        .groupBy("level", "feature", "lang")
        .agg(F.sum("count").alias("count"))
    )
    window = Window.partitionBy("level", "lang")
    ranked = feature_counts.withColumns(
        {
            "log_frequency": F.log(F.col("count") / F.sum("count").over(window)),
            "rank": F.row_number().over(window.orderBy(F.desc("count"), "feature")),
        }
    )
    top_features = ranked.where(
        F.col("rank") <= min(table_entries, max_languages // max(len(doc_counts), 1))
    )
    return stored(
        top_features.select("level", "feature", "lang", "log_frequency"),
        "language-model",
    )


def identify_language(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score``, predicted from each row's full ``text`` without a shuffle.

    The score is the predicted language's probability among the model's languages, multiplied by
    the fraction of words that match any model feature, so text in an unknown script scores 0. Ties
    are broken by language code in code-point order. The result is ``und`` with score 0 if the text
    is null, has no letters, or the model is empty. All rows are kept, and existing ``lang_pred``
    and ``score`` columns are replaced.
    """
    entries = model.limit(MAX_MODEL_ENTRIES + 1).toArrow()
    if entries.num_rows > MAX_MODEL_ENTRIES:
        raise ValueError(f"the model has more than {MAX_MODEL_ENTRIES} entries")
    languages = sorted(pc.unique(entries["lang"]).to_pylist()) or [UNDETERMINED]
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        [
            _FeatureTable.arrays(entries.filter(pc.field("level") == level), languages)
            for level in LEVELS
        ]
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        tables = [_FeatureTable(*arrays) for arrays in broadcast_tables.value]
        predictions = [
            _predict(texts[text_slice], tables, languages)
            for text_slice in slice_by_bytes(texts)
        ]
        return pa.concat_arrays(predictions)

    # Wrap the UDF in a generator so that a downstream filter does not make Spark evaluate it twice.
    prediction = F.inline(F.array(predict("text")))
    return docs.drop("lang_pred", "score").select("*", prediction)


def filter_by_language_score(
    docs: DataFrame, model: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows that :func:`identify_language` scores at least ``min_score``."""
    return unwrap_documents(
        identify_language(wrap_documents(docs), model).where(
            F.col("score") >= min_score
        ),
        docs,
    )


def extract_words(texts: pa.Array) -> EncodedWords:
    """Extract lowercased runs of letters and combining marks, splitting each distinct token once."""
    tokens = encode_words(texts)
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"^\pM+|[^\pL\pM]\PL*", " "
    )
    words = encode_words(cleaned)
    lengths = np.diff(words.offsets)[tokens.codes]
    codes = words.codes[concat_ranges(words.offsets[tokens.codes], lengths)]
    return EncodedWords(
        words.vocabulary, codes, lengths_to_offsets(lengths)[tokens.offsets]
    )


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of ``words`` at ``level`` and the word index of each feature."""
    if level == WORD_LEVEL:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    # Pad with spaces to mark word boundaries, except for unigrams: a lone space is uninformative.
    padding = " " if level > 1 else ""
    padded = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    ngram_counts = np.maximum(lengths - level + 1, 0)
    hashes = ngram_hashes(np.frombuffer(padded.encode("utf-32-le"), np.uint32), level)
    return hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], ngram_counts)].view(
        np.int64
    ), parent_indices(ngram_counts)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        for lang in pc.unique(batch["lang"]):
            words = extract_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            for level in LEVELS:
                features, word_idx = _extract_features(words.vocabulary, level)
                codes, unique_features = pd.factorize(features)
                yield pa.record_batch(
                    {
                        "level": np.full(len(unique_features), level, np.int32),
                        "feature": unique_features,
                        "lang": pa.repeat(lang, len(unique_features)),
                        "count": np.bincount(codes, word_counts[word_idx]).astype(
                            np.int64
                        ),
                    }
                )


@dataclass(frozen=True)
class _FeatureTable:
    """Lookup table for one model level, mapping each feature to its languages and score gains."""

    features: pd.Index
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    @staticmethod
    def arrays(entries: pa.Table, languages: list[str]) -> tuple:
        entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])
        features = entries["feature"].to_numpy()
        run_starts = np.flatnonzero(is_run_start(features))
        language_idx = pc.index_in(entries["lang"], pa.array(languages)).to_numpy()
        gain = np.maximum(entries["log_frequency"].to_numpy() - UNSEEN_LOG_FREQUENCY, 0)
        return (
            pd.Index(features[run_starts]),
            np.append(run_starts, len(features)),
            language_idx,
            gain,
        )


def _score_words(
    words: pa.Array, tables: list[_FeatureTable], n_languages: int
) -> np.ndarray:
    """Return the log frequency gain over ``UNSEEN_LOG_FREQUENCY`` for each language and word."""
    gains = np.zeros((n_languages, len(words)))
    unscored = np.arange(len(words))
    for level, table in zip(LEVELS, tables, strict=True):
        features, word_idx = _extract_features(words.take(unscored), level)
        feature_idx = table.features.get_indexer(features)
        feature_idx, word_idx = (
            feature_idx[feature_idx >= 0],
            word_idx[feature_idx >= 0],
        )
        n_matches = np.bincount(word_idx, minlength=len(unscored))
        n_entries = table.offsets[feature_idx + 1] - table.offsets[feature_idx]
        entry_idx = concat_ranges(table.offsets[feature_idx], n_entries)
        word_idx = np.repeat(word_idx, n_entries)
        np.add.at(
            gains,
            (table.language[entry_idx], unscored[word_idx]),
            table.gain[entry_idx] / n_matches[word_idx],
        )
        unscored = unscored[n_matches == 0]
    return gains


def _predict(
    texts: pa.Array, tables: list[_FeatureTable], languages: list[str]
) -> pa.StructArray:
    words = extract_words(texts)
    n_words = np.diff(words.offsets)
    text_idx = parent_indices(n_words)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, word_values[words.codes], len(texts))

    gains = _score_words(words.vocabulary, tables, len(languages))
    totals = np.array([sum_per_text(row) for row in gains])
    probability = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
    coverage = sum_per_text(gains.any(axis=0)) / np.maximum(n_words, 1)
    best_idx = np.where(n_words > 0, totals.argmax(axis=0), len(languages))
    return pa.StructArray.from_arrays(
        [
            pa.array([*languages, UNDETERMINED]).take(best_idx),
            pa.array(probability * coverage),
        ],
        ["lang_pred", "score"],
    )
