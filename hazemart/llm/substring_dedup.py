"""Substring deduplication using relative Lempel-Ziv parsing.

Parsing every document against every reference block would take quadratic time, so the blocks are
indexed. Each window of words is keyed by its anchor (minimizer), the minimum hash of the shorter
n-grams in it, and consecutive windows with the same anchor form a segment. Equal windows have equal
anchors, so a segment only needs to be factorized against the block that holds its anchor:

1. Count the anchors. A segment whose anchor occurs once has no duplicates and is never shuffled.
2. Factorize the other segments against each task's own documents, which removes heavily duplicated
   text before the shuffle.
3. Shuffle the remaining segments by anchor and factorize them against the earlier segments in
   their block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.llm.arrays import (
    EncodedWords,
    ngram_hashes,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    encode_words,
    is_run_start,
    slice_by_bytes,
    split_text_batches,
    split_on_whitespace,
)
from hazemart.llm.frames import wrap_documents, stored, unwrap_documents

# A segment to shuffle to its reference block or, if text is null, an already detected span.
_ROUTED_SCHEMA = "key long, id long, digest long, start int, length int, text string"
_SPAN_COLUMNS = ["id", "digest", "start", "length"]
_CUT_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, length: long>>"


@dataclass(frozen=True)
class SpanSettings:
    """Settings for duplicate detection and partitioning. Only ``window`` affects the result.

    Attributes:
        window: the minimum number of words in a repeated passage.
        anchor_words: the length of the n-grams used as anchors.
        hot_segments: the skew threshold. If an anchor has more segments than this, each of its
            windows is keyed by its own hash instead.
    """

    window: int = 20
    anchor_words: int = 8
    hot_segments: int = 1024


class Segments(NamedTuple):
    """Runs of consecutive windows in a word array, with keys, start positions and window counts."""

    keys: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray


class Factors(NamedTuple):
    """Word ranges within segments that also occur earlier, with start positions and lengths."""

    segment: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def leave_open(self, segments: Segments, window: int) -> np.ndarray:
        """Return a mask of the segments that have a window not covered by any factor."""
        covered = np.bincount(
            self.segment, self.lengths - window + 1, len(segments.starts)
        )
        return covered < segments.n_windows


def remove_repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Remove every word in a window that duplicates an earlier window.

    Earlier means a smaller ``doc_id``, or a smaller position in the same text. Words are delimited
    by ASCII whitespace and compared without normalisation. Windows are matched on the input text,
    before anything is removed.

    Every row is returned with its original columns, the deduplicated ``text``, and ``n_words``,
    ``n_removed`` and ``removed_spans`` (in words), which overwrite existing columns of those names.
    Retained words keep their whitespace. Null, empty and short texts are unchanged. Rows with the
    same id and text count as one document and get the same result. Null ids sort first. Empty input
    produces empty output.
    """
    rows = wrap_documents(docs).withColumns(
        {"id": F.coalesce("doc.id", F.lit(-(2**63))), "digest": F.col("doc.digest")}
    )
    texts = rows.select("id", "digest", "text")
    spans = (
        texts.join(_find_repeated_anchors(texts, settings), "id")
        .mapInArrow(
            lambda batches: _factorize_locally(batches, settings), _ROUTED_SCHEMA
        )
        .repartition("key")
        .sortWithinPartitions("key", "id", "digest", "start")
        .mapInArrow(
            lambda batches: _factorize_blocks(batches, settings.window),
            "id long, digest long, start int, length int",
        )
        .groupBy("id", "digest")
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    cut_spans_udf = F.arrow_udf(_cut_spans, _CUT_RESULT_SCHEMA)
    # Wrap the UDF in a generator, or a downstream filter would make Spark evaluate it twice.
    deduplicated = rows.join(stored(spans, "spans"), ["id", "digest"], "left").select(
        "doc",
        "extras",
        F.inline(F.array(cut_spans_udf("text", "spans.start", "spans.length"))),
    )
    return unwrap_documents(
        deduplicated,
        docs,
        n_words=F.col("n_words"),
        n_removed=F.col("n_removed"),
        removed_spans=F.col("spans"),
    )


def build_anchored_segments(
    hashes: np.ndarray, offsets: np.ndarray, settings: SpanSettings
) -> Segments:
    """Group the windows of texts, given as word hashes, into runs that share an anchor."""
    n = min(settings.anchor_words, settings.window)
    grams = ngram_hashes(hashes, n)
    rolling_min = grams.copy()
    covered = 1
    width = settings.window - n + 1
    while covered < width:
        step = min(covered, width - covered)
        rolling_min[:-step] = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered += step
    n_windows = np.maximum(np.diff(offsets) - settings.window + 1, 0)
    windows = concat_ranges(offsets[:-1], n_windows)
    anchors = rolling_min[windows]
    is_first = is_run_start(anchors, parent_indices(n_windows))
    # Also end a run when its anchor leaves the window, so a run never contains duplicate windows.
    is_first[1:] |= (grams[windows] == anchors)[:-1]
    run_starts = np.flatnonzero(is_first)
    return Segments(
        anchors[run_starts].view(np.int64),
        windows[run_starts],
        np.diff(run_starts, append=len(windows)),
    )


def factorize(
    codes: np.ndarray, window_hashes: np.ndarray, segments: Segments, window: int
) -> Factors:
    """Greedily parse each segment against the preceding ones, vectorised across all segments.

    An index gives the first occurrence of the window at the cursor, and the match is extended from
    there word by word. Factors shorter than a window are discarded. After a factor, the cursor
    resumes at the first window that crosses its end, because another source may match from there.
    """
    positions = concat_ranges(segments.starts, segments.n_windows)
    segment_ids = parent_indices(segments.n_windows)
    remaining_words = (segments.starts + segments.n_windows + window - 1)[
        segment_ids
    ] - positions
    _, first_indices, inverse = np.unique(
        window_hashes[positions], return_index=True, return_inverse=True
    )
    source = first_indices[inverse]
    candidates = np.append(
        np.flatnonzero(source < np.arange(len(positions))), len(positions)
    )
    bounds = lengths_to_offsets(segments.n_windows)
    cursors, ends = bounds[:-1], bounds[1:]
    matches = [np.zeros(0, np.int64)]
    lengths = [np.zeros(0, np.int64)]
    while len(cursors):
        cursors = candidates[np.searchsorted(candidates, cursors)]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        limit = np.minimum(remaining_words[cursors], remaining_words[source[cursors]])
        length = _match_lengths(
            codes, positions[cursors], positions[source[cursors]], limit
        )
        matches.append(cursors[length >= window])
        lengths.append(length[length >= window])
        cursors = cursors + np.maximum(length - window + 1, 1)
    matches = np.concatenate(matches)
    return Factors(segment_ids[matches], positions[matches], np.concatenate(lengths))


def _match_lengths(
    codes: np.ndarray,
    target_starts: np.ndarray,
    source_starts: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length in words for each pair of positions, capped at its limit."""
    lengths = np.zeros(len(target_starts), np.int64)
    is_match = np.ones(len(target_starts), bool)
    for step in range(limit.max(initial=0)):
        is_match &= codes.take(target_starts + step, mode="clip") == codes.take(
            source_starts + step, mode="clip"
        )
        lengths += is_match
    return np.minimum(lengths, limit)


def _find_repeated_anchors(texts: DataFrame, settings: SpanSettings) -> DataFrame:
    """Return each id's ``anchors`` that occur more than once, and the ``hot`` ones among them."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = encode_words(batch["text"])
            segments = build_anchored_segments(words.hashes(), words.offsets, settings)
            row_indices = np.searchsorted(words.offsets, segments.starts, "right") - 1
            yield pa.record_batch(
                {"id": batch["id"].take(row_indices), "anchor": segments.keys}
            )

    occurrences = stored(
        texts.drop("digest").mapInArrow(extract_anchors, "id long, anchor long"),
        "anchors",
    )
    # Materialise so that both sides of the join are shuffled and a skewed anchor can be split.
    repeated = stored(
        occurrences.groupBy("anchor").count().where("count > 1"), "repeated-anchors"
    )
    hot_anchor = F.when(F.col("count") > settings.hot_segments, F.col("anchor"))
    aggregations = F.collect_set("anchor").alias("anchors"), F.collect_set(
        hot_anchor
    ).alias("hot")
    return stored(
        occurrences.join(repeated, "anchor").groupBy("id").agg(*aggregations),
        "document-anchors",
    )


def _factorize_locally(
    batches: Iterator[pa.RecordBatch], settings: SpanSettings
) -> Iterator[pa.RecordBatch]:
    """Factorize segments within each batch, yielding detected spans and unresolved segments."""
    for batch in split_text_batches(batches):
        batch = batch.sort_by([("id", "ascending"), ("digest", "ascending")])
        batch = batch.filter(
            is_run_start(batch["id"].to_numpy(), batch["digest"].to_numpy())
        )
        words = encode_words(batch["text"])
        hashes = words.hashes()
        window_hashes = ngram_hashes(hashes, settings.window).view(np.int64)
        segments = build_anchored_segments(hashes, words.offsets, settings)
        segments = _select_candidate_segments(segments, window_hashes, batch)
        factors = factorize(words.codes, window_hashes, segments, settings.window)
        # Spans pass through the block stage unchanged, so any evenly distributed key works.
        salted_keys = (
            window_hashes[factors.starts] ^ factors.starts ^ batch["digest"][0].as_py()
        )
        yield _build_routed_batch(
            batch, words, salted_keys, factors.starts, factors.lengths
        ).append_column("text", pa.nulls(len(salted_keys), pa.string()))
        is_unresolved = factors.leave_open(segments, settings.window)
        keys, starts, n_windows = (column[is_unresolved] for column in segments)
        lengths = n_windows + settings.window - 1
        segment_words = words.vocabulary.take(
            words.codes[concat_ranges(starts, lengths)]
        )
        text = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), segment_words), " "
        )
        yield _build_routed_batch(batch, words, keys, starts, lengths).append_column(
            "text", text
        )


def _select_candidate_segments(
    segments: Segments, window_hashes: np.ndarray, batch: pa.RecordBatch
) -> Segments:
    """Select segments with repeated anchors, and split those with hot anchors into windows."""
    keys = pd.Index(segments.keys)
    is_repeated = keys.isin(batch["anchors"].flatten().to_numpy())
    is_hot = keys.isin(batch["hot"].flatten().to_numpy())
    n_parts = np.where(is_hot, segments.n_windows, is_repeated)
    parents = parent_indices(n_parts)
    starts = concat_ranges(segments.starts, n_parts)
    return Segments(
        np.where(is_hot[parents], window_hashes[starts], segments.keys[parents]),
        starts,
        np.where(is_hot[parents], 1, segments.n_windows[parents]),
    )


def _build_routed_batch(
    batch: pa.RecordBatch,
    words: EncodedWords,
    keys: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "key": keys,
            "id": batch["id"].take(row_indices),
            "digest": batch["digest"].take(row_indices),
            "start": (starts - words.offsets[row_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
        }
    )


def _factorize_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Factorize sorted segments, treating each batch as one reference block.

    The last key's unresolved segments carry over, since that key may continue in the next batch.
    """
    carryover = []
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).select(_SPAN_COLUMNS)
        block = pa.concat_batches([*carryover, batch.filter(batch["text"].is_valid())])
        dedup_keys = (
            block[name].to_numpy() for name in ("key", "id", "digest", "start")
        )
        block = block.filter(is_run_start(*dedup_keys))
        words = encode_words(block["text"])
        keys = block["key"].to_numpy()
        segments = Segments(
            keys, words.offsets[:-1], np.diff(words.offsets) - window + 1
        )
        factors = factorize(
            words.codes, ngram_hashes(words.hashes(), window), segments, window
        )
        matched_rows = block.select(_SPAN_COLUMNS).take(factors.segment)
        start = (
            matched_rows["start"].to_numpy()
            + factors.starts
            - segments.starts[factors.segment]
        )
        span = start.astype(np.int32), factors.lengths.astype(np.int32)
        yield pa.record_batch(
            [matched_rows["id"], matched_rows["digest"], *span], _SPAN_COLUMNS
        )
        carryover = [
            block.filter(factors.leave_open(segments, window) & (keys == keys[-1:]))
        ]


def _cut_spans(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    """Merge each text's spans, which may overlap, and remove them from the text."""
    n_words = np.concatenate(
        [
            list_lengths(split_on_whitespace(texts[chunk]))
            for chunk in slice_by_bytes(texts)
        ]
    )
    n_removed = np.zeros_like(n_words)
    spans = [[]] * len(texts)
    deduplicated = []
    for row in np.flatnonzero(list_lengths(starts)):
        span_starts = starts[row].values.to_numpy()
        coverage_deltas = np.zeros(n_words[row] + 1, np.int64)
        np.add.at(coverage_deltas, span_starts, 1)
        np.add.at(coverage_deltas, span_starts + lengths[row].values.to_numpy(), -1)
        merged_spans = np.flatnonzero(
            np.diff(np.cumsum(coverage_deltas) > 0, prepend=False)
        ).reshape(-1, 2)
        deduplicated.append(
            _delete_word_ranges(texts[row].as_buffer().to_pybytes(), merged_spans)
        )
        spans[row] = [
            {"start": start, "length": end - start}
            for start, end in merged_spans.tolist()
        ]
        n_removed[row] = np.diff(merged_spans).sum()
    texts = pc.replace_with_mask(
        texts, starts.is_valid(), pa.array(deduplicated, texts.type)
    )
    span_type = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
    return pa.StructArray.from_arrays(
        [texts, pa.array(n_words), pa.array(n_removed), pa.array(spans, span_type)],
        ["text", "n_words", "n_removed", "spans"],
    )


def _delete_word_ranges(text: bytes, spans: np.ndarray) -> bytes:
    """Delete the words in each ``[start, end)`` range, along with their trailing whitespace."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.append(np.flatnonzero(is_run_start(in_word) & in_word), len(data))
    retained_ranges = np.concatenate(
        [[0], word_starts[spans.ravel()], [len(data)]]
    ).reshape(-1, 2)
    return b"".join(text[start:end] for start, end in retained_ranges.tolist())
