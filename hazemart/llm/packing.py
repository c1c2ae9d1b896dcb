"""Order-preserving packing of documents into training sequences.

The token ids of consecutive documents are concatenated and then cut into sequences. Dynamic
programming chooses the cuts that minimize padding plus penalties for splitting a document or a
sentence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
    to_binary,
)
from hazemart.llm.frames import text_or_empty
from hazemart.llm.tokenizer import SharedTokenizer

PIECE_SCHEMA = (
    "doc_id long, row_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
# Bit flags for tokens that may end, always end, or may start a sentence.
_STOPS, _BREAKS, _OPENS = 1, 2, 4
_SENTENCE_PATTERNS = {
    _STOPS: r"""[.!?…]["')”]*\s*$""",
    _BREAKS: "[\n。！？]",
    _OPENS: r"^[\s\p{Lu}]",
}


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and cut penalties. Penalties are measured in padding tokens.

    Attributes:
        document_penalty: cost of a cut between two sentences of the same document.
        sentence_penalty: cost of a cut inside a sentence.
        stride: tokens between candidate cuts inside a sentence, so that any sentence can be packed.
    """

    length: int = 1024
    document_penalty: int = 8
    sentence_penalty: int = 40
    stride: int = 24


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    settings: PackingSettings = PackingSettings(),
    end_id: int = 0,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces packed into sequences.

    By default, rows keep their storage order and there is no shuffle: each task packs its own rows
    in batches of a few megabytes, optimally within each batch. If ``docs`` has no stable order,
    pass the sort columns in ``order_by``.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and
    rows with a null id; ``row_id`` uniquely identifies each row. Empty input gives empty output.
    Other columns are ignored.

    Returns:
        One row per piece: ``doc_id``, ``row_id``, its ``start`` and ``length`` within the
        document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and
        the ``ids`` as little-endian unsigned 32-bit integers. Sequence ids increase monotonically
        with row order but are not consecutive.
    """
    if order_by:
        docs = docs.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    vocab_flags = classify_boundary_tokens(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row_id = next_sequence_id = TaskContext.get().partitionId() << 32
        for batch in split_text_batches(batches):
            ids, offsets = tokenizer.encode(batch["text"])
            token_flags = np.insert(vocab_flags[ids], offsets[1:], 0)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            doc_bounds = lengths_to_offsets(doc_tokens)
            cuts = find_optimal_cuts(
                *find_candidate_cuts(token_flags, doc_bounds, settings), settings.length
            )
            piece_bounds = np.union1d(cuts, doc_bounds)
            starts = piece_bounds[:-1]
            row_idx = np.searchsorted(doc_bounds, starts, "right") - 1
            sequence_idx = np.searchsorted(cuts, starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "row_id": next_row_id + row_idx,
                    "start": starts - doc_bounds[row_idx],
                    "length": np.diff(piece_bounds),
                    "doc_tokens": doc_tokens[row_idx],
                    "sequence_id": next_sequence_id + sequence_idx,
                    "offset": starts - cuts[sequence_idx],
                    "ids": to_binary(ids, piece_bounds),
                }
            )
            next_row_id += batch.num_rows
            next_sequence_id += len(cuts) - 1

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        pack, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and ``piece_lengths`` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    pad_hex = F.lit(pad_id.to_bytes(4, "little").hex())
    padding = F.unhex(F.repeat(pad_hex, (length - F.col("n_tokens")).cast("int")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.length").alias("piece_lengths"),
            F.concat(token_ids, padding).alias("ids"),
        )
    )


def classify_boundary_tokens(tokenizer: SharedTokenizer) -> np.ndarray:
    """Return bit flags per token id: whether it may end, always ends, or may start a sentence."""
    tokens = pa.array(
        [tokenizer.model.decode([token_id]) for token_id in range(tokenizer.n_ids)]
    )
    return sum(
        flag * pc.match_substring_regex(tokens, pattern).to_numpy(zero_copy_only=False)
        for flag, pattern in _SENTENCE_PATTERNS.items()
    ).astype(np.uint8)


def find_candidate_cuts(
    token_flags: np.ndarray, doc_bounds: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions in a token stream and the penalty for each."""
    prev_flags = token_flags[:-1]
    next_flags = token_flags[1:]
    is_boundary = np.zeros(len(token_flags) + 1, bool)
    is_boundary[1:-1] = (prev_flags & _BREAKS > 0) | (
        (prev_flags & _STOPS > 0) & (next_flags & _OPENS > 0)
    )
    is_boundary[doc_bounds] = True
    sentence_bounds = np.flatnonzero(is_boundary)
    stride = min(settings.stride, settings.length)
    cut_counts = np.append((np.diff(sentence_bounds) + stride - 1) // stride, 1)
    stride_idx = concat_ranges(np.zeros_like(cut_counts), cut_counts)
    positions = np.repeat(sentence_bounds, cut_counts) + stride * stride_idx
    penalties = np.where(
        stride_idx > 0, settings.sentence_penalty, settings.document_penalty
    )
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions, penalties


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, length: int
) -> np.ndarray:
    """Return the cuts from the first position to the last that minimize padding plus penalties.

    Total padding is ``length`` per sequence minus the fixed token count, so the best predecessor
    of a cut is the cheapest cut at most ``length`` tokens before it. A monotonic queue tracks this
    sliding-window minimum, so the search runs in linear time.
    """
    predecessors = [0]
    queue = deque([(0, int(positions[0]), 0)])
    candidates = zip(positions[1:].tolist(), penalties[1:].tolist(), strict=True)
    for index, (position, penalty) in enumerate(candidates, 1):
        while queue[0][1] < position - length:
            queue.popleft()
        cost, _, predecessor = queue[0]
        cost += length + penalty
        predecessors.append(predecessor)
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    path = [len(predecessors) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]
