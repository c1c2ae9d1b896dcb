"""NumPy and Arrow helpers for executor-side processing.

Variable-length lists are stored as a flat array of values plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. Intermediate arrays use about 20 times as much memory.
SLICE_BYTES = 4 * 1024**2
# Fibonacci hashing constant: the odd integer closest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, starting at zero and ending with the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each list as a binary value, which Spark transfers much faster than an array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary or string column into values and offsets. It must not contain nulls."""
    if len(column) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    column = combine_chunks(column).cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Split a column at row boundaries into slices of about ``SLICE_BYTES``."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    starts = np.flatnonzero(is_run_start(byte_offsets // SLICE_BYTES)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`slice_by_bytes` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram that starts at each position, zero-padding past the end of the input."""
    ngrams = hashes.astype(np.uint64)
    for shift in range(1, n):
        ngrams *= HASH_MULTIPLIER
        ngrams[:-shift] += hashes[shift:]
    return ngrams


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, stored as indices into a vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each word. Unlike dictionary codes, hashes are consistent across tasks."""
        return hash_strings(self.vocabulary)[self.codes]


def split_on_whitespace(texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Split texts on ASCII whitespace. Texts with no words become null."""
    trimmed = pc.ascii_trim_whitespace(combine_chunks(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def encode_words(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Split texts into words and dictionary-encode them. Null texts yield no words."""
    word_lists = split_on_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(list_lengths(word_lists)),
    )
