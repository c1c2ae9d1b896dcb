"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A chunk ends wherever a rolling hash of the last few bytes falls below a threshold, so an edit only
moves nearby chunk boundaries. Each chunk is hashed to one symbol. A fingerprint has the format
``block size:signature:signature at twice that size``. Two fingerprints are compared by the edit
distance between their signatures at a common block size.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.llm.arrays import HASH_MULTIPLIER, is_run_start

BASE64_ALPHABET = np.frombuffer(
    (string.ascii_letters + string.digits + "+/").encode(), np.uint8
)
WINDOW_BYTES = 8
MIN_BLOCK_BYTES = 3
# The initial block size aims for between half of TARGET_SYMBOLS and TARGET_SYMBOLS chunks. It is
# adjusted if the signature length falls outside the min and max.
TARGET_SYMBOLS = 64
MIN_SYMBOLS = 16
MAX_SYMBOLS = 128
# Without a common substring of this length, any similarity between signatures is coincidental.
# Short signatures are less likely to match by chance, so they require a shorter substring.
COMMON_RUN, SHORTEST_RUN = 4, 2


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from the full ``text``.

    Keeps every row and does not shuffle. Null text is treated as empty, and equal texts have equal
    fingerprints. A signature has at most ``MAX_SYMBOLS`` symbols regardless of text length.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of a text column, treating null as the empty string."""

    @F.arrow_udf("string")
    def piecewise_hash_udf(texts: pa.Array) -> pa.Array:
        return pa.array([piecewise_hash(text.as_py()) for text in texts], pa.string())

    return piecewise_hash_udf(F.coalesce(text, F.lit("")).cast("binary"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the :func:`signature_similarity` of two fingerprint columns, or 0 if either is null."""

    @F.arrow_udf("double")
    def similarity_udf(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist(), strict=True)
        return pa.array(
            [signature_similarity(a, b) if a and b else 0.0 for a, b in pairs]
        )

    return similarity_udf(left, right)


def piecewise_hash(data: bytes) -> str:
    """Compute the fingerprint of a byte string."""
    window_hashes = _rolling_hashes(data)
    prefix_sums = np.cumsum(window_hashes)

    def compute_signature(block_size: int) -> str:
        boundaries = np.flatnonzero(window_hashes[:-1] < np.uint64(2**64 // block_size))
        chunk_hashes = np.diff(
            prefix_sums[boundaries], prepend=np.uint64(0), append=prefix_sums[-1:]
        )
        # Drop consecutive duplicate chunks so that periodic text cannot fill the whole signature.
        chunk_hashes = chunk_hashes[is_run_start(chunk_hashes)]
        return (
            BASE64_ALPHABET[
                chunk_hashes * np.uint64(2 * block_size + 1) * HASH_MULTIPLIER >> 58
            ]
            .tobytes()
            .decode()
        )

    block_size = MIN_BLOCK_BYTES
    while block_size * TARGET_SYMBOLS < len(data):
        block_size *= 2
    fine = compute_signature(block_size)
    coarse = compute_signature(2 * block_size)
    while len(fine) < MIN_SYMBOLS and block_size > MIN_BLOCK_BYTES:
        block_size //= 2
        fine, coarse = compute_signature(block_size), fine
    while max(len(fine), len(coarse)) > MAX_SYMBOLS:
        block_size *= 2
        fine = coarse
        coarse = compute_signature(2 * block_size)
    return f"{block_size}:{fine}:{coarse}"


def signature_similarity(left: str, right: str) -> float:
    """Score two fingerprints from 0 (unrelated, or no common block size) to 1 (equal).

    The score is one minus the edit distance divided by the combined signature length, at the
    common block size that scores highest.
    """
    if left == right:
        return 1.0
    left_sigs = _parse_signatures(left)
    right_sigs = _parse_signatures(right)
    pairs = [
        (left_sigs[block_size], right_sigs[block_size])
        for block_size in left_sigs.keys() & right_sigs.keys()
    ]
    scores = [
        1 - edit_distance(a, b) / len(a + b)
        for a, b in pairs
        if _has_common_substring(a, b)
    ]
    return max(scores, default=0.0)


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion distance, using a bit-parallel longest common subsequence."""
    position_masks: dict[str, int] = {}
    for position, symbol in enumerate(left):
        position_masks[symbol] = position_masks.get(symbol, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for symbol in right:
        matches = unmatched & position_masks.get(symbol, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Hash the window ending at each byte by reading it as one integer and mixing its bits."""
    padded = b"\xff" * WINDOW_BYTES + data
    hashes = np.ndarray(len(data), "<u8", padded, offset=1, strides=1) + HASH_MULTIPLIER
    for _ in range(2):
        hashes ^= hashes >> 32
        hashes *= HASH_MULTIPLIER
    return hashes


def _parse_signatures(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _has_common_substring(left: str, right: str) -> bool:
    min_length = min(COMMON_RUN, SHORTEST_RUN + len(left + right) // (2 * MIN_SYMBOLS))
    return any(
        left[i : i + min_length] in right for i in range(len(left) - min_length + 1)
    )
