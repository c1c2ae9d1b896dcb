"""Word shingle sets, with candidate filtering based on corpus-wide shingle frequencies.

Documents are hash-partitioned into shards. Each shard sends its distinct shingles, as 4-byte keys,
to the partitions of a distributed counter and receives their global counts in the same order. Even
a very frequent shingle therefore costs only one entry per shard.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.llm.arrays import (
    from_binary,
    ngram_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    encode_words,
    is_run_start,
    to_binary,
)
from hazemart.llm.frames import text_or_empty

# Per-row overhead in bytes, added to the text size when sizing shards.
ROW_BYTES = 64
PROFILE_SCHEMA = (
    "id long, n_shingles long, shingles binary, routes array<long>, rarest long"
)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
    words = encode_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than n words still produces a single shingle.
    padded_offsets = lengths_to_offsets(n_words + n - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    n_grams = np.where(n_words > 0, np.maximum(n_words - n + 1, 1), 0)
    grams = ngram_hashes(padded, n)[concat_ranges(padded_offsets[:-1], n_grams)]
    offsets = lengths_to_offsets(n_grams)
    for start, end in pairwise(offsets.tolist()):
        grams[start:end].sort()
    is_first = is_run_start(grams, parent_indices(n_grams))
    return grams[is_first], lengths_to_offsets(is_first)[offsets]


def build_shingle_profiles(
    docs: DataFrame, n: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return each row's ``id`` and ``n_shingles``, plus the shingle set of each match candidate.

    A set cannot reach the similarity threshold if too many of its shingles occur nowhere else.
    Every other row also gets its ``shingles``, the frequency of the ``rarest`` one, and ``routes``:
    a few shingles used as blocking keys, chosen so that similar sets always share at least one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), text_or_empty())
    total_bytes = rows.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    shard = F.pmod(F.xxhash64("id", "text"), F.lit(n_shards))
    shards = rows.withColumn("shard", shard).groupBy("shard")

    def count_shingles(shard_docs):
        distinct, counts = np.unique(
            shingle_sets(shard_docs["text"], n)[0], return_counts=True
        )
        partition_ids = ((distinct >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
        partition_starts = np.flatnonzero(is_run_start(partition_ids))
        offsets = np.append(partition_starts, len(partition_ids))
        return pa.table(
            {
                "shard": pa.repeat(shard_docs["shard"][0], len(partition_starts)),
                "part": partition_ids[partition_starts],
                "keys": to_binary(distinct.astype(np.uint32), offsets),
                "counts": to_binary(counts.astype(np.uint32), offsets),
            }
        )

    def sum_counts(entries):
        keys, offsets = from_binary(entries["keys"], np.uint32)
        codes, _ = pd.factorize(keys)
        sums = np.bincount(codes, from_binary(entries["counts"], np.uint32)[0])
        totals = np.minimum(sums, 2**32 - 1).astype(np.uint32)[codes]
        return entries.select(["shard", "part"]).append_column(
            "totals", to_binary(totals, offsets)
        )

    def profile_shard(shard_docs, shard_totals):
        shingles, offsets = shingle_sets(shard_docs["text"], n)
        totals, _ = from_binary(shard_totals.sort_by("part")["totals"], np.uint32)
        frequency = totals[np.unique(shingles, return_inverse=True)[1]]
        return _build_routed_profiles(
            shard_docs["id"], shingles, offsets, frequency, threshold
        )

    global_counts = (
        shards.applyInArrow(
            count_shingles, "shard long, part long, keys binary, counts binary"
        )
        .groupBy("part")
        .applyInArrow(sum_counts, "shard long, part long, totals binary")
    )
    return shards.cogroup(global_counts.groupBy("shard")).applyInArrow(
        profile_shard, PROFILE_SCHEMA
    )


def _build_routed_profiles(
    ids: pa.ChunkedArray,
    shingles: np.ndarray,
    offsets: np.ndarray,
    frequency: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    """Build profiles whose routes are each set's middle shared shingles by frequency and hash.

    Similar sets share at least ``min_overlap`` shingles, so the median of their intersection lies
    in the middle range of both. Unlike the rarest shingles, the middle ones do not come from an
    incidentally attached line, so routes seldom link unrelated texts. Hash collisions in the
    counter only overestimate frequencies, equally for all shards, so they cause no false negatives.
    """
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.diff(lengths_to_offsets(frequency > 1)[offsets])
    sets, routes, min_frequencies = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero((n_shared >= min_overlap) & (sizes > 0)):
        row_slice = slice(offsets[row], offsets[row + 1])
        shared = np.argsort(frequency[row_slice], kind="stable")[
            sizes[row] - n_shared[row] :
        ]
        start = (min_overlap[row] - 1) // 2
        middle = shared[start : start + n_shared[row] - min_overlap[row] + 1]
        sets[row] = shingles[row_slice].tobytes()
        routes[row] = shingles[row_slice][middle].view(np.int64)
        min_frequencies[row] = int(frequency[row_slice].min())
    return pa.table(
        {
            "id": ids,
            "n_shingles": sizes,
            "shingles": pa.array(sets, pa.binary()),
            "routes": pa.array(routes, pa.list_(pa.int64())),
            "rarest": pa.array(min_frequencies, pa.int64()),
        }
    )
