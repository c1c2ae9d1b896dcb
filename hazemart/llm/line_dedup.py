"""Deduplication of repeated runs of lines, such as menus, licences and quoted posts.

Content-defined chunking splits each text into chunks of a few lines at the local minima of a
rolling hash over the line hashes. A boundary depends only on nearby lines, so a passage is split
the same way wherever it appears. A run of identical lines has no minimum and is split into equal
chunks of the minimum length. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.llm.frames import wrap_documents, bind_once, stored, unwrap_documents


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunking parameters. Blank lines are not counted and stay with the preceding line.

    Attributes:
        window: number of lines covered by the rolling hash.
        radius: a chunk ends at a line whose rolling hash is lower than those of this many lines on
            either side. Chunks have more than ``radius`` lines, and ``2 * radius + 1`` on average.
    """

    window: int = 2
    radius: int = 1

    def chunks(self, text: Column) -> Column:
        """Split ``text`` into chunks that rejoin with newlines. Too short a text has no chunks."""

        def chunk_lines(lines: Column) -> Column:
            indices = F.sequence(F.lit(0), F.size(lines) - 1)
            nonblank_idx = F.filter(
                indices, lambda i: F.ltrim(lines[i], F.lit(" \t\r")) != ""
            )
            return bind_once(
                nonblank_idx, lambda nonblank_idx: self._chunks(lines, nonblank_idx)
            )

        return bind_once(F.split(F.coalesce(text, F.lit("")), "\n"), chunk_lines)

    def _chunks(self, lines: Column, nonblank_idx: Column) -> Column:
        def join_lines(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(F.sequence(start, end - 1), lambda i: lines[i]), "\n"
            )

        def split_at(boundaries: Column) -> Column:
            return F.zip_with(
                F.array_prepend(boundaries, 0),
                F.array_append(boundaries, F.size(lines)),
                join_lines,
            )

        rolling_hashes = bind_once(
            F.transform(nonblank_idx, lambda i: F.xxhash64(lines[i])),
            self._rolling_hashes,
        )
        boundaries = F.transform(
            bind_once(rolling_hashes, self._minima), lambda i: nonblank_idx[i + 1]
        )
        return F.when(
            F.size(nonblank_idx) > self.radius, bind_once(boundaries, split_at)
        ).otherwise(F.array())

    def _rolling_hashes(self, line_hashes: Column) -> Column:
        """Compute a cyclic polynomial hash (buzhash), rotating each line's hash by its lag."""

        def rotate_left(value: Column, bits: int) -> Column:
            rotated = F.shiftleft(value, bits).bitwiseOR(
                F.shiftrightunsigned(value, 64 - bits)
            )
            return F.coalesce(rotated, F.lit(0))

        def hash_window(current_hash: Column, i: Column) -> Column:
            previous_hashes = (
                rotate_left(F.get(line_hashes, i - lag), lag)
                for lag in range(1, self.window)
            )
            return reduce(
                lambda acc, x: acc.bitwiseXOR(x), previous_hashes, current_hash
            )

        return F.transform(line_hashes, hash_window)

    def _minima(self, rolling_hashes: Column) -> Column:
        def index_if_boundary(value: Column, i: Column) -> Column:
            neighbors = [
                F.get(rolling_hashes, i + d)
                for d in range(-self.radius, self.radius + 1)
                if d
            ]
            in_bounds = i.between(self.radius, F.size(rolling_hashes) - self.radius - 2)
            is_plateau = reduce(and_, (value == neighbor for neighbor in neighbors))
            is_boundary = (value < F.least(*neighbors)) | (
                is_plateau & (i % (self.radius + 1) == 0)
            )
            return F.when(in_bounds & is_boundary, i)

        return F.array_compact(F.transform(rolling_hashes, index_if_boundary))


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingSettings = ChunkingSettings(),
    digest_bits: int = 64,
) -> DataFrame:
    """Remove every chunk that is byte-identical to an earlier chunk anywhere in the corpus.

    Chunks are ordered by ``doc_id`` (nulls first), then by position in the text. Digests of
    ``digest_bits`` bits only select candidates for exact comparison and do not affect the result.

    Every row is returned with its original columns, the deduplicated ``text`` and
    ``removed_lines``, which replaces any existing column of that name. Null, empty and single-line
    texts are unchanged, and a text that loses all its chunks becomes empty. Rows with the same id
    and text count as one document and get the same result. Empty input gives empty output.
    """
    deduped = _strip_duplicate_chunks(wrap_documents(docs), chunking, digest_bits)
    return unwrap_documents(deduped, docs, removed_lines=F.col("removed_lines"))


def drop_duplicate_chunks(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Like :func:`remove_repeated_chunks`, but drop emptied rows and add no ``removed_lines``."""
    deduped = _strip_duplicate_chunks(wrap_documents(docs), chunking, digest_bits=64)
    return unwrap_documents(deduped.filter("NOT is_emptied"), docs)


def _strip_duplicate_chunks(
    wrapped_docs: DataFrame, chunking: ChunkingSettings, digest_bits: int
) -> DataFrame:
    chunks = chunking.chunks(F.col("text"))
    # The right sides of both joins grow with the corpus. Sort-merge joins let the two reuse one
    # shuffle of the texts.
    with_candidates = wrapped_docs.join(
        _find_candidate_chunks(wrapped_docs, chunks, digest_bits).hint("merge"),
        "doc",
        "left",
    )

    def select_candidates(all_chunks: Column) -> Column:
        return F.transform(
            "suspects",
            lambda i: F.struct(i.alias("number"), all_chunks[i].alias("chunk")),
        )

    candidates = with_candidates.select(
        "doc",
        F.inline(
            F.when(F.col("suspects").isNotNull(), bind_once(chunks, select_candidates))
        ),
    )

    def rebuild_text(all_chunks: Column) -> Column:
        retained_idx = F.array_except(
            F.sequence(F.lit(0), F.size(all_chunks) - 1), "removed"
        )
        return F.array_join(F.transform(retained_idx, lambda i: all_chunks[i]), "\n")

    has_duplicates = F.col("removed").isNotNull()
    return wrapped_docs.join(
        _confirm_duplicate_chunks(candidates).hint("merge"), "doc", "left"
    ).select(
        "doc",
        "extras",
        F.when(has_duplicates, bind_once(chunks, rebuild_text))
        .otherwise(F.col("text"))
        .alias("text"),
        F.coalesce("lines", F.lit(0)).alias("removed_lines"),
        (has_duplicates & (F.col("lines") == F.size(F.split("text", "\n")))).alias(
            "is_emptied"
        ),
    )


def _find_candidate_chunks(
    wrapped_docs: DataFrame, chunks: Column, digest_bits: int
) -> DataFrame:
    """Return, per document, the indices of chunks with a duplicate digest. No text is shuffled."""
    digests = F.transform(
        chunks, lambda c: F.shiftrightunsigned(F.xxhash64(c), 64 - digest_bits)
    )
    chunk_digests = stored(
        wrapped_docs.select("doc", F.posexplode(digests).alias("number", "digest")),
        "chunks",
    )
    # Materialize so that both sides of the join are shuffled and a skewed digest can be split.
    duplicate_digests = stored(
        chunk_digests.groupBy("digest").count().filter("count > 1"), "repeated-chunks"
    )
    by_document = chunk_digests.join(duplicate_digests, "digest", "left_semi").groupBy(
        "doc"
    )
    return stored(
        by_document.agg(F.collect_set("number").alias("suspects")), "suspects"
    )


def _confirm_duplicate_chunks(candidates: DataFrame) -> DataFrame:
    """Return, per document, the candidate chunks that are byte-identical to an earlier chunk."""
    position = F.struct("doc", "number")
    first_occurrences = candidates.groupBy("chunk").agg(F.min(position).alias("first"))
    # A join key that differs from the grouping key forces a shuffle of the aggregated side too,
    # so that a skewed chunk can be split.
    digest = F.xxhash64("chunk").alias("digest")
    return (
        candidates.select("*", digest)
        .join(first_occurrences.select("*", digest), ["digest", "chunk"])
        .filter(position > F.col("first"))
        .groupBy("doc", "number")
        .agg(F.max(F.size(F.split("chunk", "\n"))).alias("lines"))
        .groupBy("doc")
        .agg(F.collect_list("number").alias("removed"), F.sum("lines").alias("lines"))
    )
