"""Near-duplicate detection for embeddings, using spherical-cap filters and exact verification.

Exact duplicates are collapsed into one weighted vector, and near-duplicates are clustered into
balls of bounded size. Every other vector forms a singleton ball. Each vector is list-decoded to the
filters it passes, and balls are self-joined with those filters as the join key. The join shuffles a
sign sketch instead of the vectors and uses it to prune chance collisions. If two balls are close
enough that all their members must match, they are linked without shuffling their member vectors.
Each remaining pair is verified with one matrix multiplication. Both paths produce link counts
without enumerating vector pairs. To limit skew, hot filters and balls with many candidates are
split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    is_run_start,
)
from hazemart.llm.frames import connected_components, stored
from hazemart.llm.product_code import (
    ProductCode,
    build_calibrated_codes,
    decode_filters,
    unit,
)

SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
# Standard deviations allowed above the expected Hamming distance. This misses 1 link in 10,000.
SKETCH_TOLERANCE = 4
# Angular safety margin, larger than any rounding error in the radii of two balls.
ANGLE_MARGIN = 1e-5
# Number of balls whose link counts a task emits in one output batch.
BALLS_PER_BATCH = 256
_BALL_SCHEMA = (
    "ball long, size long, radius float, sketch array<long>, filters array<long>, "
    "copies long, centre array<double>, members array<struct<{member}>>"
)


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Similarity threshold, target recall and ball size limits for embedding deduplication.

    Attributes:
        recall: the fraction of pairs exactly at the threshold that must share a filter. Closer pairs
            collide more often. The filters are calibrated to this on random pairs before each run.
        filters_per_join: the average number of filters per ball handled in one join. This bounds
            the shuffle files that exist at one time, and does not affect the result.
        part_balls: the approximate number of balls per partition of a hot filter.
        tile_balls: the approximate number of candidates per verification tile of one ball. Neither
            this nor ``part_balls`` affects the result.
    """

    cosine: float = 0.9
    recall: float = 0.99
    min_ball: int = 8
    max_ball: int = 1024
    filters_per_join: int = 10
    part_balls: int = 1024
    tile_balls: int = 64
    seed: int = 0


def group_similar_embeddings(
    embeddings: DataFrame, settings: EmbeddingDedupSettings = EmbeddingDedupSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and the ``kept`` flag for each input row.

    Two vectors are linked if their cosine similarity, in double precision, meets the threshold.
    There are no false positives. ``component_id`` is the smallest id in the connected component,
    and the vector with that id is the one kept.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite element, or
    has a null id. Vectors of different lengths are never linked to each other. Repeated rows are
    linked like any other duplicates. Rows that share an id count as duplicates of one of their
    vectors. Empty input gives empty output. Other columns are ignored.
    """
    # Upcast float32 only inside tasks, which halves the data stored and shuffled.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    valid_vector = F.when(is_valid, vector).alias("vector")
    vectors = embeddings.select(F.col("vec_id").cast("long"), valid_vector)
    distinct_vectors, id_mapping = _collapse_exact_duplicates(
        _deduplicate_by_id(vectors)
    )
    balls = stored(_build_balls(distinct_vectors, settings), "balls")
    pairs = stored(
        _flag_fully_linked_pairs(
            balls, _find_candidate_pairs(balls, settings), settings.cosine
        ),
        "ball-pairs",
    )
    verified_links = stored(
        _verify(balls, pairs.filter("NOT is_whole"), settings), "vector-links"
    )
    fully_linked = pairs.filter("is_whole")
    edges = verified_links.select("a", "b").union(fully_linked.select("host", "ball"))
    components = connected_components(edges).toDF("ball", "component")
    ball_link_counts = fully_linked.select("host", "copies").union(
        fully_linked.select("ball", "host_copies")
    )
    results = (
        balls.select("ball", F.inline(F.arrays_zip("members.id", "members.copies")))
        .join(
            verified_links.groupBy("id").agg(F.sum("links").alias("links")),
            "id",
            "left",
        )
        .join(
            ball_link_counts.groupBy("host").sum("copies").toDF("ball", "shared"),
            "ball",
            "left",
        )
        .join(components, "ball", "left")
        .selectExpr(
            "id",
            "zeroifnull(links) + zeroifnull(shared) + copies - 1 AS links",
            "nvl(component, ball) AS component",
        )
    )
    results_by_id = id_mapping.join(stored(results, "vector-groups"), "id")
    return (
        vectors.join(results_by_id, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Return one valid vector per id, with the id's number of valid rows in ``rows``."""
    valid_vectors = vectors.filter("vector IS NOT NULL")
    if (
        vectors.groupBy("vec_id")
        .count()
        .filter("count > 1 AND vec_id IS NOT NULL")
        .isEmpty()
    ):
        return valid_vectors.withColumn("rows", F.lit(1))
    return valid_vectors.groupBy("vec_id").agg(
        F.min("vector").alias("vector"), F.count("*").alias("rows")
    )


def _collapse_exact_duplicates(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors and a mapping from each ``vec_id`` to its canonical ``id``.

    Each distinct vector has its smallest ``vec_id`` as ``id`` and its row count as ``copies``.
    """
    digest = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    vectors = vectors.withColumn("digest", digest)
    distinct_vectors = vectors.groupBy("digest", "vector").agg(
        F.min("vec_id").alias("id"), F.sum("rows").alias("copies")
    )
    # Materialize so that both sides of the join are shuffled and a skewed vector can be split.
    distinct_vectors = stored(distinct_vectors, "distinct-vectors")
    id_mapping = (
        vectors.drop("vector").join(distinct_vectors, "digest").select("vec_id", "id")
    )
    return distinct_vectors.select("id", "copies", "vector"), id_mapping


def _build_balls(vectors: DataFrame, settings: EmbeddingDedupSettings) -> DataFrame:
    """Bucket vectors by nearest filter, cluster each bucket into balls and list-decode every vector."""
    n_vectors, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    dims = max(max_length or 0, 2)
    codes = build_calibrated_codes(
        n_vectors, dims, settings.cosine, settings.recall, settings.seed
    )
    hyperplanes = np.random.default_rng(settings.seed + 1).standard_normal(
        (dims, SKETCH_BITS)
    )

    def iter_normalized_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, settings.max_ball):
                rows = batch.slice(start, settings.max_ball)
                yield rows, unit(_to_scaled_matrix(rows["vector"], dims))

    def assign_nearest_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, points in iter_normalized_slices(batches):
            yield rows.append_column("home", pa.array(codes[0].nearest(points)))

    def cluster_into_balls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, points in iter_normalized_slices(batches):
            is_bucket_start = is_run_start(
                rows["home"].to_numpy(), list_lengths(rows["vector"])
            )
            leaders = _assign_leaders(points, np.flatnonzero(is_bucket_start), settings)
            order = np.argsort(leaders, kind="stable")
            sizes = np.unique(leaders, return_counts=True)[1]
            members = rows.drop_columns("home").take(order)
            yield _summarize_balls(members, points[order], sizes, codes, hyperplanes)

    member_schema = f"id long, copies long, vector {dict(vectors.dtypes)['vector']}"
    # Balls are only an optimization, so a bucket too large for one task can be split anywhere.
    return (
        vectors.mapInArrow(assign_nearest_filter, f"{member_schema}, home long")
        .hint("rebalance", "home")
        .sortWithinPartitions("home", "id")
        .mapInArrow(cluster_into_balls, _BALL_SCHEMA.format(member=member_schema))
    )


def _to_scaled_matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Return a zero-padded matrix, each row scaled by a power of two so squaring cannot overflow."""
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), dims))
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * dims, lengths)
    ] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_leaders(
    points: np.ndarray, bucket_starts: np.ndarray, settings: EmbeddingDedupSettings
) -> np.ndarray:
    """Return the index of each point's leader, the first point of its ball.

    Every member is linked to its leader, so each ball is connected.
    """
    leaders = np.arange(len(points))
    for start, end in pairwise([*bucket_starts.tolist(), len(points)]):
        remaining = np.arange(start, end)
        while len(remaining) >= settings.min_ball:
            # The margin excludes points that verification might round below the threshold.
            is_near = points[remaining] @ points[remaining[0]] > settings.cosine + 1e-9
            is_near[0] = True
            if is_near.sum() >= settings.min_ball:
                leaders[remaining[is_near]] = remaining[0]
            remaining = remaining[~is_near]
    return leaders


def _summarize_balls(
    rows: pa.RecordBatch,
    points: np.ndarray,
    sizes: np.ndarray,
    codes: list[ProductCode],
    hyperplanes: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per ball of ``sizes`` consecutive vectors. Singletons get an empty ``centre``."""
    offsets = lengths_to_offsets(sizes)
    ball_indices = parent_indices(sizes)
    centres = unit(np.add.reduceat(points, offsets[:-1]))
    min_cosines = np.minimum.reduceat(
        (points * centres[ball_indices]).sum(axis=1), offsets[:-1]
    )
    sketches = np.packbits(centres @ hyperplanes > 0, axis=1).view(np.int64)
    point_indices, filters = decode_filters(codes, points)
    order = np.lexsort((filters, ball_indices[point_indices]))
    filter_ball_indices = ball_indices[point_indices][order]
    filters = filters[order]
    is_first_occurrence = is_run_start(filter_ball_indices, filters)
    filter_offsets = lengths_to_offsets(
        np.bincount(filter_ball_indices[is_first_occurrence], minlength=len(sizes))
    )
    centre_dims = np.where(sizes > 1, list_lengths(rows["vector"])[offsets[:-1]], 0)
    centre_mask = np.arange(points.shape[1]) < centre_dims[:, None]
    return pa.record_batch(
        {
            "ball": np.minimum.reduceat(rows["id"].to_numpy(), offsets[:-1]),
            "size": sizes,
            "radius": np.arccos(np.minimum(min_cosines, 1)).astype(np.float32),
            "sketch": pa.array(list(sketches)),
            "filters": pa.ListArray.from_arrays(
                filter_offsets, filters[is_first_occurrence]
            ),
            "copies": np.add.reduceat(rows["copies"].to_numpy(), offsets[:-1]),
            "centre": pa.ListArray.from_arrays(
                lengths_to_offsets(centre_dims), centres[centre_mask]
            ),
            "members": pa.ListArray.from_arrays(offsets, rows.to_struct_array()),
        }
    )


def _find_candidate_pairs(
    balls: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Return pairs of balls that share a filter and may be linked, with the larger as ``host``."""
    sketch_columns = [
        F.col("sketch")[i].alias(f"sketch{i}") for i in range(SKETCH_WORDS)
    ]
    ball_filters = balls.select(
        "ball", "size", "radius", *sketch_columns, F.explode("filters").alias("filter")
    )
    avg_filters_per_ball = balls.agg(F.avg(F.size("filters"))).first()[0] or 1
    n_joins = max(round(avg_filters_per_ball / settings.filters_per_join), 1)
    partition_counts = ball_filters.groupBy("filter").agg(
        F.floor(F.count("*") / settings.part_balls).alias("parts")
    )
    ball_filters = ball_filters.join(
        stored(partition_counts.filter("parts > 1"), "busy-filters"), "filter", "left"
    )
    shards = (
        ball_filters.filter(F.col("filter") % n_joins == shard_index)
        for shard_index in range(n_joins)
    )
    shard_pairs = [
        stored(_pair_within_filters(shard, settings), "meetings") for shard in shards
    ]
    return reduce(DataFrame.union, shard_pairs).distinct()


def _pair_within_filters(
    ball_filters: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Self-join balls on ``filter`` and prune the pairs by the Hamming distance of their sketches.

    A hot filter is hash-partitioned and joined in tiles, one for each pair of partitions.
    """
    tiles = (
        ball_filters.withColumn("part", F.expr("pmod(xxhash64(ball), nvl(parts, 1))"))
        .withColumn("other", F.expr("explode(sequence(0, nvl(parts, 1) - 1))"))
        .withColumn(
            "tile", F.expr("least(part, other) * nvl(parts, 1) + greatest(part, other)")
        )
        .withColumn("side", F.expr("part - other"))
    )
    hamming_distance = sum(
        F.expr(f"bit_count(a.sketch{i} ^ b.sketch{i})") for i in range(SKETCH_WORDS)
    )
    max_angle = math.acos(settings.cosine) + F.col("a.radius") + F.col("b.radius")
    mismatch_prob = F.least(max_angle / math.pi, F.lit(1.0))
    max_distance = SKETCH_BITS * mismatch_prob + SKETCH_TOLERANCE * F.sqrt(
        SKETCH_BITS * mismatch_prob * (1 - mismatch_prob)
    )
    return (
        tiles.alias("a")
        .join(tiles.alias("b"), ["filter", "tile"])
        .filter("a.side + b.side = 0")
        .filter("a.size > b.size OR (a.size = b.size AND a.ball < b.ball)")
        .filter(hamming_distance <= max_distance)
        .selectExpr("a.ball AS host", "b.ball AS ball")
        .distinct()
    )


def _flag_fully_linked_pairs(
    balls: DataFrame, candidates: DataFrame, min_cosine: float
) -> DataFrame:
    """Set ``is_whole`` where the triangle inequality proves all members of two balls are linked."""
    multi_member_balls = balls.filter("size > 1").select(
        "ball", F.struct("centre", "radius", "copies")
    )
    products = F.zip_with("ours.centre", "theirs.centre", lambda x, y: x * y)
    centre_cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    max_centre_angle = (
        math.acos(min_cosine)
        - ANGLE_MARGIN
        - F.col("ours.radius")
        - F.col("theirs.radius")
    )
    return (
        candidates.join(multi_member_balls.toDF("host", "ours"), "host", "left")
        .join(multi_member_balls.toDF("ball", "theirs"), "ball", "left")
        .select(
            "host",
            "ball",
            F.coalesce(
                (max_centre_angle > 0) & (centre_cosine > F.cos(max_centre_angle)),
                F.lit(False),
            ).alias("is_whole"),
            F.col("ours.copies").alias("host_copies"),
            "theirs.copies",
        )
    )


class _Ball(NamedTuple):
    id: int
    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def read(cls, ball_id: int, members: pa.StructArray) -> _Ball:
        ids, copies, raw_vectors = members.flatten()
        vectors = _to_scaled_matrix(raw_vectors, len(raw_vectors[0]))
        norms = np.linalg.norm(vectors, axis=1)
        return cls(ball_id, ids.to_numpy(), copies.to_numpy(), vectors, norms)

    def links(self, other: _Ball, min_cosine: float) -> np.ndarray:
        """Return a boolean matrix of links between the two balls' members, excluding self-links."""
        if self.vectors.shape[1] != other.vectors.shape[1]:
            return np.zeros((len(self.ids), len(other.ids)), bool)
        cosines = self.vectors @ other.vectors.T / np.outer(self.norms, other.norms)
        return (cosines >= min_cosine) & (self.ids[:, None] != other.ids)


def _count_tile_links(
    balls: Iterator[_Ball], min_cosine: float
) -> Iterator[np.ndarray]:
    """Compare the first ball (the host) with the rest, yielding (host, ball, member, count) rows."""
    host = next(balls)

    def to_rows(ball: _Ball, link_counts: np.ndarray) -> np.ndarray:
        return np.column_stack(
            np.broadcast_arrays(host.id, ball.id, ball.ids, link_counts)
        )[link_counts > 0]

    host_link_counts = np.zeros(len(host.ids), np.int64)
    for ball in balls:
        is_linked = host.links(ball, min_cosine)
        host_link_counts += is_linked @ ball.copies
        if ball.id != host.id:
            yield to_rows(ball, host.copies @ is_linked)
    yield to_rows(host, host_link_counts)


def _verify(
    balls: DataFrame, candidates: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Count exact links within each host ball and with its candidates, streamed tile by tile."""

    def read_balls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, _Ball]]:
        for batch in batches:
            key_columns = (batch[name].to_pylist() for name in ("host", "tile", "ball"))
            for host_id, tile_id, ball_id, members in zip(
                *key_columns, batch["members"], strict=True
            ):
                yield host_id, tile_id, _Ball.read(ball_id, members.values)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            map(itemgetter(2), tile)
            for _, tile in groupby(read_balls(batches), itemgetter(0, 1))
        )
        link_rows = (
            rows for tile in tiles for rows in _count_tile_links(tile, settings.cosine)
        )
        while chunk := list(islice(link_rows, BALLS_PER_BATCH)):
            yield pa.record_batch(
                list(np.concatenate(chunk).T), ["a", "b", "id", "links"]
            )

    # Singleton balls have no internal pairs, so they need no self-comparison.
    pairs = candidates.select("host", "ball").union(
        balls.filter("size > 1").select("ball", "ball")
    )
    n_tiles = F.ceil(F.count("*") / settings.tile_balls).alias("n_tiles")
    # Materialize so that both sides of the join are shuffled and a skewed host can be split.
    tile_counts = stored(pairs.groupBy("host").agg(n_tiles), "hosts")
    return (
        pairs.join(tile_counts, "host")
        .selectExpr(
            "host", "pmod(xxhash64(ball), n_tiles) AS tile", "ball", "true AS is_guest"
        )
        .union(
            tile_counts.selectExpr(
                "host", "explode(sequence(0, n_tiles - 1))", "host", "false"
            )
        )
        .join(balls.select("ball", "members"), "ball")
        .repartition("host", "tile")
        .sortWithinPartitions("host", "tile", "is_guest")
        .mapInArrow(count_links, "a long, b long, id long, links long")
    )
