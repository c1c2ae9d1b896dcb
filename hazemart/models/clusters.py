"""k-means clustering of a vector column, with multiple restarts on the full dataset.

A single random initialisation often converges to a poor local optimum. All restarts run together:
each pass over the data updates every restart, and only their centres are collected to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_RESTARTS = 64
# A restart converges when a pass reduces its sum of squared distances by less than this fraction.
TOLERANCE = 1e-4
# Round centres and costs to this precision so that results do not depend on summation order.
DECIMAL_PLACES = 10


def k_means(
    df: DataFrame, vector_col: str, width: int, k: int
) -> tuple[DataFrame, DataFrame]:
    """Group rows into ``k`` non-empty clusters, or one per distinct vector if there are fewer.

    Returns the rows with ``cluster_no`` and the ``distance`` to their cluster's mean, and the
    cluster means. ``df`` is scanned several times and should be materialised or cached.
    """
    points = df.select(
        F.col(vector_col).alias("point"), F.xxhash64(vector_col).alias("lot")
    )
    initial_centres = _init_centres(points.groupBy("point", "lot").count(), width, k)
    if not initial_centres.size:
        empty_df = df.selectExpr(
            "*", "int(NULL) AS cluster_no", "double(NULL) AS distance"
        )
        return empty_df, empty_df.select("cluster_no", vector_col)
    costs = _squared_distances(
        vector_col, _fit_best_centres(points.select("point"), initial_centres)
    )
    assigned = df.withColumn("cluster_no", costs).withColumn(
        "cluster_no",
        F.expr("int(array_position(cluster_no, array_min(cluster_no)) - 1)"),
    )
    mean = F.array(*(F.avg(F.col(vector_col)[i]) for i in range(width)))
    means = np.array(
        [row[1] for row in sorted(assigned.groupBy("cluster_no").agg(mean).collect())]
    )
    distance = F.sqrt(F.get(_squared_distances(vector_col, means), "cluster_no"))
    means_sql = (
        f"SELECT posexplode({_centres_to_sql(means)}) AS (cluster_no, {vector_col})"
    )
    return assigned.withColumn("distance", distance), df.sparkSession.sql(means_sql)


def _init_centres(distinct_points: DataFrame, width: int, k: int) -> np.ndarray:
    """Return the k-means++ initial centres, indexed by restart, cluster and coordinate.

    Each new centre is chosen by weighted sampling: it minimises an exponential variate divided by
    its weight, the row count times the squared distance to the nearest existing centre. The
    variates are derived from hashes of the vectors, so the result does not depend on partitioning.
    """
    centres = np.empty((N_RESTARTS, 0, width))
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=(k, N_RESTARTS), dtype=np.uint64)
        | 1
    )

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _batch_to_matrix(batch)
            hashes = batch["lot"].to_numpy().view(np.uint64)
            batch_candidates = []
            for restart, restart_centres in enumerate(centres):
                min_sq_dist = (
                    _squared_distance_matrix(points, restart_centres).min(axis=0)
                    if len(restart_centres)
                    else 1
                )
                exp_variates = -np.log(
                    ((hashes * multipliers[len(restart_centres), restart] >> 12) + 0.5)
                    / 2**52
                )
                scores = batch["count"].to_numpy() * min_sq_dist / exp_variates
                batch_candidates.append(
                    (restart, scores.max(), points[scores.argmax()])
                )
            yield pa.record_batch(
                list(zip(*batch_candidates, strict=True)), ["restart", "speed", "point"]
            )

    for _ in range(k):
        candidates = distinct_points.mapInArrow(
            sample_candidates, "restart long, speed double, point array<double>"
        )
        best_candidates = (
            candidates.filter("speed > 0")
            .groupBy("restart")
            .agg(F.max_by("point", "speed"))
        )
        if not (new_centres := sorted(best_candidates.collect())):
            break
        centres = np.concatenate(
            [centres, [[point] for _, point in new_centres]], axis=1
        )
    return centres


def _fit_best_centres(points: DataFrame, initial_centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until every restart converges, and return the lowest-cost centres."""
    best_centres = initial_centres.copy()
    costs = np.full(len(initial_centres), np.inf)
    active = np.arange(len(initial_centres))
    centres = initial_centres
    while len(active):
        totals = _cluster_totals(points, centres)
        # Each initial centre is nearest to itself, so only a later pass can empty a cluster.
        # Such a restart stops and keeps its previous centres.
        all_nonempty = totals[:, :, 0].all(axis=1)
        active = active[all_nonempty]
        centres = centres[all_nonempty]
        totals = totals[all_nonempty]
        sizes = totals[:, :, :1]
        best_centres[active], costs[active] = centres, totals[:, :, 1].sum(axis=1)
        means = totals[:, :, 2:] / sizes
        cost_reductions = (sizes * (means - centres) ** 2).sum(axis=(1, 2))
        means = means.round(DECIMAL_PLACES)
        is_improving = (cost_reductions > TOLERANCE * costs[active]) & (
            means != centres
        ).any(axis=(1, 2))
        active = active[is_improving]
        centres = means[is_improving]
    return best_centres[np.argmax(costs <= costs.min() * (1 + 10.0**-DECIMAL_PLACES))]


def _cluster_totals(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return the size, cost and coordinate sums for each restart and cluster."""
    n_restarts, k, width = centres.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_restarts, k, width + 2))
        for batch in batches:
            matrix = _batch_to_matrix(batch)
            for restart_totals, restart_centres in zip(totals, centres, strict=True):
                costs = _squared_distance_matrix(matrix, restart_centres)
                terms = np.column_stack(
                    [np.ones(len(matrix)), costs.min(axis=0), matrix]
                )
                restart_totals += np.eye(k)[:, costs.argmin(axis=0)] @ terms
        yield pa.record_batch(
            {"place": np.arange(totals.size), "total": totals.ravel()}
        )

    sums = (
        points.mapInArrow(aggregate_partition, "place long, total double")
        .groupBy("place")
        .sum("total")
    )
    return (
        sums.toArrow().sort_by("place")[1].to_numpy().reshape(n_restarts, k, width + 2)
    )


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _squared_distance_matrix(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.array([((points - centre) ** 2).sum(axis=1) for centre in centres])


def _squared_distances(vector_col: str, centres: np.ndarray) -> Column:
    squares_sql = f"zip_with({vector_col}, centre, (a, b) -> (a - b) * (a - b))"
    sum_sql = f"aggregate({squares_sql}, 0D, (total, square) -> total + square)"
    return F.expr(f"transform({_centres_to_sql(centres)}, centre -> {sum_sql})")


def _centres_to_sql(centres: np.ndarray) -> str:
    arrays = [
        f"array({', '.join(f'{x}D' for x in centre)})" for centre in centres.tolist()
    ]
    return f"array({', '.join(arrays)})"
