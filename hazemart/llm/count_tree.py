"""An R-tree over count vectors, used to run a set similarity join within one page of sets.

Each set's tokens are hashed into buckets, and the per-bucket counts form its count vector. The sum
of the element-wise minima of two vectors is an upper bound on the overlap of their sets. The same
bound holds between a set and any set inside a bounding box
(Zhang and others, "A transformation-based framework for KNN set similarity search", 2020).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd

from hazemart.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

FANOUT = 16
# More hash buckets (groups) give tighter overlap bounds, but cost more per bounding box.
TOKENS_PER_GROUP = 2
MIN_GROUPS, MAX_GROUPS = 32, 512


def build_count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a matrix of token counts with one row per set and one column per hash bucket."""
    n_buckets = int(
        np.clip(np.median(sizes) / TOKENS_PER_GROUP, MIN_GROUPS, MAX_GROUPS)
    )
    flat_indices = parent_indices(sizes) * n_buckets + (
        tokens % np.uint64(n_buckets)
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_buckets)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(
        len(sizes), n_buckets
    )


class CountTree:
    """A bulk-loaded R-tree whose nodes store their upper corner and their min and max set size."""

    def __init__(self, points: np.ndarray, members: np.ndarray) -> None:
        """Build the index over the rows of ``points`` selected by ``members``."""
        sizes = points.sum(axis=1, dtype=np.int64)
        self._members = _bulk_load_order(
            np.column_stack([sizes, points]).astype(np.float32), members
        )
        self._levels = [
            (points[self._members], sizes[self._members], sizes[self._members])
        ]
        while len(self._levels[-1][0]) > FANOUT:
            upper_corners, min_sizes, max_sizes = self._levels[-1]
            node_starts = np.arange(0, len(upper_corners), FANOUT)
            self._levels.append(
                (
                    np.maximum.reduceat(upper_corners, node_starts),
                    np.minimum.reduceat(min_sizes, node_starts),
                    np.maximum.reduceat(max_sizes, node_starts),
                )
            )

    def search(
        self, query: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return the members in ``mask`` that may be similar to ``query``, best candidates first."""
        query_size = int(query.sum())
        nodes = np.arange(len(self._levels[-1][0]))
        for level in range(len(self._levels) - 1, 0, -1):
            parents = nodes[
                is_similar(*self._best_case(level, nodes, query, query_size), threshold)
            ]
            nodes = (parents[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(self._levels[level - 1][0])]
        nodes = nodes[mask[self._members[nodes]]]
        overlap, union = self._best_case(0, nodes, query, query_size)
        is_candidate = is_similar(overlap, union, threshold)
        return self._members[
            nodes[is_candidate][np.argsort((union - overlap)[is_candidate])]
        ]

    def _best_case(
        self, level: int, nodes: np.ndarray, query: np.ndarray, query_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per node, the largest possible overlap and smallest possible union with ``query``."""
        upper_corners, min_sizes, max_sizes = self._levels[level]
        overlap_bound = np.minimum(upper_corners[nodes], query).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(overlap_bound, max_sizes[nodes])
        return overlap, query_size + np.maximum(min_sizes[nodes] - overlap, 0)


def is_similar(
    overlap: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity meets the threshold, using exact arithmetic."""
    return overlap * threshold.denominator >= union * threshold.numerator


def union_similar_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    probes: np.ndarray,
    indexed: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Merge each set in ``probes`` with its similar sets in ``indexed`` and return the new labels.

    Sets that already share a label are skipped, so n near-duplicates take about n comparisons.
    """
    sizes = np.diff(offsets)
    points = build_count_vectors(tokens, sizes)
    tree = CountTree(points, indexed)
    token_ids, unique_tokens = pd.factorize(tokens)
    in_probe = np.zeros(len(unique_tokens), bool)
    labels = labels.copy()
    for probe in probes:
        has_other_label = labels != labels[probe]
        if not has_other_label.any():
            break
        candidates = tree.search(points[probe], threshold, has_other_label)
        batch_size = 4
        probe_token_ids = token_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_token_ids] = True
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            hits = in_probe[token_ids[concat_ranges(offsets[batch], sizes[batch])]]
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            matches = batch[
                is_similar(overlap, sizes[probe] + sizes[batch] - overlap, threshold)
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                candidates = candidates[labels[candidates] != labels[probe]]
        in_probe[probe_token_ids] = False
    return labels


def _bulk_load_order(coordinates: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Make each node's points contiguous by splitting recursively on the highest-variance axis."""
    if len(members) <= FANOUT:
        return members
    member_coords = coordinates[members]
    members = members[
        np.argsort(member_coords[:, member_coords.var(axis=0).argmax()], kind="stable")
    ]
    split_index = 1 << ((len(members) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(coordinates, part)
            for part in np.split(members, [split_index])
        ]
    )
