"""Locality-sensitive spherical-cap filters whose directions come from a random product code.

A vector passes a filter if its cosine similarity with the filter's direction exceeds a threshold.
A direction consists of one random codeword per block of coordinates, so the filters that a vector
passes can be listed without scanning the rest (Becker, Ducas, Gama and Laarhoven, "New directions
in nearest neighbor searching with applications to lattice sieving", 2016). Directions in the same
code share codewords and are therefore correlated, which is why several small codes give better
recall than one large code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from hazemart.llm.arrays import parent_indices, concat_ranges

MAX_BLOCK_WORDS = 256
MIN_BLOCK_DIMS = 8
# Target number of uniformly distributed vectors per cap, and a cap's maximum share of the sphere.
VECTORS_PER_CAP, MAX_CAP_SHARE = 8, 0.01
# Average number of filters that a vector passes per code.
PASSES_PER_CODE = 2
CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class ProductCode:
    """A set of spherical-cap filters defined by one product code.

    Attributes:
        words: codewords, indexed by block, coordinate and codeword. Summing one codeword from each
            block gives a unit direction.
        limit: cosine threshold above which a vector lies in a direction's cap.
    """

    words: np.ndarray
    limit: float

    @classmethod
    def random(
        cls, dims: int, cap_share: float, per_vector: float, seed: int
    ) -> ProductCode:
        """Generate a random code whose caps each cover ``cap_share`` of the sphere.

        A vector passes about ``per_vector`` filters on average.
        """
        n_filters = per_vector / cap_share
        n_blocks = max(2, math.ceil(math.log(n_filters, MAX_BLOCK_WORDS)))
        block_dims = max(MIN_BLOCK_DIMS, math.ceil(dims / n_blocks))
        rng = np.random.default_rng(seed)
        shape = n_blocks, math.ceil(n_filters ** (1 / n_blocks)), block_dims
        codewords = unit(rng.standard_normal(shape)).swapaxes(1, 2) / math.sqrt(
            n_blocks
        )
        # A random rotation makes the blocks independent of the data's coordinate system.
        padded_dims = n_blocks * block_dims
        rotation, _ = np.linalg.qr(rng.standard_normal((padded_dims, padded_dims)))
        blocks = rotation[:dims].reshape(dims, n_blocks, block_dims).swapaxes(0, 1)
        return cls(blocks @ codewords, _cap_cosine_threshold(cap_share, padded_dims))

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the filter whose direction is closest to each unit vector."""
        n_blocks, _, n_codewords = self.words.shape
        return np.ravel_multi_index(
            (vectors @ self.words).argmax(axis=2), [n_codewords] * n_blocks
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row index and filter id for every filter a unit vector passes.

        Partial directions are extended block by block, using only codewords that would still exceed
        the threshold with the best codewords of the remaining blocks. This prunes every branch that
        cannot lead to a match.
        """
        scores = vectors @ self.words
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.limit
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        filter_ids = np.zeros_like(rows)
        n_codewords = scores.shape[2]
        for losses in max_scores[:, :, None] - scores:
            codeword_order = np.argsort(losses, axis=1)
            losses = np.take_along_axis(losses, codeword_order, axis=1)
            # Losses and slack are below 4, so offsetting rows by 4 lets one search cover them all.
            offset_losses = losses + 4 * np.arange(len(vectors))[:, None]
            counts = (
                np.searchsorted(offset_losses.ravel(), slack + 4 * rows, "right")
                - rows * n_codewords
            )
            parent_idx = parent_indices(counts)
            selected_idx = concat_ranges(rows * n_codewords, counts)
            rows = rows[parent_idx]
            filter_ids = (
                filter_ids[parent_idx] * n_codewords
                + codeword_order.ravel()[selected_idx]
            )
            slack = np.maximum(slack[parent_idx] - losses.ravel()[selected_idx], 0)
        return rows, filter_ids

    def share_a_filter(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of unit vectors passes at least one common filter."""
        left_matches, right_matches = (
            self.decode(vectors) for vectors in (left, right)
        )
        rows, filter_ids = np.concatenate([left_matches, right_matches], axis=1)
        order = np.lexsort((rows, filter_ids))
        rows, filter_ids = rows[order], filter_ids[order]
        is_collision = (rows[1:] == rows[:-1]) & (filter_ids[1:] == filter_ids[:-1])
        return np.bincount(rows[1:][is_collision], minlength=len(left)) > 0


def build_calibrated_codes(
    n_vectors: int, dims: int, cosine: float, recall: float, seed: int
) -> list[ProductCode]:
    """Build enough independent codes to reach ``recall`` for pairs with similarity ``cosine``.

    A pair is found if it shares a filter. Each code's collision probability is estimated on random
    pairs, which are representative of any pair because the code is randomly rotated.
    """
    rng = np.random.default_rng(seed)
    cap_share = min(VECTORS_PER_CAP / max(n_vectors, 1), MAX_CAP_SHARE)
    left, noise = unit(rng.standard_normal((2, CALIBRATION_PAIRS, dims)))
    orthogonal = unit(noise - left * (left * noise).sum(axis=1, keepdims=True))
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    codes, miss_probability = [], 1.0
    while miss_probability > 1 - recall:
        code = ProductCode.random(dims, cap_share, PASSES_PER_CODE, rng.integers(2**63))
        codes.append(code)
        miss_probability *= 1 - code.share_a_filter(left, right).mean()
    return codes


def decode_filters(
    codes: list[ProductCode], vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run :meth:`ProductCode.decode` for every code, making filter ids unique across codes."""
    rows, filter_ids = zip(*(code.decode(vectors) for code in codes), strict=True)
    global_ids = [
        local_ids * len(codes) + code_idx
        for code_idx, local_ids in enumerate(filter_ids)
    ]
    return np.concatenate(rows), np.concatenate(global_ids)


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors along the last axis."""
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cap_cosine_threshold(cap_share: float, dims: int) -> float:
    """Return the cosine threshold of a cap that covers ``cap_share`` of the sphere."""
    cosines = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum((1 - cosines**2) ** ((dims - 3) / 2))
    return float(np.interp(cap_share * cumulative_area[-1], cumulative_area, cosines))
