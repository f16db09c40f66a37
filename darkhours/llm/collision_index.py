"""Approximate nearest-neighbour search by collision counting, within one shard of vectors.

Implements query-aware LSH (Huang et al., VLDB 2015). A vector at distance ``r`` falls within
``WINDOW_FACTOR * r`` of the query on a known fraction of random projections. Widening the windows
replaces rehashing with wider buckets (virtual rehashing).

In high dimensions a window covers most of its sorted array, so scanning it would cost more than
brute force. Each array is therefore split into strips, each with a prefix bitset of all preceding
rows. A window, rounded outward to strip boundaries, is the difference of two prefix bitsets.
"""

import math

import numpy as np

from darkhours.llm.bit_counts import (
    BitPlanes,
    rows_reaching_threshold,
    count_memberships,
    top_rows_by_count,
    members,
)

WINDOW_FACTOR = 1.4
GROWTH_FACTOR = 4.0
NUM_STRIPS = 64

# Number of candidates to verify per requested neighbour in each round of window expansion.
_TOP_CANDIDATE_FACTOR = 3
_TRIAL_DIRECTIONS = 4096


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to the query."""
    return np.sqrt(np.square(vectors - query).sum(axis=1))


class CollisionIndex:
    """An LSH index with one sorted array per random projection of the vectors.

    The collision threshold is calibrated so that a vector at the k-th neighbour's distance is
    verified with probability ``recall``. Closer vectors are verified with higher probability.
    """

    def __init__(
        self, vectors: np.ndarray, num_projections: int, recall: float, seed: int
    ):
        self._vectors, num_vectors = vectors, len(vectors)
        self._axes, self._threshold = _build_hash_family(
            vectors.shape[1], num_projections, recall, seed
        )
        projected = self._axes @ vectors.T
        order = np.argsort(projected, axis=1)
        strip_bounds = (
            np.linspace(0, num_vectors, min(NUM_STRIPS, num_vectors) + 1)
            .round()
            .astype(int)
        )
        self._firsts = np.take_along_axis(
            projected, order[:, strip_bounds[:-1]], axis=1
        )
        self._lasts = np.take_along_axis(
            projected, order[:, strip_bounds[1:] - 1], axis=1
        )
        self._before = _build_prefix_bitsets(order, strip_bounds)

    def search(
        self, queries: np.ndarray, k: int, max_distances: np.ndarray | float = np.inf
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and exact distances of each query's verified candidates.

        A query's windows expand until the vectors with the most collisions give an upper bound on
        the distance to its ``k``-th neighbour. The windows are then set to that bound, and every
        vector that meets the collision threshold is verified. A finite value in ``max_distances``
        gives the largest distance of interest and skips the expansion.
        """
        centres = queries @ self._axes.T
        verified = _VerifiedCandidates(self._vectors, queries)
        # Allow for rounding error: even an exact copy of the query projects slightly differently.
        min_radii = np.maximum(1e-9 * np.abs(centres).max(axis=1), np.finfo(float).tiny)
        upper_bounds = np.maximum(max_distances, min_radii)
        radii = np.maximum(self._first_radii(centres), min_radii)
        active = np.flatnonzero(np.isinf(upper_bounds) & (len(self._vectors) > k))
        while len(active):
            collision_counts = self._collisions(centres[active], radii[active])
            verified.add(
                active, top_rows_by_count(collision_counts, _TOP_CANDIDATE_FACTOR * k)
            )
            upper_bounds[active] = np.maximum(
                [verified.kth(query_idx, k) for query_idx in active], min_radii[active]
            )
            active = active[radii[active] < upper_bounds[active] / 2]
            radii[active] = np.minimum(
                GROWTH_FACTOR * radii[active], upper_bounds[active]
            )
        candidates = rows_reaching_threshold(
            self._collisions(centres, upper_bounds), self._threshold
        )
        verified.add(np.arange(len(queries)), candidates)
        return list(zip(verified.rows, verified.scores, strict=True))

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> BitPlanes:
        """For each query, count how many of its windows contain each vector."""
        lows = _search_projections(
            self._lasts, centres - WINDOW_FACTOR * radii[:, None], "left"
        )
        highs = _search_projections(
            self._firsts, centres + WINDOW_FACTOR * radii[:, None], "right"
        )
        is_unbounded = ~np.isfinite(radii)
        lows[:, is_unbounded], highs[:, is_unbounded] = 0, self._firsts.shape[1]
        windows = zip(self._before, lows, highs, strict=True)
        return count_memberships(
            bitsets.take(high, 0) ^ bitsets.take(low, 0)
            for bitsets, low, high in windows
        )

    def _first_radii(self, centres: np.ndarray) -> np.ndarray:
        """Estimate initial radii whose windows cover about 1/16 of the vectors at any data scale."""
        num_strips = self._firsts.shape[1]
        step = NUM_STRIPS // 32
        positions = _search_projections(self._firsts, centres, "left")
        nearby_strips = np.where(
            positions + step < num_strips, positions + step, positions - step
        ).clip(0, num_strips - 1)
        gaps = np.abs(
            np.take_along_axis(self._firsts, nearby_strips, axis=1).T - centres
        )
        median_range = np.median(self._lasts[:, -1] - self._firsts[:, 0])
        return np.maximum(np.median(gaps, axis=1) / WINDOW_FACTOR, median_range * 1e-6)


class _VerifiedCandidates:
    """Tracks each query's verified candidates (``rows``) and their exact distances (``scores``)."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray):
        self._vectors, self._queries = vectors, queries
        self._seen = np.zeros((len(queries), math.ceil(len(vectors) / 64)), np.uint64)
        self.rows = [np.empty(0, np.intp)] * len(queries)
        self.scores = [np.empty(0)] * len(queries)

    def add(self, query_indices: np.ndarray, bitsets: np.ndarray) -> None:
        for query_idx, new_rows in zip(
            query_indices,
            map(members, bitsets & ~self._seen[query_indices]),
            strict=True,
        ):
            distances = euclidean_distances(
                self._vectors.take(new_rows, 0), self._queries[query_idx]
            )
            self.rows[query_idx] = np.concatenate([self.rows[query_idx], new_rows])
            self.scores[query_idx] = np.concatenate([self.scores[query_idx], distances])
        self._seen[query_indices] |= bitsets

    def kth(self, query_idx: int, k: int) -> float:
        return (
            np.partition(self.scores[query_idx], k - 1)[k - 1]
            if len(self.scores[query_idx]) >= k
            else np.inf
        )


def _build_hash_family(
    dim: int, num_projections: int, recall: float, seed: int
) -> tuple[np.ndarray, int]:
    """Return random axes and the collision threshold met by a ``recall`` fraction of directions.

    The axes are drawn in orthogonal blocks, so a smaller projected distance on one axis is offset
    by a larger one on another. Collision counts therefore have lower variance than with independent
    axes, and fewer false positives meet the threshold.
    """
    rng = np.random.default_rng(seed)
    block_size = min(dim, num_projections)
    bases = np.linalg.qr(
        rng.standard_normal((math.ceil(num_projections / block_size), dim, block_size))
    ).Q
    axes = math.sqrt(dim) * np.hstack(bases).T[:num_projections]
    trials = rng.standard_normal((_TRIAL_DIRECTIONS, dim))
    in_window = np.abs(trials @ axes.T) <= WINDOW_FACTOR * np.linalg.norm(
        trials, axis=1, keepdims=True
    )
    return axes, max(
        int(np.quantile(in_window.sum(axis=1), 1 - recall, method="lower")), 1
    )


def _build_prefix_bitsets(order: np.ndarray, strip_bounds: np.ndarray) -> np.ndarray:
    """For each sorted array, build a bitset of the rows preceding each strip boundary."""
    num_projections, num_vectors = order.shape
    bitsets = np.zeros(
        (num_projections, len(strip_bounds), math.ceil(num_vectors / 64)), np.uint64
    )
    strip_offsets = np.repeat(
        np.arange(1, len(strip_bounds)) * bitsets.shape[2], np.diff(strip_bounds)
    )
    for projection_bitsets, rows in zip(bitsets, order, strict=True):
        bits = np.uint64(1) << (rows & 63).astype(np.uint64)
        np.add.at(projection_bitsets.reshape(-1), strip_offsets + (rows >> 6), bits)
    return np.cumsum(bitsets, axis=1, out=bitsets)


def _search_projections(
    sorted_arrays: np.ndarray, values: np.ndarray, side: str
) -> np.ndarray:
    """Return the insertion index of each query's projected value in each projection's sorted array."""
    pairs = zip(sorted_arrays, values.T, strict=True)
    return np.stack([array.searchsorted(column, side) for array, column in pairs])
