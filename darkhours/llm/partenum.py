"""Shingling, PartEnum signatures and exact Jaccard comparison within a tile.

PartEnum is from Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006). The
shingle hash space is split into partitions of three cells each. A signature hashes a set's contents
in two cells of a partition. One differing shingle changes a signature, but it takes two to change
all three in a partition, so with enough partitions similar sets must share a signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from darkhours.llm.support.batches import Words, rolling_hashes, mix64

_NUM_CELLS = 3
_PARTITION_HEADROOM = 1.2
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over ``width``-word shingles; texts are similar at or above ``threshold``.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``width`` words forms a single shingle, and a text without words matches nothing. Shingles are
    compared by 64-bit hash, and the threshold is checked with integer arithmetic.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingle_hashes = rolling_hashes(word_hashes, self.width)
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start < self.width:
                sets.append(
                    rolling_hashes(word_hashes[start:stop], max(stop - start, 1))
                )
            else:
                ordered = np.sort(shingle_hashes[start : stop - self.width + 1])
                sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        return sets

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``n_shingles`` and ``signatures``. Similar texts share a signature.

        Set sizes are bucketed into power-of-two bands, each with its own partitioning. A set gets
        signatures for its own band and for every band that could hold a larger similar set.
        """
        numerator, denominator = self.ratio
        sets, signatures = self.shingle_sets(texts), []
        for shingles in sets:
            size = len(shingles)
            band_signatures = [np.empty(0, np.int64)]
            max_size = size * denominator // numerator
            bands = (
                range((size - 1).bit_length(), (max_size - 1).bit_length() + 1)
                if size
                else ()
            )
            for band in bands:
                max_differences = 2**band * (denominator - numerator) // numerator
                num_partitions = math.ceil(
                    _PARTITION_HEADROOM * (max_differences + 1) / 2
                )
                band_signatures.append(
                    _signatures(shingles, band, num_partitions, max_size - size)
                )
            signatures.append(np.concatenate(band_signatures))
        fields = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(signatures, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "signatures"])

    def compare(self, texts: pa.Array) -> np.ndarray:
        """Return pairwise Jaccard scores for a small batch of texts, each with at least one word.

        The diagonal and scores below the threshold are set to 0.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        intersection = _intersection_sizes(sets)
        union = sizes[:, None] + sizes - intersection
        numerator, denominator = self.ratio
        scores = np.where(
            denominator * intersection >= numerator * union, intersection / union, 0.0
        )
        np.fill_diagonal(scores, 0.0)
        return scores


def _signatures(
    shingles: np.ndarray, band: int, num_partitions: int, max_differences: int
) -> np.ndarray:
    """Return the shortest signature prefix that tolerates ``max_differences`` differing shingles.

    All sets use the same global ordering, so the first signature shared by two similar sets is in
    both prefixes. Signatures covering the most shingles sort first, which excludes the empty and
    nearly empty ones that unrelated sets have in common.
    """
    cells = np.arange(num_partitions * _NUM_CELLS, dtype=np.uint64)
    edges = np.append(
        shingles.searchsorted(cells * np.uint64(2**64 // len(cells))), len(shingles)
    )

    def sum_other_cells(prefix_sums: np.ndarray) -> np.ndarray:
        cell_sums = (prefix_sums[1:] - prefix_sums[:-1]).reshape(
            num_partitions, _NUM_CELLS
        )
        return (cell_sums.sum(axis=1, keepdims=True) - cell_sums).ravel()

    hash_sums = sum_other_cells(
        np.cumulative_sum(shingles, include_initial=True)[edges]
    )
    signatures = (hash_sums + mix64(cells + np.uint64((band + 1) << 48))).view(np.int64)
    order = np.lexsort((signatures, -sum_other_cells(edges)))
    ranks = np.argsort(order).reshape(num_partitions, _NUM_CELLS)
    # A partition's first and last signatures each let the prefix tolerate one more difference.
    cutoffs = np.sort(np.concatenate([ranks.min(axis=1), ranks.max(axis=1)]))
    return signatures[order[: cutoffs[max_differences] + 1]]


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    shingle_ids = (np.cumsum(equals_next & ~equals_prev) - 1)[equals_prev | equals_next]
    set_ids = set_ids[equals_prev | equals_next]

    counts = np.zeros((len(sets), len(sets)), np.int64)
    splits = np.flatnonzero(np.diff(shingle_ids // _COLUMN_BATCH_SIZE)) + 1
    for rows, columns in zip(
        np.split(set_ids, splits), np.split(shingle_ids, splits), strict=True
    ):
        incidence = np.zeros((len(sets), _COLUMN_BATCH_SIZE), np.float32)
        incidence[rows, columns % _COLUMN_BATCH_SIZE] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
