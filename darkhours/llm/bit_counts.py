"""Counting over row bitsets, packed 64 rows per word.

Counts are bit-sliced (O'Neil and Quass 1997): plane ``i`` holds bit ``i`` of every row's count. The
last axis indexes words, and any leading axes index independent counts, such as one per query.
"""

from collections.abc import Iterable

import numpy as np

BitPlanes = list[np.ndarray]


def count_memberships(bitsets: Iterable[np.ndarray]) -> BitPlanes:
    """Count the bitsets containing each row, using carry-save adders at five operations per bitset."""
    levels: list[list[np.ndarray]] = []

    def accumulate(bits: np.ndarray, level: int) -> None:
        if level == len(levels):
            levels.append([np.zeros_like(bits)])
        if len(levels[level]) == 1:
            levels[level].append(bits)
            return
        total, pending = levels[level]
        partial_sum = total ^ pending
        levels[level] = [partial_sum ^ bits]
        accumulate((total & pending) | (partial_sum & bits), level + 1)

    for bits in bitsets:
        accumulate(bits, 0)
    planes, carry = [], np.uint64(0)
    for total, *rest in levels:
        pending = rest[0] if rest else np.uint64(0)
        partial_sum = total ^ pending
        planes.append(partial_sum ^ carry)
        carry = (total & pending) | (partial_sum & carry)
    return [*planes, carry]


def rows_reaching_threshold(planes: BitPlanes, threshold: int) -> np.ndarray:
    """Return a bitset of the rows whose count is at least ``threshold``, which must be positive."""
    mask = ~np.zeros_like(planes[0])
    for level, plane in enumerate(planes):
        mask = mask & plane if threshold >> level & 1 else mask | plane
    return np.zeros_like(mask) if threshold >> len(planes) else mask


def top_rows_by_count(planes: BitPlanes, k: int) -> np.ndarray:
    """Return a bitset of the ``k`` rows with the highest positive counts, including ties."""
    selected = np.zeros_like(planes[0])
    tied = rows_reaching_threshold(planes, 1)
    for plane in reversed(planes):
        candidates = selected | (tied & plane)
        has_k_rows = np.bitwise_count(candidates).sum(axis=-1, keepdims=True) >= k
        selected = np.where(has_k_rows, selected, candidates)
        tied = tied & np.where(has_k_rows, plane, ~plane)
    return selected | tied


def members(bits: np.ndarray) -> np.ndarray:
    """Return the row indices in a single bitset, in ascending order."""
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool).nonzero()[0]
