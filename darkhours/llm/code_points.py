"""Count and locate code points in UTF-8 data, eight bytes at a time and without decoding.

Implements broadword rank and select (Vigna 2008) over a bitmap marking each code point's last byte.
"""

import numpy as np

_LOW_BITS = np.uint64(0x0101010101010101)
_HIGH_BITS = np.uint64(0x8080808080808080)


class CodePointIndex:
    """An index over texts concatenated in ``data`` and delimited by the byte offsets ``bounds``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        # Any non-continuation byte (not 10xxxxxx) starts a code point; the preceding byte ends one.
        start_bits = ((~words >> 7) | (words >> 6)) & _LOW_BITS
        # Force a start at each text boundary so malformed UTF-8 cannot affect adjacent texts.
        np.bitwise_or.at(start_bits, bounds // 8, _byte_low_bit_mask(bounds))
        self._ends = (start_bits[:-1] >> 8) | (start_bits[1:] << 56)
        counts = np.bitwise_count(self._ends)
        self._before = np.cumulative_sum(counts, dtype=np.int64, include_initial=True)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Count the code points that end before each byte offset."""
        word_idx = offsets // 8
        return self._before[word_idx] + np.bitwise_count(
            self._ends[word_idx] & (_byte_low_bit_mask(offsets) - 1)
        )

    def select(self, counts: np.ndarray) -> np.ndarray:
        """Return the byte offset immediately after each given number of code points."""
        word_idx = (np.searchsorted(self._before, counts) - 1).clip(min=0)
        target_ranks = (counts - self._before[word_idx]).astype(np.uint64) * _LOW_BITS
        # The multiplication computes a per-byte prefix sum of the end markers. After the
        # subtraction, a byte's high bit stays set if its prefix sum is at least the target rank.
        reached_mask = (
            ((self._ends[word_idx] * _LOW_BITS) | _HIGH_BITS) - target_ranks
        ) & _HIGH_BITS
        return np.where(
            counts > 0, 8 * word_idx + 9 - np.bitwise_count(reached_mask), 0
        )


def _byte_low_bit_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a mask for the lowest bit of each offset's byte within its word."""
    return np.uint64(1) << (8 * (offsets % 8)).astype(np.uint64)
