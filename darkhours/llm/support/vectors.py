"""Convert Arrow batches of vectors to NumPy arrays, filtering out invalid vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Vectors(NamedTuple):
    """The flattened ``entries`` of a batch's valid vectors. Invalid vectors have a size of 0."""

    entries: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.Array, largest: float = np.inf, length: int | None = None
    ) -> "Vectors":
        """Keep vectors with all absolute values below ``largest``, and of ``length`` if given."""
        entries = batch.flatten().to_numpy(zero_copy_only=False)
        sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
        invalid_cumsum = np.cumulative_sum(
            ~(np.abs(entries) < largest), include_initial=True
        )
        is_valid = (
            np.diff(invalid_cumsum[np.cumulative_sum(sizes, include_initial=True)]) == 0
        )
        if length is not None:
            is_valid &= sizes == length
        return cls(entries[np.repeat(is_valid, sizes)], sizes * is_valid)

    def matrix(self, length: int) -> np.ndarray:
        """Return a matrix with one row per valid vector. All must have the given ``length``."""
        return self.entries.reshape(np.count_nonzero(self.sizes), length)

    def lists(self, values: np.ndarray) -> pa.Array:
        """Convert flat values or matrix rows to a list array, with nulls for invalid vectors."""
        sizes = self.sizes if values.ndim == 1 else (self.sizes > 0) * values.shape[1]
        offsets = np.cumulative_sum(sizes, include_initial=True)
        return pa.ListArray.from_arrays(
            offsets, values.ravel(), mask=pa.array(self.sizes == 0)
        )
