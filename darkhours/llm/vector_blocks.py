"""Compact vector storage for jobs that make multiple passes over the data.

Each row holds a block of equal-length vectors, stored as offsets from a shared ``base`` in the
narrowest lossless dtype. Quantized embeddings take one byte per entry, single-precision ones four.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.llm.support.cells import pack_cells
from darkhours.llm.support.vectors import Vectors

# Keep blocks small: Spark reads 4,096 Parquet rows at a time, regardless of row size.
_BLOCK_BYTES = 8 << 10

# Target matrix size: large enough to multiply efficiently, small enough to fit in the CPU cache.
_MATRIX_ENTRIES = 1 << 16


def to_vector_blocks(vectors: DataFrame, column: str, largest: float) -> DataFrame:
    """Encode vectors into blocks of ``n`` vectors of the same ``size``.

    Only vectors with all absolute values below ``largest`` are included.
    """
    vector_df = vectors.select(F.col(column).cast("array<double>").alias("vector"))
    schema = "size long, base double, dtype string, n long, offsets binary"
    return vector_df.mapInArrow(partial(_blocks, largest=largest), schema)


def decode_block(block: dict) -> np.ndarray:
    """Losslessly decode a block into its original vectors."""
    offsets = np.frombuffer(block["offsets"], block["dtype"]).reshape(block["n"], -1)
    return np.add(offsets, block["base"], dtype=np.float64)


def iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Decode blocks of equal-length vectors and yield them as matrices, a few blocks at a time."""
    decoded_blocks, num_entries = [], 0
    for block in (block for batch in batches for block in batch.to_pylist()):
        decoded_blocks.append(decode_block(block))
        num_entries += decoded_blocks[-1].size
        if num_entries >= _MATRIX_ENTRIES:
            yield np.concatenate(decoded_blocks)
            decoded_blocks, num_entries = [], 0
    if decoded_blocks:
        yield np.concatenate(decoded_blocks)


def _blocks(
    batches: Iterator[pa.RecordBatch], largest: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries, sizes = Vectors.of(batch["vector"], largest)
        for size in np.unique(sizes[sizes > 0]).tolist():
            base, offsets = _downcast_losslessly(
                entries[np.repeat(sizes == size, sizes)].reshape(-1, size)
            )
            vectors_per_block = max(_BLOCK_BYTES // offsets[0].nbytes, 1)
            bounds = np.append(
                np.arange(0, len(offsets), vectors_per_block), len(offsets)
            )
            metadata = {"size": size, "base": base, "dtype": offsets.dtype.str}
            columns = {
                name: pa.repeat(value, len(bounds) - 1)
                for name, value in metadata.items()
            }
            yield pa.record_batch(
                dict(columns, n=np.diff(bounds), offsets=pack_cells(offsets, bounds))
            )


def _downcast_losslessly(rows: np.ndarray) -> tuple[float, np.ndarray]:
    min_value = float(rows.min())
    for base, dtype in ((min_value, "<u1"), (min_value, "<u2"), (0.0, "<f4")):
        with np.errstate(over="ignore", invalid="ignore"):
            offsets = (rows - base).astype(dtype)
        if np.array_equal(np.add(offsets, base, dtype=np.float64), rows):
            return base, offsets
    return 0.0, rows
