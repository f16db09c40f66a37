"""Pack many small entries into binary cells, one per batch and shard, for efficient shuffling.

Shuffling 10-byte entries as individual rows takes about twice the space and ten times as long.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from darkhours.llm.support.batches import to_byte_buffer, from_byte_buffer

SHARD_ENTRIES = 3_000_000


def shard_count(spark: SparkSession, num_entries: int) -> int:
    """Return the shuffle partition count, increased if needed so each shard fits in task memory."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_entries // SHARD_ENTRIES + 1,
    )


def partition_by_hash(
    hashes: np.ndarray, shards: int, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Hash-partition each column into one binary cell per shard, and add a ``shard`` column.

    Input order is preserved within each cell.
    """
    shard_ids = ((hashes.view(np.uint64) >> 32) * np.uint64(shards)) >> 32
    shard_ids = shard_ids.astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    bounds = run_bounds(shard_ids[order])
    cells = {
        name: pack_cells(values[order], bounds) for name, values in columns.items()
    }
    return {"shard": pa.array(shard_ids[order[bounds[:-1]]], pa.int32()), **cells}


def pack_cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the entries between each pair of consecutive ``bounds`` into one binary cell."""
    entry_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    return from_byte_buffer(values.ravel(), np.asarray(bounds) * entry_bytes)


def unpack_cells(cells: pa.Array, dtype: type) -> np.ndarray:
    """Unpack binary cells into one flat array of entries."""
    return to_byte_buffer(cells)[0].view(dtype)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
