"""Packing documents into training sequences by best-fit decreasing.

The method is from Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Only
documents longer than the context window are split. Pieces are assigned, longest first, to the open
sequence with the smallest remaining capacity that fits them.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.llm.support.expressions import record
from darkhours.llm.support.tables import workspace
from darkhours.llm.tokens import ID_BYTES


def split_into_pieces(tokenized: DataFrame, window: int) -> DataFrame:
    """Split each document's ``ids`` into full windows and a remainder.

    Returns ``doc_id``, ``start`` (the token offset), ``length``, ``ids`` and ``doc_tokens``. Each
    row is treated as a document regardless of its id, and rows without tokens produce no pieces.
    Empty input gives empty output, and other columns are ignored.
    """
    doc_tokens = (F.length("ids") / ID_BYTES).cast("bigint")

    def build_piece(start: Column) -> Column:
        ids = F.substring("ids", (start * ID_BYTES + 1).cast("int"), window * ID_BYTES)
        length = F.least(doc_tokens - start, F.lit(window))
        return record(start=start, length=length, ids=ids, doc_tokens=doc_tokens)

    starts = F.when(doc_tokens > 0, F.sequence(F.lit(0), doc_tokens - 1, F.lit(window)))
    return tokenized.select("doc_id", F.inline(F.transform(starts, build_piece)))


def pack_pieces(
    pieces: DataFrame, window: int, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps within a sequence.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, and each shard is packed by
    one task that reads lengths but no token ids. Sequence ids are unique but not consecutive. Ties
    in length are broken by ``doc_id`` and ``start``; pieces are not deduplicated. Other columns are
    preserved, but the two output columns are overwritten. Empty input gives empty output.
    """
    row_id = F.monotonically_increasing_id().alias("n")
    with workspace(pieces.sparkSession) as persist:
        numbered = persist(
            pieces.select(F.struct("*").alias("piece"), row_id), "pieces"
        )
    num_shards = math.ceil(max(numbered.count(), 1) / shard_pieces)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "n")]
        shard = shard.sort_by([("length", "descending"), *tie_breakers])
        assignments = best_fit(shard["length"].to_numpy().tolist(), window)
        sequence_ids, offsets = np.array(list(assignments), np.int64).T
        columns = [shard["n"], sequence_ids * num_shards + key[0].as_py(), offsets]
        return pa.table(columns, ["n", "sequence_id", "offset"])

    shard_id = F.pmod(F.xxhash64("n"), F.lit(num_shards)).alias("shard")
    lengths = numbered.select(
        shard_id, "n", "piece.doc_id", "piece.start", "piece.length"
    )
    plan = lengths.groupBy("shard").applyInArrow(
        pack_shard, "n long, sequence_id long, offset long"
    )
    packed_piece = F.col("piece").withField("sequence_id", F.col("sequence_id"))
    packed_piece = packed_piece.withField("offset", F.col("offset")).alias("piece")
    return (
        numbered.join(plan.hint("shuffle_hash"), "n")
        .select(packed_piece)
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id``, ``n_tokens``, ``ids`` and piece ``offsets``.

    ``ids`` is padded to the window size unless the sequence length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded = F.rpad(ids, window * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little")))
    ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids")
    return sequences.select(
        "sequence_id", "n_tokens", ids, F.col("parts.offset").alias("offsets")
    )


def best_fit(lengths: Iterable[int], window: int) -> Iterator[tuple[int, int]]:
    """Yield a sequence id and offset for each length in order, using best-fit bin packing."""
    tree, num_sequences = _CapacityTree(window), 0
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"A piece of {length} ids does not suit a window of {window}"
            )
        if capacity := tree.tightest(length):
            sequence_id = tree.take(capacity)
        else:
            sequence_id = num_sequences
            capacity = window
            num_sequences = num_sequences + 1
        if capacity > length:
            tree.put(capacity - length, sequence_id)
        yield sequence_id, window - capacity


class _CapacityTree:
    """Open sequences grouped by remaining capacity, indexed by a max segment tree."""

    def __init__(self, window: int):
        self._leaves = 1 << (window - 1).bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, or 0 if there is none."""
        if self._largest[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def take(self, capacity: int) -> int:
        sequence_id = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._set(capacity, 0)
        return sequence_id

    def put(self, capacity: int, sequence_id: int) -> None:
        if not self._sequences[capacity]:
            self._set(capacity, capacity)
        self._sequences[capacity].append(sequence_id)

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2
