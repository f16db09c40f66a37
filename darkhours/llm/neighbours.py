"""Nearest-neighbour search over embeddings, broadcasting queries in size-bounded blocks.

Each task indexes its vectors one shard at a time and keeps a running top k per query. The k-th
distance bounds the query's search windows in the next shard, and the task emits only the top k.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.errors import InvalidRequest
from darkhours.llm.collision_index import CollisionIndex, euclidean_distances
from darkhours.llm.support.tables import workspace
from darkhours.operators.numbering import get_first_per_group, get_top_n_per_group
from darkhours.sources.frames import union_all
from darkhours.sources.scratch import materialize

SHARD_ROWS = 8192
BLOCK_BYTES = 64 << 20

# Takes vectors, queries and a maximum distance per query. For each query in order, yields the row
# indices of candidate vectors and their distances from the query.
Searcher = Callable[
    [np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]

_QUERY_BATCH_SIZE = 128


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    projections: int = 192,
    recall: float = 0.95,
    shard_rows: int = SHARD_ROWS,
    block_bytes: int = BLOCK_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is in
    one shard's :class:`CollisionIndex`, which finds a true neighbour with probability at least
    ``recall``. ``score`` is the exact Euclidean distance in double precision, with ties broken by
    the smaller id. A task holds ``shard_rows`` vectors and about ``block_bytes`` of queries and
    results. Both inputs are partitioned by id, so duplicate vectors cause no skew. The vectors are
    shuffled once and re-read for each block.

    A query is never its own neighbour. It is compared only with vectors of the same dimension, and
    returns all of them if there are fewer than ``k``. Rows are skipped if the id is null or the
    vector is null, all zeros or has a null or non-finite component. Duplicate ids keep the vector
    that sorts first. If either input is empty, so is the result.
    """

    def search(shard: np.ndarray, block: np.ndarray, max_distances: np.ndarray):
        index = CollisionIndex(shard, projections, recall, seed)
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            # Request k + 1 results in case the query matches itself.
            yield from index.search(block[batch], k + 1, max_distances[batch])

    return _search_in_blocks(vectors, queries, k, shard_rows, block_bytes, search)


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find neighbours by brute force, as ground truth for :func:`nearest_neighbours`."""

    def search(shard: np.ndarray, block: np.ndarray, _max_distances: np.ndarray):
        return (
            (np.arange(len(shard)), euclidean_distances(shard, query))
            for query in block
        )

    return _search_in_blocks(vectors, queries, k, shard_rows, block_bytes, search)


def measure_recall(approx: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``approx``, or 1 if ``exact`` is empty."""
    total = exact.count()
    return (
        exact.join(approx, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return materialize(get_first_per_group(df, ["vec_id"], ["embedding"]), "vectors")


def _search_in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int,
    block_bytes: int,
    search: Searcher,
) -> DataFrame:
    if min(k, shard_rows, block_bytes) < 1:
        raise InvalidRequest("k, shard_rows and block_bytes must be positive")
    with workspace(vectors.sparkSession) as persist:
        vectors, queries = _prepare_vectors(vectors), _prepare_vectors(queries)
        # Eight bytes per vector component, neighbour id and neighbour score.
        query_bytes = (
            queries.agg(F.sum(8 * (F.size("embedding") + 2 * k))).first()[0] or 1
        )
        num_blocks = math.ceil(query_bytes / block_bytes)
        block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
        blocks = (queries.filter(block_id == i).toArrow() for i in range(num_blocks))
        results = union_all(
            _search_block(vectors, block, k, shard_rows, search) for block in blocks
        )
        return persist(
            results.select("query_id", "rank", "vec_id", "score"), "neighbours"
        )


def _search_block(
    vectors: DataFrame, block: pa.Table, k: int, shard_rows: int, search: Searcher
) -> DataFrame:
    broadcast_block = vectors.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k_by_dim = {
            dim: _TopKNeighbours(queries, k)
            for dim, queries in _group_by_dimension(broadcast_block.value)
        }
        for shard in _iter_shards(batches, shard_rows):
            for dim, rows in _group_by_dimension(shard):
                if dim in top_k_by_dim:
                    top_k_by_dim[dim].meet(rows, search)
        yield from (top_k.rows() for top_k in top_k_by_dim.values())

    candidates = vectors.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    try:
        return materialize(
            get_top_n_per_group(
                candidates, ["query_id"], ["score", "vec_id"], k, "rank"
            ),
            "nearest",
        )
    finally:
        broadcast_block.destroy()


class _TopKNeighbours:
    """Running top ``k`` neighbours for queries of the same dimension. Empty slots score NaN."""

    def __init__(self, queries: pa.Table, k: int):
        self._query_ids = queries["vec_id"].to_numpy()
        self._queries = _to_matrix(queries)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), np.nan)

    def meet(self, shard: pa.Table, search: Searcher) -> None:
        shard_ids = shard["vec_id"].to_numpy()
        max_distances = np.fmin(self._scores[:, -1], np.inf)
        for q, (rows, scores) in enumerate(
            search(_to_matrix(shard), self._queries, max_distances)
        ):
            is_candidate = (scores <= max_distances[q]) & (
                shard_ids[rows] != self._query_ids[q]
            )
            ids = np.append(self._ids[q], shard_ids[rows[is_candidate]])
            scores = np.append(self._scores[q], scores[is_candidate])
            top_indices = np.lexsort((ids, scores))[: self._ids.shape[1]]
            self._ids[q], self._scores[q] = ids[top_indices], scores[top_indices]

    def rows(self) -> pa.RecordBatch:
        filled_slots = np.nonzero(~np.isnan(self._scores))
        columns = [
            self._query_ids[filled_slots[0]],
            self._ids[filled_slots],
            self._scores[filled_slots],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_rows: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``shard_rows`` rows; the last may be smaller."""
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        while len(table) > shard_rows:
            yield table[:shard_rows]
            table = table[shard_rows:]
        remainder = table.to_batches()
    if remainder:
        yield pa.Table.from_batches(remainder)


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dims = pc.list_value_length(table["embedding"])
    return (
        (dim, table.filter(pc.equal(dims, dim))) for dim in dims.unique().to_pylist()
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)
