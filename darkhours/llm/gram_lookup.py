"""Sum each document's word n-gram weights using a lookup table of any size.

Frequent n-grams are broadcast and looked up map-side. For the rest, each *block* of documents sends
one packed request to each shard of the table and receives one response with per-document partial
sums, similar to Brants et al., "Large Language Models in Machine Translation" (2007).
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from darkhours.llm.support.cells import (
    partition_by_hash,
    pack_cells,
    run_bounds,
    shard_count,
    unpack_cells,
)
from darkhours.llm.support.tables import get_broadcast_row_limit, doc_key
from darkhours.llm.word_grams import Grams
from darkhours.sources.scratch import materialize

_TEXTS_PER_BLOCK = 2**16
_DOC_TYPE = pa.struct(
    {"doc_id": pa.int64(), "doc_key": pa.int64(), "n_tokens": pa.int64()}
)

# Weight table chunks set `grams` and `sums`, with a null `block`. Requests set `grams` and `owners`
# (document indices within the block). Responses set `owners` and `sums`; the block's own map-side
# response also sets `docs`.
_MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.int64(),
        "grams": pa.binary(),
        "owners": pa.binary(),
        "sums": pa.binary(),
        "docs": pa.list_(_DOC_TYPE),
    }
)


def sum_weights(
    docs: DataFrame,
    depth: int,
    weight_table: DataFrame,
    weights: Sequence[str],
    total_tokens: int,
) -> DataFrame:
    """Sum each ``weights`` column over the n-grams of one length in each row of ``docs``.

    ``weight_table`` has any number of rows, holding the weights of each ``gram`` and its count
    ``n`` out of ``total_tokens``. Returns the sums and a ``doc`` struct of ``doc_id``, ``doc_key``
    and ``n_tokens``.
    """
    spark = docs.sparkSession
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    # The number of n-grams that meet this frequency threshold cannot exceed the broadcast row limit.
    is_common = (
        F.col("n").cast("double") * get_broadcast_row_limit(spark) >= total_tokens
    )
    common, rare = (
        weight_table.where(condition).select("gram", *weights)
        for condition in (is_common, ~is_common)
    )
    shards = shard_count(spark, weight_table.count())
    common_broadcast = spark.sparkContext.broadcast(common.toArrow())

    # Sort so that a retried task builds the same blocks regardless of input row order.
    texts = docs.select(
        F.col("doc_id").cast("long"), doc_key(), F.col("text").cast("string")
    )
    texts = texts.sortWithinPartitions("doc_key").withColumn(
        "row", F.monotonically_increasing_id()
    )
    requests = texts.mapInArrow(
        partial(
            _build_lookup_requests, depth=depth, common=common_broadcast, shards=shards
        ),
        schema,
    )
    table_chunks = rare.mapInArrow(partial(_shard_weight_table, shards=shards), schema)
    colocated = (
        table_chunks.union(requests)
        .repartitionById(shards, "shard")
        .sortWithinPartitions("block")
    )
    responses = colocated.mapInArrow(
        partial(_serve_lookup_requests, width=len(weights)), schema
    )

    result_schema = pa.schema({"doc": _DOC_TYPE} | dict.fromkeys(weights, pa.float64()))

    def merge_partial_sums(block: pa.Table) -> pa.Table:
        doc_lists, doc_indices, sums = (
            block[name].combine_chunks() for name in ("docs", "owners", "sums")
        )
        columns = unpack_cells(sums, np.float64).reshape(-1, len(weights)).T
        totals = (
            np.bincount(unpack_cells(doc_indices, np.uint16), column)
            for column in columns
        )
        return pa.table([doc_lists.flatten(), *totals], schema=result_schema)

    try:
        sums = responses.groupBy("block").applyInArrow(
            merge_partial_sums, from_arrow_schema(result_schema)
        )
        return materialize(sums, "gram-sums")
    finally:
        common_broadcast.destroy()


class _WeightTable:
    """An in-memory subset of the n-gram weight table."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray):
        sums = pd.DataFrame(weights).groupby(grams, sort=False).sum()
        self._grams = sums.index
        self._weights = sums.to_numpy()

    def sum_by(
        self, doc_indices: np.ndarray, grams: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sum the weights of ``grams`` grouped by ``doc_indices``, which must be sorted.

        Returns the indices with at least one match, their sums, and a mask of the matched n-grams.
        """
        positions = self._grams.get_indexer(grams)
        is_known = positions >= 0
        doc_indices = doc_indices[is_known]
        matched_weights = self._weights[positions[is_known]]
        starts = run_bounds(doc_indices)[:-1]
        return doc_indices[starts], np.add.reduceat(matched_weights, starts), is_known


def _build_message(**columns) -> pa.RecordBatch:
    null_columns = dict.fromkeys(_MESSAGE_SCHEMA.names, pa.nulls(len(columns["shard"])))
    return pa.record_batch(null_columns | columns, _MESSAGE_SCHEMA)


def _extract_grams_and_weights(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    grams, *weights = (column.to_numpy() for column in rows.columns)
    return grams, np.column_stack(weights)


def _shard_weight_table(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for grams, weights in map(_extract_grams_and_weights, batches):
        yield _build_message(
            **partition_by_hash(grams, shards, grams=grams, sums=weights)
        )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], depth: int, common: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    local_table = _WeightTable(*_extract_grams_and_weights(common.value))
    blocks = (
        batch[start:][:_TEXTS_PER_BLOCK]
        for batch in batches
        for start in range(0, len(batch), _TEXTS_PER_BLOCK)
    )
    for block in blocks:
        block_id = block["row"][0]
        block_grams = Grams.of(block["text"], depth)
        all_indices = np.arange(len(block), dtype=np.uint16)
        grams = block_grams.hashes()
        doc_indices = np.repeat(all_indices, block_grams.per_text)
        matched_docs, sums, is_known = local_table.sum_by(doc_indices, grams)
        grams = grams[~is_known]
        doc_indices = doc_indices[~is_known]
        cells = partition_by_hash(grams, shards, grams=grams, owners=doc_indices)
        yield _build_message(block=pa.repeat(block_id, len(cells["shard"])), **cells)

        totals = np.zeros((len(block), sums.shape[1]))
        block_bounds = [0, len(block)]
        totals[matched_docs] = sums
        doc_fields = [block["doc_id"], block["doc_key"], pa.array(block_grams.tokens)]
        yield _build_message(
            shard=[block["doc_key"][0].as_py() % shards],
            block=[block_id],
            owners=pack_cells(all_indices, block_bounds),
            sums=pack_cells(totals, block_bounds),
            docs=pa.ListArray.from_arrays(
                block_bounds, pa.StructArray.from_arrays(doc_fields, fields=_DOC_TYPE)
            ),
        )


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Load one weight table shard, whose chunks arrive first, then stream requests against it."""
    grams = []
    weights = []
    leading_batch = _build_message(shard=[])
    for leading_batch in chain([leading_batch], batches):
        table_chunks = leading_batch[: leading_batch["block"].null_count]
        grams.append(unpack_cells(table_chunks["grams"], np.int64))
        weights.append(
            unpack_cells(table_chunks["sums"], np.float64).reshape(-1, width)
        )
        if len(table_chunks) < len(leading_batch):
            break
    shard = _WeightTable(np.concatenate(grams), np.concatenate(weights))

    for batch in chain([leading_batch[leading_batch["block"].null_count :]], batches):
        yield batch.filter(batch["docs"].is_valid())
        requests = batch.filter(batch["docs"].is_null())
        request_offsets = np.arange(len(requests) + 1) * _TEXTS_PER_BLOCK
        gram_counts = pc.binary_length(requests["grams"]).to_numpy() // 8
        doc_indices = np.repeat(request_offsets[:-1], gram_counts) + unpack_cells(
            requests["owners"], np.uint16
        )
        matched_docs, sums, _ = shard.sum_by(
            doc_indices, unpack_cells(requests["grams"], np.int64)
        )
        bounds = np.searchsorted(matched_docs, request_offsets)
        yield _build_message(
            shard=requests["shard"],
            block=requests["block"],
            owners=pack_cells(matched_docs.astype(np.uint16), bounds),
            sums=pack_cells(sums, bounds),
        ).filter(np.diff(bounds) > 0)
