"""Hash word n-grams and compute their exact counts over a corpus.

An n-gram is identified by a cyclic hash of its words, which both NumPy and Spark can extend one
word at a time. The empty n-gram hashes to 0, so a unigram's hash equals its word's hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.llm.support.batches import to_byte_buffer, mix64
from darkhours.llm.support.cells import (
    partition_by_hash,
    run_bounds,
    shard_count,
    unpack_cells,
)

# Sentinel for each text's initial context and final token. A space is safe as no word contains one.
_BOUNDARY_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" "))

# Words up to this size use vectorized hashing, eight bytes at a time; longer ones are hashed singly.
_SHORT_WORD_BYTES = 40

# The most frequent words, up to this limit, are dictionary-encoded as two bytes for the shuffle.
_MAX_CODED_WORDS = 2**16 - 1
_PARTIAL_COUNT_DTYPES = {
    "contexts": np.uint64,
    "codes": np.uint16,
    "uncoded": np.uint64,
    "counts": np.uint32,
}


class Grams(NamedTuple):
    """Context and word hashes for the tokens that have a full-length context.

    ``per_text`` counts those tokens in each text, and ``tokens`` counts all tokens in each text.
    """

    contexts: np.ndarray
    words: np.ndarray
    per_text: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, depth: int) -> "Grams":
        """Extract n-grams, lowercasing A-Z and splitting on ASCII whitespace. Null text is empty."""
        hashes, bounds = _word_hashes(pc.ascii_lower(texts.fill_null("")))
        symbols = np.insert(hashes, np.repeat(bounds, 2)[1:-1], _BOUNDARY_HASH)
        bounds = bounds + 2 * np.arange(len(bounds))
        num_skipped = max(depth, 1)
        is_token = np.ones(len(symbols) + num_skipped, bool)
        is_token[bounds[:, None] + np.arange(num_skipped)] = False
        is_token = is_token[: len(symbols)]

        contexts = np.zeros_like(symbols)
        for _ in range(depth):
            contexts[1:] = _extend_gram_hashes(contexts, symbols)[:-1]
        sizes = np.diff(bounds)
        return cls(
            contexts[is_token],
            symbols[is_token],
            (sizes - num_skipped).clip(min=0),
            sizes - 1,
        )

    def hashes(self) -> np.ndarray:
        """Return the n-gram hash of each token combined with its context."""
        return _extend_gram_hashes(self.contexts, self.words).view(np.int64)


def extend_gram(context_col: str, word_col: str) -> Column:
    """Return the hash of the n-gram formed by appending a word to a context."""
    return F.expr(
        f"(shiftleft({context_col}, 1) | shiftrightunsigned({context_col}, 63)) ^ {word_col}"
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Count token occurrences across all texts, returning ``word, n``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(Grams.of(batch["text"], 0).hashes())
            yield pa.record_batch(counts.flatten(), ["word", "n"])

    partial_counts = _select_text(docs).mapInArrow(count_batches, "word long, n long")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def count_repeated_grams(
    docs: DataFrame, depth: int, word_counts: DataFrame, num_tokens: int
) -> DataFrame:
    """Return ``context, word, n`` for repeated n-grams with ``depth`` symbols of context.

    ``word_counts`` is the :func:`count_words` output for the texts, and ``num_tokens`` is its total.
    Counts are pre-aggregated per batch, so frequent n-grams do not skew the shards.
    """
    num_shards = shard_count(docs.sparkSession, num_tokens)
    top_words = (
        word_counts.orderBy(F.desc("n"))
        .limit(_MAX_CODED_WORDS)
        .select("word")
        .toArrow()
    )
    dictionary = top_words["word"].to_numpy().view(np.uint64)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary_index = pd.Index(dictionary)
        for batch in batches:
            grams = Grams.of(batch["text"], depth)
            hashes = grams.hashes()
            order = np.argsort(hashes)
            bounds = run_bounds(hashes[order])
            unique_indices = order[bounds[:-1]]
            word_hashes = grams.words[unique_indices]
            codes = (dictionary_index.get_indexer(word_hashes) + 1).astype(np.uint16)
            cells = partition_by_hash(
                hashes[unique_indices],
                num_shards,
                contexts=grams.contexts[unique_indices],
                codes=codes,
                uncoded=word_hashes * (codes == 0),
                counts=np.diff(bounds).astype(np.uint32),
            )
            yield pa.record_batch(cells)

    def merge_counts(shard: pa.Table) -> pa.Table:
        contexts, codes, uncoded, counts = (
            unpack_cells(shard[name].combine_chunks(), dtype)
            for name, dtype in _PARTIAL_COUNT_DTYPES.items()
        )
        word_hashes = np.insert(dictionary, 0, 0)[codes] + uncoded
        hashes = _extend_gram_hashes(contexts, word_hashes)
        order = np.argsort(hashes)
        bounds = run_bounds(hashes[order])
        totals = np.diff(np.cumulative_sum(counts[order], include_initial=True)[bounds])
        repeated_indices = order[bounds[:-1][totals > 1]]
        columns = (
            contexts[repeated_indices],
            word_hashes[repeated_indices],
            totals[totals > 1],
        )
        return pa.table(
            [column.view(np.int64) for column in columns], ["context", "word", "n"]
        )

    schema = ", ".join(
        ["shard int", *(f"{name} binary" for name in _PARTIAL_COUNT_DTYPES)]
    )
    partial_counts = _select_text(docs).mapInArrow(count_batches, schema)
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "context long, word long, n long"
    )


def _select_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("string"))


def _extend_gram_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((contexts << 1) | (contexts >> 63)) ^ words


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of every word and the offsets delimiting each text's words."""
    data, bounds = to_byte_buffer(texts)
    space_offsets = np.append(bounds, np.repeat(bounds[-1], 8))
    padded = np.insert(data, space_offsets, ord(" "))
    is_space = (padded == ord(" ")) | (
        padded - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = word_bounds[::2]
    sizes = word_bounds[1::2] - word_bounds[::2]

    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes, pending = mix64(sizes.view(np.uint64)), slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        excess_bits = (8 * (offset + 8 - sizes[pending]).clip(min=0)).view(np.uint64)
        hashes[pending] = mix64(
            hashes[pending] ^ (uint64_windows[offset:][starts[pending]] << excess_bits)
        )
        pending = np.flatnonzero(sizes > offset + 8)
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(padded[starts[i] :][: sizes[i]]) for i in pending
    ]
    return hashes, np.searchsorted(starts, bounds + np.arange(len(bounds)))
