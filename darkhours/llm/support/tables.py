"""Helpers for managing intermediate tables and joining decisions back to their documents."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkhours.sources.scratch import Materializer, scratch_scope

BROADCAST_SETTING = "spark.darkhours.corpus.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_STEP_SETTINGS = {
    # Later steps recover from the materialized table, so shuffle files can be deleted after writing.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker holds two copies of a batch and its result, which can be several times larger.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Avoid a sort when writing a table with only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Open a :func:`scratch_scope` with temporary settings that reduce disk and memory usage."""
    original_settings = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        with scratch_scope() as materializer:
            yield materializer
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized table to avoid sorting the other side."""
    can_broadcast = df.count() <= get_broadcast_row_limit(df.sparkSession)
    return F.broadcast(df) if can_broadcast else df.hint("shuffle_hash")


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Filter ``df`` to rows whose keys may occur in ``lookup_df``, without shuffling ``df``.

    Use this to shrink a wide or large table before an exact match. In this Bloom filter, each key
    sets three bits of one 64-bit word, and the word count is capped at the broadcast row limit.
    The false positive rate is 1% at four keys per word and approaches 100% with far more. The keys
    must have the same types on both sides.
    """
    key_hash = F.col("_hash")
    word_index = F.pmod(
        key_hash, F.lit(max(get_broadcast_row_limit(df.sparkSession), 1))
    )
    bits = [
        F.expr(f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))")
        for shift in (46, 52, 58)
    ]
    mask = reduce(Column.bitwiseOR, bits)
    hashed_df, lookup_df = (
        side.withColumn("_hash", F.xxhash64(*keys)) for side in (df, lookup_df)
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return hashed_df.join(F.broadcast(bloom_filter), might_contain).drop(
        "_hash", "_word", "_bits"
    )


def doc_key() -> Column:
    """Return a hash key that distinguishes texts with a duplicate or null ``doc_id``."""
    return F.xxhash64("doc_id", "text").alias("doc_key")


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join decisions to documents on ``doc_id`` and ``doc_key``.

    Document columns are nested in a ``row`` struct to avoid column name collisions.
    """
    nested_docs = docs.select(F.struct("*").alias("row"), doc_key().alias("row_key"))
    same_text = F.col("row_key") == F.col("doc_key")
    return nested_docs.join(
        decisions, same_text & F.col("row.doc_id").eqNullSafe(F.col("doc_id")), how
    )
