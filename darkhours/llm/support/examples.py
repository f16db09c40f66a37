"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.sources.scratch import materialize


def text_key() -> Column:
    """Return a hash of the text, used as a compact surrogate key during sampling."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def sample_examples(
    docs: DataFrame, keys: DataFrame, priority: Column, sample_size: int
) -> DataFrame:
    """Take the first ``sample_size`` of the distinct ``keys`` by priority and join their ``text``.

    Only the sampled keys are broadcast, and only their texts are shuffled, once per task.
    """
    sampled_keys = materialize(
        keys.orderBy(priority, *keys.columns).limit(sample_size), "example-keys"
    )
    texts = docs.select(text_key(), F.col("text").cast("string"))
    return texts.join(F.broadcast(sampled_keys), "text_key").distinct()
