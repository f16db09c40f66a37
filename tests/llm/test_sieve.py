"""Tests for the fixed-size Bloom filter that prefilters rows before an exact join."""

import pytest

from darkhours.llm.support.tables import BROADCAST_SETTING, bloom_prefilter
from tests.llm.corpus import bag, documents
from tests.plans import measure_shuffle_bytes


@pytest.fixture
def thousand_words(spark):
    spark.conf.set(BROADCAST_SETTING, "1000")
    yield
    spark.conf.unset(BROADCAST_SETTING)


def test_keeps_all_matches_with_few_false_positives_above_broadcast_limit(
    spark, thousand_words
):
    passed_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(104_000), spark.range(4000), "id"
        ).collect()
    }
    assert passed_ids >= set(range(4000))
    assert len(passed_ids) - 4000 < 1200


def test_saturated_filter_has_no_false_negatives(spark, no_broadcasts):
    assert bloom_prefilter(spark.range(5000), spark.range(5000), "id").count() == 5000


def test_shuffle_size_is_independent_of_row_count(spark):
    small_df, large_df = (
        bloom_prefilter(spark.range(size), spark.range(50), "id")
        for size in (100, 100_000)
    )
    assert measure_shuffle_bytes(small_df) == measure_shuffle_bytes(large_df)


def test_handles_null_keys_duplicate_keys_and_empty_key_table(spark):
    df = documents(spark, [(1, "a"), (1, "a"), (2, None), (None, "b"), (3, "c")])
    keys_df = documents(spark, [(1, "a"), (1, "a"), (2, None), (None, "b")])
    assert bag(bloom_prefilter(df, keys_df, "doc_id", "text")) == bag(keys_df)
    assert bloom_prefilter(df, keys_df.limit(0), "doc_id", "text").collect() == []
