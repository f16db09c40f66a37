"""Test that facts are range-partitioned by unit into evenly sized files without recomputation."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from darkhours import ingest
from darkhours.sources import clustering
from darkhours.sources.files import count_stored_rows
from darkhours.sources.layouts import LEGACY, NEW
from darkhours.sources.scratch import materialize
from tests.builders import outage, collect_sorted_tuples
from tests.plans import count_jobs, executed_plan

ROW_COUNTS_BY_PERIOD = {202601: 14_999, 202602: 14_999, 202603: 0}


@pytest.fixture
def rows(spark, monkeypatch):
    """Return two months of skewed data, with a third of each month's rows in unit 100."""
    monkeypatch.setattr(clustering, "_MAX_FILE_ROWS", 1500)
    columns = [
        "id",
        "int(202601 + id % 2) AS period",
        "IF(id % 3 = 0, 100, id % 401) AS unit_id",
    ]
    return spark.range(0, 30_000, 1, 4).selectExpr(*columns)


def test_repartition_balances_ranges_and_splits_skewed_unit(rows):
    repartitioned_df = clustering.repartition_for_write(
        rows, ROW_COUNTS_BY_PERIOD, ["id"]
    )
    assert "rangepartitioning" not in executed_plan(repartitioned_df)
    range_key = F.struct("period", "unit_id")
    stats_df = repartitioned_df.groupBy(F.spark_partition_id()).agg(
        F.min(range_key), F.max(range_key), F.count("*")
    )
    _, min_keys, max_keys, row_counts = zip(*sorted(stats_df.collect()))
    assert (len(row_counts), sum(row_counts)) == (20, 30_000)
    assert 1200 < min(row_counts) and max(row_counts) < 1800
    assert all(
        max_key <= next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )
    assert Counter(key.period for key in min_keys) == Counter(
        key.period for key in max_keys
    )


def test_repartition_preserves_rows_when_size_estimates_are_zero(rows):
    zero_counts_df = rows.selectExpr("period", "unit_id", "0 AS rows")
    repartitioned_df = clustering.repartition_for_write(
        rows, ROW_COUNTS_BY_PERIOD, ["id"], lambda: zero_counts_df
    )
    assert collect_sorted_tuples(repartitioned_df) == collect_sorted_tuples(rows)


def test_ingest_derives_file_ranges_from_digest(store, make_release, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_FILE_ROWS", 101)
    outages = [outage(str(n), unit_id=1 + n % 40) for n in range(400)]
    ingest(store, [make_release(LEGACY, outages)])
    facts_by_file = store.facts.read().groupBy(F.input_file_name().alias("file"))
    ranges_df = facts_by_file.agg(
        F.min("unit_id").alias("first"), F.count("*").alias("rows")
    )
    min_unit_ids, row_counts = zip(*collect_sorted_tuples(ranges_df, "first", "rows"))
    assert min_unit_ids == pytest.approx([1, 11, 21, 31], abs=1)
    assert row_counts == pytest.approx([100] * 4, abs=10)


def test_reingest_with_detection_stays_within_job_limit(spark, store, make_release):
    months = [
        datetime(year, month, 1) for year in (2025, 2026) for month in range(1, 8)
    ]
    ingest(store, [make_release(NEW, [outage(start=start) for start in months])])
    corrected = make_release(NEW, [outage(start=start, affected=7) for start in months])
    assert count_jobs(spark, lambda: ingest(store, [corrected])) <= 70


@pytest.mark.parametrize("count", [0, 100])
def test_counts_small_table_without_spark_job(spark, count):
    df = materialize(spark.range(0, count, 1, 3), "odd name+100%")
    assert count_stored_rows(df) == count
    assert count_jobs(spark, lambda: count_stored_rows(df)) == 0
