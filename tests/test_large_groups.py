"""Compare row numbering, quantiles and connected components with brute force, with and without skew."""

import random
from collections import Counter, defaultdict

import numpy
import pytest
from pyspark.sql import functions as F

from darkhours.operators.components import connected_components
from darkhours.operators.numbering import (
    deduplicate_by_key,
    number_rows,
    rank_rows,
    get_top_n_per_group,
)
from darkhours.operators.skew import GroupSizes, join_lookup
from darkhours.operators.statistics import _QuantileBracket, aggregate_with_quantiles
from darkhours.sources.frames import create_local_df
from tests.builders import collect_as_dict
from tests.plans import executed_plan

QUANTILE_PROBABILITIES = {
    "low": 0.0,
    "q1": 0.25,
    "middle": 0.5,
    "p99": 0.99,
    "high": 1.0,
}


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = random.Random(7)
    return {
        "spread": [rng.lognormvariate(0, 2) - 1 for _ in range(30_001)],
        "ties": [float(rng.randint(0, 3)) for _ in range(2000)],
        "two_halves": [1.0] * 500 + [2.0] * 500,
        "identical": [0.1] * 3000,
        "mostly_null": [None] * 500 + [1.0, 4.0],
        "all_null": [None] * 100,
        "single": [3.0],
        None: [rng.random() for _ in range(200)],
        **{
            f"small_{size}": [rng.random() for _ in range(size)]
            for size in range(2, 30)
        },
    }


@pytest.fixture(scope="module")
def values(spark, groups, tmp_path_factory):
    records = [
        {"key": key, "value": value} for key, group in groups.items() for value in group
    ]
    random.Random(8).shuffle(records)
    path = str(tmp_path_factory.mktemp("groups") / "values")
    create_local_df(spark, records, "key string, value double").repartition(
        6
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(params=["ordinary", "large", "too many to broadcast"])
def every_path(request, monkeypatch):
    if request.param != "ordinary":
        request.getfixturevalue("tiny_group_limit")
    if request.param == "too many to broadcast":
        monkeypatch.setattr("darkhours.operators.statistics.MAX_BROADCAST_ROWS", 0)


def reference_row_numbers(groups: dict) -> Counter:
    """Return the expected (key, value, row number) tuples, numbered by descending value with nulls last."""
    return Counter(
        (key, value, row_number)
        for key, group in groups.items()
        for row_number, value in enumerate(
            sorted(group, key=lambda v: (v is None, -(v or 0))), start=1
        )
    )


def test_split_marks_exactly_the_oversized_groups_as_skewed(
    values, groups, tiny_group_limit
):
    _, skewed_df = GroupSizes.of(values, ["key"]).split(values)
    oversized_keys = {key for key, group in groups.items() if len(group) > 20}
    assert (
        {key for (key,) in skewed_df.select("key").distinct().collect()}
        == oversized_keys
        != set(groups)
    )


def test_skew_threshold_is_independent_of_table_size(spark, tiny_group_limit):
    df = spark.range(200_000).selectExpr("IF(id < 21, -1, IF(id < 41, -2, id)) AS key")
    regular_df, skewed_df = GroupSizes.of(df, ["key"]).split(df)
    assert collect_as_dict(skewed_df.groupBy("key").count(), "key", "count") == {-1: 21}
    assert regular_df.count() == 200_000 - 21


def test_small_dataset_has_no_large_groups(values):
    assert GroupSizes.of(values, ["key"]).is_large() is None


def test_rows_are_numbered_in_order(values, groups, every_path):
    result = number_rows(values, ["key"], [F.desc_nulls_last("value")])
    assert Counter(map(tuple, result.collect())) == reference_row_numbers(groups)


def test_number_rows_distributes_tied_rows_across_partitions(spark, tiny_group_limit):
    skewed_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "id div 400000 AS key", "uuid() AS payload"
    )
    result = number_rows(skewed_df, ["key"], ["key"])
    partition_sizes = collect_as_dict(
        result.groupBy(F.spark_partition_id().alias("task")).count(), "task", "count"
    )
    assert max(partition_sizes.values()) <= 200_000
    row_number_stats = result.selectExpr(
        "min(place)", "max(place)", "count(DISTINCT place)"
    ).first()
    assert row_number_stats == (1, 400_000, 400_000)


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_returns_first_rows_of_each_group(
    values, groups, tiny_group_limit, count
):
    result = get_top_n_per_group(values, ["key"], [F.desc_nulls_last("value")], count)
    expected = Counter(row for row in reference_row_numbers(groups) if row[2] <= count)
    assert Counter(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("max_keys", [0, 1000])
def test_deduplicates_with_and_without_broadcast(values, groups, max_keys):
    result = deduplicate_by_key(values, ["key"], [F.desc_nulls_last("value")], max_keys)
    expected = Counter(row[:2] for row in reference_row_numbers(groups) if row[2] == 1)
    assert Counter(map(tuple, result.collect())) == expected


def test_join_lookup_uses_skew_join_against_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "IF(id % 20 = 0, id, 0) AS key"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    means_df = joined_df.groupBy("key").agg(
        F.sum(F.col("id") / F.col("count")).alias("mean_id")
    )
    assert len(means_df.collect()) == 5000
    assert "skew=true" in executed_plan(means_df)


def exact_quantiles(group: list) -> list:
    non_null = [value for value in group if value is not None]
    if not non_null:
        return [None] * len(QUANTILE_PROBABILITIES)
    return [
        pytest.approx(numpy.quantile(non_null, prob), rel=1e-12)
        for prob in QUANTILE_PROBABILITIES.values()
    ]


def test_group_quantiles_are_exact(values, groups, every_path):
    quantile_specs = {
        name: ("value", prob) for name, prob in QUANTILE_PROBABILITIES.items()
    }
    result = aggregate_with_quantiles(
        values, ["key"], quantile_specs, F.count("*")
    ).collect()
    assert len(result) == len(groups)
    for key, size, *quantiles in result:
        assert size == len(groups[key])
        assert quantiles == exact_quantiles(groups[key]), key


def test_values_collected_per_quantile_stay_within_group_limit(
    values, tiny_group_limit
):
    quantile_specs = {
        name: ("value", prob) for name, prob in QUANTILE_PROBABILITIES.items()
    }
    bracket_counts = [
        F.count(F.expr(_QuantileBracket(name, *quantile_specs[name]).inside))
        for name in quantile_specs
    ]
    result = aggregate_with_quantiles(
        values, ["key"], quantile_specs, F.greatest(*bracket_counts).alias("gathered")
    )
    assert max(collect_as_dict(result, "key", "gathered").values()) <= 20


def test_global_quantiles_are_exact(values, groups, every_path):
    quantile_specs = {
        name: ("value", prob) for name, prob in QUANTILE_PROBABILITIES.items()
    }
    all_values = [value for group in groups.values() for value in group]
    assert list(
        aggregate_with_quantiles(values, [], quantile_specs).first()
    ) == exact_quantiles(all_values)
    assert list(
        aggregate_with_quantiles(values.limit(0), [], quantile_specs).first()
    ) == exact_quantiles([])


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    roots = {}
    for root in sorted(adjacency):
        frontier = {root} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, root)
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - roots.keys()
    return {node: root for node, root in roots.items() if node != root}


def test_connected_components_match_breadth_first_search(spark):
    rng = random.Random(3)
    shuffled_chain = rng.sample(range(-100, 100), 200)
    edges = list(zip(shuffled_chain, shuffled_chain[1:]))
    edges += [(node, node + 1) for node in range(1000, 1200)]
    edges += [(2999, node) for node in range(2000, 2300)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    edges += [(5000, 5000), *edges[:20]]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    assert collect_as_dict(
        connected_components(edges_df), "node", "root"
    ) == reference_connected_components(edges)
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_rank_rows_matches_local_sort_and_splits_skewed_group(spark, tiny_group_limit):
    columns = ["IF(id % 5 = 0, id % 3, NULL) AS key", "id * 7919 % 101 AS value", "id"]
    df = spark.range(0, 3000, 1, 4).selectExpr(*columns)
    ranked_df = rank_rows(df, ["key"], ["-value", "id"])
    counts_by_key, expected = Counter(), {}
    for row in sorted(df.collect(), key=lambda row: (-row.value, row.id)):
        counts_by_key[row.key] += 1
        expected[row.id] = counts_by_key[row.key]
    assert collect_as_dict(ranked_df, "id", "place") == expected
    assert "row_number() windowspecdefinition(_piece" in executed_plan(ranked_df)
