"""Tests for collision-counting nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from darkhours.llm.bit_counts import (
    rows_reaching_threshold,
    count_memberships,
    top_rows_by_count,
    members,
)
from darkhours.llm.collision_index import CollisionIndex, euclidean_distances
from darkhours.llm.neighbours import (
    exact_neighbours,
    measure_recall,
    nearest_neighbours,
)
from tests.llm.corpus import table, with_conflicting_columns


def embeddings(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<double>")


def test_recall_and_exact_scores_across_shards_and_blocks(spark):
    points = np.random.default_rng(7).standard_normal((1500, 24))
    vectors = embeddings(spark, enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 2 = 0")
    approximate = nearest_neighbours(
        vectors, queries, shard_rows=600, block_bytes=150_000
    )
    exact = exact_neighbours(vectors, queries, shard_rows=600)
    assert approximate.count() == 7500
    assert measure_recall(approximate, exact) >= 0.95

    distances = np.linalg.norm(points - points[0], axis=1)
    neighbour_ids = [
        row.vec_id for row in sorted(exact.filter("query_id = 0").collect())
    ]
    assert neighbour_ids == np.argsort(distances)[1:11].tolist()
    for row in approximate.filter("query_id = 0").collect():
        assert row.score == pytest.approx(distances[row.vec_id], abs=1e-12)


@pytest.mark.parametrize("scale", [1e-9, 1.0, 1e9])
def test_candidate_count_is_bounded_at_any_scale(scale):
    rng = np.random.default_rng(8)
    centres = np.repeat(rng.standard_normal((100, 32)), 40, axis=0)
    points = scale * (centres + 0.1 * rng.standard_normal(centres.shape))
    results = CollisionIndex(points, 96, 0.95, seed=0).search(points[::200], 10)
    assert all(10 <= len(rows) <= 80 for rows, _ in results)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8, 96, 255])
def test_bit_sliced_counts_match_numpy_sums(size):
    membership = np.random.default_rng(size).random((size, 4, 192)) < np.linspace(
        0, 1, 192
    )
    planes = count_memberships(
        np.packbits(membership, axis=-1, bitorder="little").view(np.uint64)
    )
    for q, counts in enumerate(membership.sum(axis=0)):
        for threshold in (1, size // 2 + 1, size, size + 1, 8 * size):
            assert np.array_equal(
                members(rows_reaching_threshold(planes, threshold)[q]),
                *np.where(counts >= threshold),
            )
        for k in (1, 30, 192):
            cutoff = max(np.sort(counts)[-k], 1)
            assert np.array_equal(
                members(top_rows_by_count(planes, k)[q]), *np.where(counts >= cutoff)
            )


@pytest.mark.parametrize(
    "size, share", [(1, 0.1), (2, 0.1), (8, 0.1), (64, 0.1), (300, 0.9)]
)
def test_recall_on_unclustered_data_across_dimensions(size, share):
    points = np.random.default_rng(size).standard_normal((6100, size))
    queries, points = points[:100], points[100:]
    results = CollisionIndex(points, 192, 0.95, seed=0).search(queries, 10)
    nearest = (np.argsort(euclidean_distances(points, query))[:10] for query in queries)
    assert (
        np.mean(
            [np.isin(expected, rows) for expected, (rows, _) in zip(nearest, results)]
        )
        >= 0.95
    )
    assert np.mean([len(rows) for rows, _ in results]) < share * len(points)


def test_distance_limit_prunes_farther_vectors_but_finds_duplicates():
    points = np.random.default_rng(9).standard_normal((2000, 32))
    index = CollisionIndex(np.vstack([points, points[:20]]), 96, 0.95, seed=0)
    assert all(len(rows) >= 10 for rows, _ in index.search(points[:20], 10))
    limited_results = index.search(points[:20], 10, np.zeros(20))
    assert [rows.tolist() for rows, _ in limited_results] == [
        [n, 2000 + n] for n in range(20)
    ]


def test_shards_smaller_than_k_still_return_k_neighbours(spark):
    vectors = embeddings(spark, [(n, [1.0, float(n)]) for n in range(9)])
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0"), k=8, shard_rows=2
    )
    assert sorted(result.collect()) == [(0, n, n, n) for n in range(1, 9)]


def test_ties_break_by_smallest_id_with_many_duplicates(spark):
    vectors = embeddings(spark, [(n, [1.0, 2.0 + (n % 3 == 0)]) for n in range(900)])
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 3"), k=4, shard_rows=200
    )
    assert sorted(result.collect()) == [
        (3, 1, 0, 0),
        (3, 2, 6, 0),
        (3, 3, 9, 0),
        (3, 4, 12, 0),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (1, [1.0, 3.0]),
        (2, [5.0, 0.0]),
        (2, [6.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors = with_conflicting_columns(
        embeddings(spark, rows), "size", "block", "rank", "query_id"
    )
    result = nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (1, 2)"))
    assert sorted(result.collect()) == [(0, 1, 1, 3.0), (0, 2, 2, 4.0)]
    assert nearest_neighbours(embeddings(spark, []), vectors).collect() == []
    assert nearest_neighbours(vectors, embeddings(spark, [])).collect() == []
