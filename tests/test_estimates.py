"""Tests for approximate queries against exact results, on sample and dirty releases."""

import numpy
import pytest

from darkhours.plans.cardinality import ENTITY_KEYS, KeySketchStore
from darkhours.queries.detection.verdicts import approx_seasonal_index
from darkhours.queries.profiling.keys import approx_key_cardinality
from darkhours.queries.profiling.measures import approx_duration_quantiles
from darkhours.queries.statements import build_statement
from darkhours.sources.layouts import LEGACY, NEW
from tests.builders import collect_as_dict, outage
from tests.comparison import connect
from tests.rough_data import write_dirty_data


@pytest.fixture(scope="module", params=["sample", "rough"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_data(dirty_dir)
    return str(dirty_dir)


def query_exact_values(data_dir: str, sql: str) -> dict:
    """Run a query and return its last column, keyed by a tuple of the other columns."""
    return {tuple(key): value for *key, value in connect(data_dir).sql(sql).fetchall()}


def assert_near_quantile(
    estimate: float, values: list, probability: float, error: float
) -> None:
    values = numpy.array(values, dtype=float)
    other_values = values[~numpy.isclose(values, estimate, rtol=1e-9, atol=0)]
    assert len(other_values) < len(values)
    assert (other_values < estimate).sum() <= (probability + error) * len(values)
    assert (other_values > estimate).sum() <= (1 - probability + error) * len(values)


def test_duration_quantiles_are_within_rank_error(spark, data_dir):
    durations = query_exact_values(
        data_dir,
        f"""SELECT release_name, coalesce(utility_id::VARCHAR, 'all'), list(clock_minutes)
            FROM ({build_statement("yearly_rows")}) WHERE dated
            GROUP BY release_name, ROLLUP (utility_id)""",
    )
    estimates = approx_duration_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(durations)
    for release, scope, row_count, *quantiles in estimates:
        assert row_count == len(durations[release, scope])
        assert quantiles == sorted(quantiles)
        for estimate, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            assert_near_quantile(
                estimate, durations[release, scope], probability, error=0.002
            )


def test_seasonal_medians_are_within_rank_error(spark, data_dir):
    dec_values = query_exact_values(
        data_dir,
        f"""SELECT period, calendar_month, list(dec_approx)
            FROM ({build_statement("past_by_history")}) WHERE history = 'yearly' AND trusted
            GROUP BY period, ROLLUP (calendar_month)""",
    )
    estimates = approx_seasonal_index(spark, data_dir).collect()
    assert len(estimates) == sum(month is not None for _, month in dec_values)
    for period, month, point_count, month_median, overall_median, factor in estimates:
        assert point_count == len(dec_values[period, month])
        assert_near_quantile(month_median, dec_values[period, month], 0.5, error=0.005)
        assert_near_quantile(overall_median, dec_values[period, None], 0.5, error=0.005)
        assert factor == month_median / overall_median


def test_key_cardinality_estimates_are_within_five_percent(spark, data_dir):
    estimates_df = approx_key_cardinality(spark, data_dir)
    for entity, key_columns in ENTITY_KEYS.items():
        exact_counts = query_exact_values(
            data_dir,
            f"""SELECT coalesce(release_name, 'all'),
                       [count(*), count(DISTINCT row({", ".join(key_columns)}))]
                FROM ({build_statement("yearly_rows")}) GROUP BY ROLLUP (release_name)""",
        )
        entity_estimates = estimates_df.filter(estimates_df.entity == entity).collect()
        assert len(entity_estimates) == len(exact_counts)
        for row in entity_estimates:
            row_count, distinct_count = exact_counts[row.scope,]
            assert row.row_count == row_count
            assert abs(row.approx_keys - distinct_count) <= 0.05 * distinct_count


def test_sketch_store_adds_releases_incrementally(spark, make_release, tmp_path):
    old_release = make_release(LEGACY, [outage(), outage(feeder=None)], "old")
    KeySketchStore(spark, str(tmp_path)).add([old_release])
    sketch_store = KeySketchStore(spark, str(tmp_path))
    sketch_store.add([make_release(NEW, [outage(feeder="replaced")], "new")])
    sketch_store.add([make_release(NEW, [outage(), outage(feeder="")], "new")])
    feeders_df = sketch_store.estimates().filter("entity = 'feeder'")
    assert collect_as_dict(feeders_df, "scope", "approx_keys") == {
        "old": 2,
        "new": 2,
        "all": 3,
    }
