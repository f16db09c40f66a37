"""Boundary tests for customer counts, aggregates, indicators and coverage."""

import pytest

from darkhours import ReleaseHistory
from darkhours.functions.periods import trailing_periods
from darkhours.operators.coverage import Calendar, submission_failures
from darkhours.operators.indicators import rollup
from darkhours.sources.frames import create_local_df
from darkhours.sources.layouts import NEW
from tests.builders import (
    make_indicators_df,
    collect_as_dict,
    outage,
    collect_sorted_tuples,
    make_indicator_row,
)


@pytest.fixture
def history_of(make_release):
    """Return a factory that builds a history from monthly customer counts per unit.

    Each unit has one outage per month.
    """

    def make_history(counts_by_unit: dict[int, list]) -> ReleaseHistory:
        rows = [
            outage(
                f"{unit_id}/{month}",
                unit_id=unit_id,
                declared_month=month,
                active=count,
            )
            for unit_id, counts in counts_by_unit.items()
            for month, count in enumerate(counts, start=1)
        ]
        return ReleaseHistory([make_release(NEW, rows)])

    return make_history


def test_customer_count_uses_mode_and_breaks_ties_by_largest_value(make_release):
    counts_by_unit = {
        1: [100, 100, 200, 200, None, None, None],
        2: [0, 0, 900],
        3: [None],
    }
    rows = [
        outage(f"{unit_id}/{i}", unit_id=unit_id, active=count)
        for unit_id, counts in counts_by_unit.items()
        for i, count in enumerate(counts)
    ]
    customers_df = ReleaseHistory([make_release(NEW, rows)]).customers
    assert collect_as_dict(customers_df, "unit_id", "active") == {1: 200, 2: 0}


def test_indicators_require_positive_non_outlier_customer_count(history_of):
    indicators_df = history_of({1: [900, 901, 100, 99, 300], 2: [0, None]}).indicators
    assert collect_sorted_tuples(
        indicators_df, "unit_id", "period", "active_outlier", "dec_approx"
    ) == [
        (1, 202601, False, 10 / 900),
        (1, 202602, True, None),
        (1, 202603, False, 10 / 100),
        (1, 202604, True, None),
        (1, 202605, False, 10 / 300),
        (2, 202601, False, None),
        (2, 202602, False, None),
    ]


def test_reconfiguration_requires_sustained_level_shift(history_of):
    history = history_of(
        {
            1: [1000] * 3 + [4000] * 9,
            2: [9000] * 2 + [2000] * 3,
            3: [1000] * 9 + [4000] * 3,
            4: [4700] * 6 + [752] + [4700] * 5,
            5: [1000] + [4000] * 11,
            6: [0] * 3 + [4000] * 9,
        }
    )
    actual = collect_sorted_tuples(
        history.reconfigurations, "unit_id", "period", "median_before", "median_after"
    )
    assert actual == [(1, 202604, 1000, 4000), (2, 202603, 9000, 2000)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_top_share_uses_five_largest_outages(spark, partitions):
    durations_by_unit = {
        1: [6] * 10,
        2: [6, 12, 18],
        3: [0, 0],
        4: [*range(1, 101)],
        5: [6] * 5 + [-24],
    }
    records = [
        {"unit_id": unit_id, "period": 202601, "affected": 10, "minutes": minutes}
        for unit_id, durations in durations_by_unit.items()
        for minutes in durations
    ]
    schema = "unit_id int, period int, affected bigint, minutes bigint"
    facts_df = create_local_df(spark, records, schema)
    totals_df = rollup(facts_df.repartition(partitions))
    assert collect_sorted_tuples(
        totals_df, "unit_id", "events", "customer_hours", "top_share"
    ) == [
        (1, 10, 10.0, 0.5),
        (2, 3, 6.0, 1.0),
        (3, 2, 0.0, None),
        (4, 100, 50_500 / 60, 490 / 5050),
        (5, 6, 1.0, 5.0),
    ]


def test_period_coverage_requires_half_of_max_unit_count(spark):
    unit_counts = {202601: 100, 202602: 50, 202603: 49}
    rows = [
        make_indicator_row(unit_id, period)
        for period, count in unit_counts.items()
        for unit_id in range(count)
    ]
    assert Calendar.of(make_indicators_df(spark, rows)).covered == (202601, 202602)


def test_period_is_detectable_after_any_twelve_prior_periods(spark):
    periods = [201001, *trailing_periods(202601, 13)]
    calendar = Calendar.of(
        make_indicators_df(spark, [make_indicator_row(1, period) for period in periods])
    )
    assert calendar.detectable == calendar.detectable_in(None) == (202512, 202601)
    assert calendar.detectable_in(2025) == (202512,)


def test_missing_submission_fails_without_lowering_typical_unit_count(spark):
    unit_counts = {202602: 4, 202603: 4, 202604: 4, 202605: 2, 202607: 1}
    rows = [
        make_indicator_row(unit_id, period)
        for period, count in unit_counts.items()
        for unit_id in range(count)
    ]
    submissions_df = submission_failures(
        make_indicators_df(spark, rows), [202601, *unit_counts, 202608, 202609]
    )
    assert collect_sorted_tuples(
        submissions_df, "period", "units", "typical_units", "failed"
    ) == [
        (202602, 4, 4.0, False),
        (202603, 4, 4.0, False),
        (202604, 4, 4.0, False),
        (202605, 2, 4.0, False),
        (202607, 1, 4.0, True),
        (202608, 0, 4.0, True),
        (202609, 0, 4.0, True),
    ]
