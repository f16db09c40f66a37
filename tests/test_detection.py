"""Tests for anomaly detection results and invariants on synthetic time series."""

import random

import pytest

from darkhours import Rules, schemas
from darkhours.functions.periods import trailing_periods
from darkhours.operators.coverage import Calendar
from darkhours.operators.detection import detect
from darkhours.operators.seasonality import BASELINE_COLUMNS, seasonal_index
from darkhours.operators.timelines import build_unit_timelines
from darkhours.rules import DEFAULT_RULES
from darkhours.sources.frames import create_local_df
from tests.builders import (
    make_indicators_df,
    collect_as_dict,
    collect_sorted_tuples,
    make_indicator_row,
)

TARGET_PERIOD = 202601
HISTORY_PERIODS = trailing_periods(202512, 12)
NEUTRAL_SEASONAL_FACTORS = dict.fromkeys(range(1, 13), 1.0)


def make_history_rows(unit_id: int, periods=HISTORY_PERIODS, **fields) -> list[dict]:
    """Build one indicator row per period, with DEC values 1, 2, 3 and so on.

    Twelve periods give quartiles of 3.75, 6.5 and 9.25, and IQR fences of 17.5 and 25.75.
    """
    return [
        make_indicator_row(unit_id, period, dec, **fields)
        for dec, period in enumerate(periods, 1)
    ]


def run_detection(
    spark,
    rows,
    target_periods=(TARGET_PERIOD,),
    factors=None,
    shifts=(),
    rules=DEFAULT_RULES,
):
    indicators_df = make_indicators_df(spark, rows)
    if factors is None:
        index_df = seasonal_index(indicators_df, target_periods)
    else:
        index_rows = [
            {"period": TARGET_PERIOD, "calendar_month": m, "factor": f}
            for m, f in factors.items()
        ]
        index_df = create_local_df(spark, index_rows, schemas.SEASONAL_INDEX_SCHEMA)
    timelines = build_unit_timelines(
        indicators_df, Calendar.of(indicators_df), target_periods, rules
    )
    return detect(
        timelines,
        index_df,
        create_local_df(spark, shifts, schemas.RECONFIGURATIONS_SCHEMA),
        rules,
    )


def test_severity_thresholds_are_exclusive(spark):
    expected = {
        1.6: "drop",
        1.625: "normal",
        17.5: "normal",
        17.6: "moderate",
        25.75: "moderate",
        25.8: "high",
    }
    rows = []
    for unit_id, dec in enumerate(expected, start=1):
        rows += [
            *make_history_rows(unit_id),
            make_indicator_row(unit_id, TARGET_PERIOD, dec),
        ]
    result_df = run_detection(spark, rows, factors=NEUTRAL_SEASONAL_FACTORS)
    assert collect_as_dict(result_df, "dec_approx", "severity") == expected
    assert set(collect_sorted_tuples(result_df, *BASELINE_COLUMNS)) == {
        (12, 3.75, 6.5, 9.25, 5.5, 17.5)
    }

    lenient_df = run_detection(
        spark, rows, factors=NEUTRAL_SEASONAL_FACTORS, rules=Rules(high_fence=4.0)
    )
    assert collect_as_dict(lenient_df, "dec_approx", "severity") == expected | {
        25.8: "moderate"
    }


def test_status_is_first_matching_skip_reason(spark):
    cases = {
        0: ("invalid_unit", {"period_covered": False}),
        1: ("low_coverage", {"period_covered": False, "active_outlier": True}),
        2: ("low_coverage", {"utility_covered": False}),
        3: ("active_outlier", {"active_outlier": True, "dec": None}),
        4: ("bad_denominator", {"active": None, "dec": None}),
        5: ("bad_denominator", {"active": 99}),
        6: ("evaluated", {"active": 100}),
    }
    rows = [
        *make_history_rows(7, HISTORY_PERIODS[1:]),
        make_indicator_row(7, TARGET_PERIOD),
        make_indicator_row(8, TARGET_PERIOD),
    ]
    rows += [
        make_indicator_row(9, HISTORY_PERIODS[0], utility_covered=False),
        *make_history_rows(9, [*HISTORY_PERIODS[1:], TARGET_PERIOD]),
    ]
    for unit_id, (_, fields) in cases.items():
        rows += [
            *make_history_rows(unit_id),
            make_indicator_row(unit_id, TARGET_PERIOD, **fields),
        ]
    result_df = run_detection(spark, rows)
    expected = {unit_id: status for unit_id, (status, _) in cases.items()}
    assert collect_as_dict(result_df, "unit_id", "status") == expected | dict.fromkeys(
        [7, 8, 9], "no_baseline"
    )
    assert collect_sorted_tuples(
        result_df.filter("severity IS NOT NULL"), "unit_id"
    ) == [(6,)]


def test_missing_units_are_assigned_absence_reason(spark):
    rows = [
        row
        for unit_id in range(100, 110)
        for row in make_history_rows(unit_id, [202412, *HISTORY_PERIODS, TARGET_PERIOD])
    ]
    rows += make_history_rows(1, [202412, *HISTORY_PERIODS[-5:]])
    rows += make_history_rows(2, HISTORY_PERIODS[-7:-1])
    rows += make_history_rows(3, HISTORY_PERIODS[-8:-2])
    rows += make_history_rows(4, HISTORY_PERIODS[:6], utility_id=2)
    absent_df = run_detection(spark, rows).filter("unit_id < 100")
    columns = ("unit_id", "status", "absence_reason", "last_seen", "points", "affected")
    assert collect_sorted_tuples(absent_df, *columns) == [
        (2, "absent", "unit_isolated", 202511, 6, None),
        (3, "absent", "unit_retired", 202510, 6, None),
        (4, "absent", "utility_absent", 202506, 6, None),
    ]


def test_submission_gaps_take_precedence_over_unit_gaps(spark):
    missing_period = HISTORY_PERIODS[2]
    sparse_period = HISTORY_PERIODS[5]
    periods = [
        period
        for period in [*HISTORY_PERIODS, TARGET_PERIOD]
        if period != missing_period
    ]
    covered_periods = [period for period in periods if period != sparse_period]
    rows = (
        make_history_rows(1, periods)
        + make_history_rows(2, covered_periods)
        + make_history_rows(3, covered_periods[:1] + covered_periods[3:])
    )
    rows += (
        make_history_rows(4, covered_periods[-3:])
        + make_history_rows(5, [TARGET_PERIOD])
        + make_history_rows(6, covered_periods)
        + make_history_rows(7, covered_periods)
    )
    result_df = run_detection(spark, rows).filter("unit_id <= 5")
    assert collect_sorted_tuples(
        result_df, "unit_id", "submission_gaps", "unit_gaps", "gappy_baseline"
    ) == [
        (1, 1, 0, True),
        (2, 1, 0, True),
        (3, 1, 2, True),
        (4, 0, 0, False),
        (5, None, None, False),
    ]


def test_context_flags_and_score(spark):
    rows = [
        *make_history_rows(1),
        make_indicator_row(1, TARGET_PERIOD, 12, top_share=0.7),
    ]
    rows += [make_indicator_row(2, period) for period in HISTORY_PERIODS]
    rows += [
        make_indicator_row(2, TARGET_PERIOD, 1.01, top_share=0.69),
        make_indicator_row(3, TARGET_PERIOD, top_share=None),
    ]
    reconfigurations = [
        {"unit_id": 1, "period": TARGET_PERIOD},
        {"unit_id": 2, "period": TARGET_PERIOD + 1},
    ]
    result_df = run_detection(
        spark, rows, factors=NEUTRAL_SEASONAL_FACTORS, shifts=reconfigurations
    )
    assert collect_sorted_tuples(
        result_df, "unit_id", "severity", "iqr_score", "concentrated", "reconfigured"
    ) == [
        (1, "normal", 1.0, True, True),
        (2, "high", None, False, False),
        (3, None, None, None, False),
    ]


def test_seasonal_peak_does_not_trigger_alert(spark):
    def make_january_peak_rows(unit_id: int, target_dec: float) -> list[dict]:
        periods = trailing_periods(202512, 24)
        history_rows = [
            make_indicator_row(
                unit_id,
                period,
                (8 if period % 100 == 1 else 1) * (1 + period // 100 % 2),
            )
            for period in periods
        ]
        return [*history_rows, make_indicator_row(unit_id, TARGET_PERIOD, target_dec)]

    result_df = run_detection(
        spark, make_january_peak_rows(1, 16) + make_january_peak_rows(2, 80)
    )
    assert collect_sorted_tuples(result_df, "unit_id", "dec_norm", "severity") == [
        (1, 16 / 6, "normal"),
        (2, 80 / 6, "high"),
    ]


def test_months_with_zero_seasonal_factor_are_excluded(spark):
    rows = [
        *make_history_rows(1, [202412, *HISTORY_PERIODS]),
        make_indicator_row(1, TARGET_PERIOD, 1000),
    ]
    result_df = run_detection(spark, rows, factors=NEUTRAL_SEASONAL_FACTORS | {1: 0.0})
    assert collect_sorted_tuples(result_df, "points", "dec_norm", "severity") == [
        (12, None, "normal")
    ]
    zero_dec_df = make_indicators_df(
        spark, [make_indicator_row(1, period, 0) for period in HISTORY_PERIODS]
    )
    assert (
        collect_sorted_tuples(
            seasonal_index(zero_dec_df, [TARGET_PERIOD]), "points", "factor"
        )
        == [(1, None)] * 12
    )


@pytest.fixture(scope="module")
def noisy_rows() -> list[dict]:
    rng = random.Random(5)
    return [
        make_indicator_row(
            unit_id, period, rng.lognormvariate(0, 1), utility_id=unit_id % 3
        )
        for unit_id in range(1, 13)
        for period in trailing_periods(202603, 20)
        if rng.random() < 0.85
    ]


def test_multi_period_detection_matches_single_period_runs(spark, noisy_rows):
    target_periods = [202512, 202601, 202602]
    expected = [
        row
        for period in target_periods
        for row in collect_sorted_tuples(run_detection(spark, noisy_rows, [period]))
    ]
    assert (
        collect_sorted_tuples(run_detection(spark, noisy_rows[::-1], target_periods))
        == expected
    )


def test_baseline_ignores_current_and_future_periods(spark, noisy_rows):
    inflated_rows = [
        row | {"dec_approx": 1e6} if row["period"] >= TARGET_PERIOD else row
        for row in noisy_rows
    ]
    before = collect_sorted_tuples(
        run_detection(spark, noisy_rows), "unit_id", *BASELINE_COLUMNS
    )
    after = collect_sorted_tuples(
        run_detection(spark, inflated_rows), "unit_id", *BASELINE_COLUMNS
    )
    assert before == after
