"""Tests for the study operators, using synthetic rows and hand-calculated expected values."""

from datetime import datetime, timedelta

import pytest
from pytest import approx

from darkhours.functions.periods import trailing_periods
from darkhours.operators.coverage import Calendar
from darkhours.operators.studies import calibration, corrections, impact
from darkhours.operators.studies.lineage import find_connected_units
from darkhours.operators.studies.peaks import compute_monthly_peaks
from darkhours.operators.studies.polish import fit_median_polish
from darkhours.operators.timelines import build_unit_timelines
from darkhours.schemas import SEASONAL_INDEX_SCHEMA
from darkhours.sources.frames import create_local_df
from tests.builders import (
    START,
    make_detections_df,
    make_fact_row,
    make_facts_df,
    make_indicators_df,
    collect_as_dict,
    collect_sorted_tuples,
    make_indicator_row,
    make_detection_row,
)

MARCH = 202603


@pytest.fixture
def in_march(spark):
    """Return a factory for March's timelines and seasonal index, given DEC series ending in March."""

    def build_inputs(
        dec_by_unit: dict[int, list[float]], seasonal_factors: dict[int, float]
    ):
        indicator_rows = [
            make_indicator_row(unit_id, period, dec)
            for unit_id, dec_values in dec_by_unit.items()
            for period, dec in zip(trailing_periods(MARCH, len(dec_values)), dec_values)
        ]
        indicators_df = make_indicators_df(spark, indicator_rows)
        index_rows = [
            {
                "period": MARCH,
                "calendar_month": month,
                "factor": seasonal_factors.get(month, 1.0),
            }
            for month in range(1, 13)
        ]
        timelines_df = build_unit_timelines(
            indicators_df, Calendar.of(indicators_df), [MARCH]
        )
        return timelines_df, create_local_df(spark, index_rows, SEASONAL_INDEX_SCHEMA)

    return build_inputs


def test_log_fences_scale_by_powers_of_quartile_ratio(in_march):
    # The quartiles are 1 and 4, so the log-scale Tukey fences are 1/8, 32 and 256.
    dec_history = [1] * 6 + [4] * 6
    current_dec = {1: 0, 2: 0.12, 3: 0.13, 4: 31, 5: 33, 6: 255, 7: 257}
    dec_by_unit = {unit_id: [*dec_history, dec] for unit_id, dec in current_dec.items()}
    severity_rows = sorted(
        calibration.compare_log_scale_severity(*in_march(dec_by_unit, {})).collect()
    )
    expected = [None, "drop", "normal", "normal", "moderate", "moderate", "high"]
    assert [row.log_severity for row in severity_rows] == expected
    assert severity_rows[3][2:] == ("high", "normal", approx(1 / 8), approx(32))


def test_baseline_windows_trade_off_sample_size_and_bias(in_march):
    # Both units had a DEC of 1 in every month except last March (DEC 4, seasonal factor 4).
    dec_history = [1, 1, 4, *[1] * 11]
    comparison_df = calibration.compare_baseline_windows(
        *in_march({1: [*dec_history, 4], 2: [*dec_history, 4.5]}, {3: 4.0})
    )
    assert collect_sorted_tuples(comparison_df.drop("period")) == [
        ("adjacent_months", 2, 3, approx(1.5 / 3), 0, 0),
        ("same_month", 2, 1, 1, 1, 1),
        ("whole_history", 2, 14, approx(4.25 / 14), 2, 1),
    ]


def test_concentration_threshold_is_inclusive(spark):
    alert_rows = [
        make_detection_row(unit_id, MARCH, "high", top_share=share)
        for unit_id, share in enumerate([0.69, 0.7, 0.9, None])
    ]
    detections_df = make_detections_df(
        spark, [*alert_rows, make_detection_row(9, MARCH, "drop", top_share=1.0)]
    )
    sweep_df = calibration.sweep_concentration_thresholds(detections_df, (70, 90))
    assert collect_sorted_tuples(sweep_df) == [
        (MARCH, 70, 4, 2, 0.5, 0.7),
        (MARCH, 90, 4, 1, 0.25, 0.7),
    ]


def test_detection_diff_returns_only_changed_outcomes_in_common_periods(spark):
    old_rows = [
        make_detection_row(1, MARCH),
        make_detection_row(2, MARCH),
        make_detection_row(3, MARCH),
        make_detection_row(1, 202602),
    ]
    new_rows = [
        make_detection_row(1, MARCH, dec_approx=2.0),
        make_detection_row(2, MARCH, "high"),
        make_detection_row(4, MARCH, None),
    ]
    changed_df = calibration.find_changed_detections(
        make_detections_df(spark, old_rows), make_detections_df(spark, new_rows)
    )
    outcomes = collect_sorted_tuples(
        changed_df, "unit_id", "old_outcome", "new_outcome"
    )
    assert outcomes == [(2, "normal", "high"), (3, "normal", None), (4, None, "absent")]


def test_alert_profile_compares_outage_stats_with_unit_baseline(spark):
    baseline_rows = [
        make_fact_row(period=202601, minutes=10),
        *[make_fact_row(period=202602, minutes=30, affected=20)] * 2,
    ]
    march_rows = [
        make_fact_row(minutes=minutes, affected=1)
        for minutes in (-1, 0, 10_080, 10_081)
    ]
    outage_stats_df = impact.compute_outage_stats(
        make_facts_df(
            spark, [*baseline_rows, *march_rows, make_fact_row(period=202604)]
        )
    )
    detections_df = make_detections_df(
        spark, [make_detection_row(10, MARCH, "high"), make_detection_row(10, 202602)]
    )
    expected = (4, 5040, 5040, 1, approx(10_081 / 20_160), 1.5, 20, 15)
    assert collect_sorted_tuples(
        impact.profile_alerts(outage_stats_df, detections_df)
    ) == [(MARCH, 10, *expected)]


def test_net_indicators_include_outages_with_null_exclusion_flag(spark):
    affected_by_flag = {True: 100, False: 20, None: 30}
    fact_rows = [
        make_fact_row(minutes=120, excluded=flag, affected=count)
        for flag, count in affected_by_flag.items()
    ]
    fact_rows += [make_fact_row(unit_id=11), make_fact_row(period=202512)]
    indicator_rows = [
        make_indicator_row(10, MARCH),
        make_indicator_row(11, MARCH, None),
        make_indicator_row(10, 202512),
    ]
    net_df = impact.compute_indicators_net_of_exclusions(
        make_indicators_df(spark, indicator_rows), make_facts_df(spark, fact_rows)
    )
    actual = collect_sorted_tuples(
        net_df, "unit_id", "excluded_events", "net_dec", "net_fec"
    )
    assert actual == [(10, 1, 0.1, 0.05), (11, 0, None, None)]


def test_unit_is_counted_in_every_state_where_it_has_outages(spark, states):
    unit_municipalities = [
        (10, 3_550_308),
        (10, 3_304_557),
        (11, 3_500_105),
        (12, 3_500_105),
        (12, None),
    ]
    fact_rows = [
        make_fact_row(unit_id=unit_id, municipality=code)
        for unit_id, code in unit_municipalities
    ]
    detection_rows = [
        make_detection_row(10, MARCH, "high"),
        make_detection_row(11, MARCH, "moderate"),
        make_detection_row(12, MARCH),
    ]
    mixed_layout_df = make_facts_df(spark, [*fact_rows, make_fact_row(layout="legacy")])
    assert collect_sorted_tuples(
        impact.compute_state_impact(
            mixed_layout_df, make_detections_df(spark, detection_rows), states
        )
    ) == [
        ("RJ", MARCH, 1, 10, 10, 1, 1, 1),
        ("SP", MARCH, 3, 30, 30, 3, 2, 1),
        ("unknown", MARCH, 1, 10, 10, 1, 0, 0),
    ]


def test_shared_feeders_connect_units_transitively_within_utility(spark):
    feeder_edges = [
        (3, "a", 202601),
        (2, "a", 202602),
        (2, "b", MARCH),
        (1, "b", MARCH),
    ]
    feeder_edges += [(0, "a", 202512), (1, "", MARCH), (4, "", MARCH)]
    fact_rows = [
        make_fact_row(unit_id=unit_id, feeder=feeder, period=period)
        for unit_id, feeder, period in feeder_edges
    ]
    other_utility_row = make_fact_row(unit_id=5, feeder="a", utility_id=2)
    assert collect_sorted_tuples(
        find_connected_units(make_facts_df(spark, [*fact_rows, other_utility_row]))
    ) == [
        (0, 0, 1, 202512, 202512, 202512),
        (1, 1, 3, MARCH, MARCH, 202601),
        (2, 1, 3, 202602, MARCH, 202601),
        (3, 1, 3, 202601, 202601, 202601),
        (4, 4, 1, MARCH, MARCH, MARCH),
        (5, 5, 1, MARCH, MARCH, MARCH),
    ]


def test_median_polish_recovers_levels_and_seasonality_despite_outlier(spark):
    unit_levels = {1: 1, 2: 10, 3: 100}
    seasonal_factors = {202601: 0.5, 202602: 1, MARCH: 2}
    expected_rows = [
        (unit_id, period, level, factor, 7 if (unit_id, period) == (2, MARCH) else 1)
        for unit_id, level in unit_levels.items()
        for period, factor in seasonal_factors.items()
    ]
    indicator_rows = [
        make_indicator_row(unit_id, period, level * factor * residual)
        for unit_id, period, level, factor, residual in expected_rows
    ]
    fitted_df = fit_median_polish(
        make_indicators_df(spark, [*indicator_rows, make_indicator_row(4, MARCH, 0)]),
        sweeps=2,
    )
    assert collect_sorted_tuples(fitted_df.drop("dec_approx")) == [
        approx(row) for row in expected_rows
    ]


def test_monthly_peak_includes_carryover_outages_and_treats_end_time_as_exclusive(
    spark,
):
    def make_outage(
        day_of_year: int,
        start_hour: int,
        duration_hours: int,
        affected: int,
        unit_id: int = 10,
    ) -> dict:
        start = datetime(2026, 1, 1, start_hour) + timedelta(days=day_of_year - 1)
        return make_fact_row(
            start=start, minutes=60 * duration_hours, affected=affected, unit_id=unit_id
        )

    january_rows = [
        make_outage(5, 8, 2, 7),
        make_outage(5, 10, 1, 7),
        make_outage(9, 0, 0, 99),
        make_outage(31, 20, 72, 5),
    ]
    february_rows = [
        make_outage(33, 6, 1, 1),
        make_outage(33, 6, 2, 2, unit_id=11),
        make_outage(40, 0, 1, 7),
        make_outage(41, 0, -1, 99),
    ]
    assert collect_sorted_tuples(
        compute_monthly_peaks(make_facts_df(spark, january_rows + february_rows))
    ) == [
        (1, 202601, 7, datetime(2026, 1, 5, 8), 1, 1),
        (1, 202602, 8, datetime(2026, 2, 2, 6), 3, 2),
    ]


def test_stale_facts_are_classified_as_rekeyed_start_corrected_or_withdrawn(spark):
    later_start = START + timedelta(minutes=5)
    affected_by_code = {
        "feeder": 1,
        "start": 2,
        "gone": 4,
        "reused": 8,
        "twin": 16,
        "same": 32,
    }
    duplicate_code_row = make_fact_row("twin", later_start, 55)
    old_rows = [
        *(
            make_fact_row(code, affected=count)
            for code, count in affected_by_code.items()
        ),
        duplicate_code_row,
    ]
    new_rows = [
        make_fact_row("feeder", feeder="F2"),
        make_fact_row("start", later_start, 55),
        make_fact_row("reused", datetime(2026, 6, 1)),
        make_fact_row("same"),
        duplicate_code_row,
    ]
    stale_summary_df = corrections.summarize_stale_facts(
        make_facts_df(spark, old_rows), make_facts_df(spark, new_rows)
    )
    expected = {"rekeyed": 1, "start_corrected": 2, "withdrawn": 4 + 8 + 16}
    assert collect_as_dict(stale_summary_df, "fate", "affected") == expected


def test_update_to_null_counts_as_correction(spark):
    old_rows = [
        make_fact_row("A", cause="x"),
        make_fact_row("B"),
        make_fact_row("C"),
        make_fact_row("D"),
        make_fact_row("gone"),
    ]
    new_rows = [
        make_fact_row("A"),
        make_fact_row("B", affected=1, cause="y"),
        make_fact_row("C"),
        make_fact_row("D"),
        make_fact_row("new"),
    ]
    corrected_fields_df = corrections.count_corrected_fields(
        make_facts_df(spark, old_rows), make_facts_df(spark, new_rows)
    )
    assert collect_sorted_tuples(corrected_fields_df) == [
        (1, "affected", 1, 4, 0.25),
        (1, "cause", 2, 4, 0.5),
    ]


def test_reporting_delays_can_cross_year_boundaries_or_be_negative(spark):
    fact_rows = [
        make_fact_row(),
        make_fact_row(period=202602),
        make_fact_row(start=datetime(2025, 12, 31), period=202602),
    ]
    delays_df = corrections.compute_reporting_delays(make_facts_df(spark, fact_rows))
    assert collect_as_dict(delays_df, "months_late", "events") == {-1: 1, 0: 1, 2: 1}
