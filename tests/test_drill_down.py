"""Tests for drill-down components and the absence report against hand-computed values."""

from darkhours import Reports, StoredHistory
from darkhours.operators.reports import detail, fleets
from darkhours.schemas import SEASONAL_INDEX_SCHEMA, UNITS_SCHEMA
from darkhours.sources.frames import create_local_df
from tests.builders import (
    make_detections_df,
    make_fact_row,
    make_facts_df,
    make_indicators_df,
    collect_sorted_tuples,
    make_indicator_row,
    make_detection_row,
)

MARCH = 202603


def test_top_causes_break_ties_by_name_with_nulls_last(spark):
    cause_hours = [("b", 2), (None, 2), ("a", 1), ("a", 1), ("z", 3), ("A ", -1)]
    facts_df = make_facts_df(
        spark,
        [
            make_fact_row(cause=cause, minutes=60 * hours)
            for cause, hours in cause_hours
        ],
    )
    causes = collect_sorted_tuples(
        detail.get_top_causes(facts_df, 4), "place", "cause", "events", "customer_hours"
    )
    assert causes == [
        (1, "z", 1, 30),
        (2, "a", 2, 20),
        (3, "b", 1, 20),
        (4, None, 1, 20),
    ]


def test_top_feeders_rank_only_named_feeders_from_new_layout(spark):
    ineligible_rows = [
        make_fact_row(feeder=""),
        make_fact_row(feeder="L", layout="legacy"),
        make_fact_row(feeder="D", period=202512),
    ]
    eligible_rows = [
        make_fact_row(feeder="B", period=202601),
        make_fact_row(feeder="B"),
        make_fact_row(feeder="A"),
    ]
    feeders_df = detail.get_top_feeders(
        make_facts_df(spark, ineligible_rows + eligible_rows)
    )
    expected = [(202601, 1, "B"), (MARCH, 1, "A"), (MARCH, 2, "B")]
    assert collect_sorted_tuples(feeders_df, "period", "place", "feeder") == expected


def test_series_band_uses_seasonal_index_of_report_period(spark):
    indicator_rows = [
        *(make_indicator_row(1, period) for period in (202503, 202602, 202604)),
        make_indicator_row(2, MARCH),
    ]
    detection_rows = [
        make_detection_row(1, MARCH, baseline_median=2.0, alert_limit=5.0),
        make_detection_row(2, 202602, baseline_median=9.0, alert_limit=9.0),
    ]
    factors = [(MARCH, 3, 3.0), (MARCH, 2, 0.5), (202602, 4, 9.0)]
    index_rows = [
        dict(zip(("period", "calendar_month", "factor"), entry)) for entry in factors
    ]
    band_df = detail.compute_series_band(
        make_indicators_df(spark, indicator_rows),
        make_detections_df(spark, detection_rows),
        create_local_df(spark, index_rows, SEASONAL_INDEX_SCHEMA),
        MARCH,
    )
    assert collect_sorted_tuples(
        band_df, "unit_id", "period", "band_median", "band_limit", "same_month"
    ) == [
        (1, 202503, 6, 15, True),
        (1, 202602, 1, 2.5, False),
        (1, 202604, 2, 5, False),
        (2, MARCH, None, None, True),
    ]


def test_absences_are_grouped_by_reason_with_since_period(spark):
    absences = [(5, "unit_retired", 202510), (4, "unit_retired", 202511)]
    absences += [(3, "utility_absent", 202602), (2, "unit_isolated", 202602)]
    rows = [
        make_detection_row(
            unit_id, MARCH, None, absence_reason=reason, last_seen=last_seen
        )
        for unit_id, reason, last_seen in absences
    ]
    schema = "utility_id bigint, utility_code string, last_submission int"
    utilities_df = create_local_df(
        spark, [{"utility_id": 1, "last_submission": 202605}], schema
    )
    groups_df = fleets.group_absences(
        make_detections_df(spark, [*rows, make_detection_row(1, MARCH)]), utilities_df
    )
    assert collect_sorted_tuples(
        groups_df, "place", "absence_reason", "unit_ids", "since"
    ) == [
        (1, "unit_retired", [4, 5], 202511),
        (2, "unit_isolated", [2], None),
        (3, "utility_absent", [3], 202605),
    ]


def test_outage_lookup_returns_only_requested_unit_periods_with_dec_contribution(
    spark, store
):
    matching_rows = [
        make_fact_row("A", minutes=90),
        make_fact_row("B", minutes=-30),
        make_fact_row("C", unit_id=11, period=202602),
    ]
    unmatched_rows = [make_fact_row("D", period=202602), make_fact_row("E", unit_id=11)]
    store.facts.write(make_facts_df(spark, matching_rows + unmatched_rows))
    indicator_rows = [
        make_indicator_row(10, MARCH, active=200),
        make_indicator_row(11, 202602, active=0),
    ]
    store.indicators.write(
        make_indicators_df(spark, [*indicator_rows, make_indicator_row(11, MARCH)])
    )
    store.units.write(
        create_local_df(spark, [{"unit_id": 10}, {"unit_id": 11}], UNITS_SCHEMA)
    )
    outages_df = Reports(StoredHistory(store)).outages([(10, MARCH), (11, 202602)])
    actual = collect_sorted_tuples(
        outages_df, "outage_code", "customer_hours", "dec_part"
    )
    assert actual == [("A", 15, 0.075), ("B", -5, -0.025), ("C", 10, None)]
