"""Check data profiles of small and empty releases against hand-calculated values."""

from datetime import datetime

import pytest
from pytest import approx

from darkhours import profile
from darkhours.errors import InvalidRequest
from darkhours.operators.profiling import series, structure, values
from darkhours.operators.profiling.keys import find_duplicate_rows, compute_key_overlap
from darkhours.operators.validation import (
    count_ownership_claims,
    find_ownership_conflicts,
)
from darkhours.schemas import OUTAGE_KEY
from darkhours.sources.layouts import LEGACY, NEW
from tests.builders import START, collect_as_dict, outage, collect_sorted_tuples

EMPTY_PROFILES = {
    "overview": ("new", 26, 0, 0, 0, 0, None, None, None, None),
    "lengths": (0, 0, 0, 0, 0, 0, None, None, None),
    "dec": (0, None, None, None, None),
    "bounds": (0, 0, None, None),
    "count-stability": (0, 0, 0, None, None, None, None, 0, []),
    "exclusions": (0, 0, 0, None, None, None, None),
    "municipalities": (0, 0, 0, 0, 0, 0, [], []),
}


@pytest.mark.parametrize("name", EMPTY_PROFILES)
def test_empty_release_has_zero_counts_and_null_quantiles(make_release, name):
    result = profile([make_release(NEW, [], "empty")], name)
    assert collect_sorted_tuples(result) == [("empty", *EMPTY_PROFILES[name])]


def test_unknown_profile_raises_invalid_request(make_release):
    with pytest.raises(InvalidRequest, match="overview"):
        profile([make_release(NEW, [])], "nothing")


def test_key_comparison_is_null_safe(make_release):
    null_key_outage = outage(started_at=None, feeder=None)
    old_df = make_release(
        LEGACY, [null_key_outage, null_key_outage, outage(feeder="")]
    ).rows
    new_df = make_release(NEW, [null_key_outage, outage(feeder=" ")]).rows
    assert (
        collect_sorted_tuples(
            find_duplicate_rows(old_df, OUTAGE_KEY), "started_at", "copies"
        )
        == [(None, 2)] * 2
    )
    overlap_df = compute_key_overlap(
        {"a": old_df, "b": new_df}, [("a", "b")], {"feeder": ["feeder"]}
    )
    assert collect_sorted_tuples(overlap_df, "in_both", "only_old", "only_new") == [
        (1, 1, 1)
    ]


@pytest.fixture
def profile_of(make_release):
    def run_profile(name: str, outages: list[dict], layout=NEW) -> list[tuple]:
        return collect_sorted_tuples(
            profile([make_release(layout, outages)], name).drop("release_name")
        )

    return run_profile


def make_outage_in_month(month: int, year: int = 2026, **fields) -> dict:
    return outage(start=datetime(year, month, 1), **fields)


def test_overview_distinguishes_start_months_from_periods(profile_of):
    rows = [
        outage(),
        make_outage_in_month(1, unit_id=11, declared_month=5),
        outage(started_at=None),
    ]
    expected = ("new", 26, 3, 2, 1, 2, datetime(2026, 1, 1), START, 202603, 202605)
    assert profile_of("overview", rows) == [expected]


def test_schema_drift_ignores_column_name_case(spark):
    old_df = spark.range(1).selectExpr("1 AS Kept", "1 AS changed", "1 AS gone")
    new_df = spark.range(1).selectExpr("2 AS kept", "'1' AS changed", "1 AS fresh")
    drift = collect_as_dict(
        structure.detect_schema_drift(old_df, new_df), "column_name", "drift"
    )
    assert drift == {
        "kept": "same",
        "changed": "retyped",
        "gone": "removed",
        "fresh": "added",
    }


def test_wider_candidate_keys_have_higher_cardinality(profile_of):
    rows = [outage(), outage(unit_id=11), outage(feeder=None), outage(started_at=None)]
    assert profile_of("keys", rows, LEGACY) == [
        ("code", 4, 1, 0, 4, 4, False),
        ("feeder", 4, 3, 2, 4 / 3, 2, False),
        ("full", 4, 4, 4, 1, 1, True),
        ("start", 4, 2, 1, 2, 3, False),
        ("unit", 4, 3, 2, 4 / 3, 2, False),
    ]
    assert [row[1:] for row in profile_of("keys", [])] == [
        (0, 0, 0, None, None, True)
    ] * 6


def test_duplicates_are_classified_by_end_time_precision(profile_of):
    rows = [outage(), outage(seconds=3601), outage(ended_at=None), outage("single")]
    assert profile_of("repeats", rows) == [(1, 1, 3, 1, 1)]


def test_affected_equal_to_active_is_within_bounds(profile_of):
    rows = [
        outage(affected=1000),
        outage(affected=1001),
        outage(affected=5000, active=None),
    ]
    assert profile_of("bounds", rows) == [(3, 1, 5000, 1000)]


def test_mode_ignores_nulls_and_breaks_ties_by_larger_value(profile_of):
    rows = [outage(active=count) for count in (1, 5, 5, 7, 7, 9, None, None, None)]
    assert profile_of("counts", rows) == [(10, 202603, 4, 7, 1, 9)]


def test_count_stability_does_not_flag_ratio_of_exactly_three(profile_of):
    counts = [(1, 1, 100), (1, 1, 300), (2, 1, 100), (2, 2, 400), (3, 1, 50), (3, 2, 0)]
    rows = [
        make_outage_in_month(month, unit_id=unit_id, active=count)
        for unit_id, month, count in counts
    ]
    expected = (5, 1, 3, 3, approx(3.9), approx(3.98), 4, 1, [2])
    assert profile_of("count-stability", rows) == [expected]


def test_count_outliers_differ_from_median_by_more_than_factor_of_three(profile_of):
    counts = (99, 100, 300, 900, 901, 0)
    rows = [
        make_outage_in_month(month, active=count)
        for month, count in enumerate(counts, start=1)
    ]
    assert profile_of("count-outliers", rows) == [
        (10, 202601, 99, 300, 0.33, 1),
        (10, 202605, 901, 300, 901 / 300, 1),
    ]


def test_duration_profile_at_day_and_week_boundaries(profile_of):
    rows = [
        outage(seconds=60 * minutes) for minutes in (-1, 0, 1440, 1441, 10_080, 10_081)
    ]
    expected = (1, 6, 1, 1, 3, 1, 1440.5, approx(10_080.75), 10_081)
    assert profile_of("lengths", [*rows, outage(ended_at=None)]) == [expected]


def test_raw_series_monthly_profile_quantiles_and_year_over_year_ratio(make_release):
    def make_series_df(*rows: dict):
        return series.build_raw_series(make_release(NEW, list(rows)).rows)

    negative_duration = make_outage_in_month(1, seconds=-60)
    zero_customers = make_outage_in_month(1, unit_id=11, active=0)
    new_df = make_series_df(
        *[make_outage_in_month(1)] * 3,
        negative_duration,
        zero_customers,
        make_outage_in_month(2),
    )
    prior_january_rows = [
        make_outage_in_month(1, 2025, seconds=7200),
        make_outage_in_month(1, 2025, unit_id=11),
    ]
    old_df = make_series_df(*prior_january_rows, make_outage_in_month(2, 2025))
    monthly_profile = collect_sorted_tuples(series.profile_months(new_df))
    assert monthly_profile == [(202601, 2, 2, 0.03, 100), (202602, 1, 1, 0.01, 50)]
    assert collect_sorted_tuples(series.compute_dec_quantiles(new_df)) == [
        approx((2, 0.02, 0.028, 0.0298, 0.03))
    ]
    assert collect_sorted_tuples(
        series.compute_median_ratio(old_df, new_df, months=[1])
    ) == [(2, 2, 1.25)]


def test_value_frequencies_include_null_and_rank_it_last_in_ties(make_release):
    df = make_release(LEGACY, [outage(motive=m) for m in (0, 0, None, 10, 9)]).rows
    actual = collect_sorted_tuples(
        values.compute_value_frequencies(df, "motive"), "place", "field_value", "pct"
    )
    assert actual == [(1, "0", 40), (2, "10", 20), (3, "9", 20), (4, None, 20)]


def test_any_reason_except_exact_sentinel_counts_as_exclusion(profile_of):
    reasons = [(1, "Não houve Expurgo"), (1, "não houve expurgo"), (2, None), (2, None)]
    rows = [
        outage(unit_id=unit_id, exclusion_reason=reason) for unit_id, reason in reasons
    ]
    assert profile_of("exclusions", rows) == [approx((4, 2, 1, 25, 0.25, 0.45, 0.495))]


def test_cause_spelling_variants_normalize_to_same_value(make_release, profile_of):
    causes = ["Rede - Árvore", "REDE;arvore", "REDE;arvore", "Raio", None]
    rows = [outage(cause=cause) for cause in causes]
    assert collect_sorted_tuples(
        values.profile_cause_normalization(make_release(LEGACY, rows).rows)
    ) == [
        ("REDE;arvore", "REDE|ARVORE", 2, 2),
        ("Raio", "RAIO", 1, 1),
        ("Rede - Árvore", "REDE|ARVORE", 1, 2),
    ]
    assert profile_of("causes", rows, LEGACY) == [("cause", 3), ("cause_normalized", 2)]


def test_municipality_codes_require_seven_digits(make_release, profile_of):
    codes = [
        (1, 1_000_000),
        (1, 9_999_999),
        (1, None),
        (1, 999_999),
        *[(2, 35_000_000)] * 2,
    ]
    rows = [
        outage(utility_id=utility_id, municipality=code) for utility_id, code in codes
    ]
    assert profile_of("municipalities", rows) == [(4, 3, 2, 2, 3, 1, [2, 1], [2, 1])]
    lengths_df = values.code_lengths(make_release(NEW, rows).rows, "municipality")
    assert collect_as_dict(lengths_df, "digits", "row_count") == {
        0: 1,
        6: 1,
        7: 2,
        8: 2,
    }


def test_ownership_conflicts_ignore_rows_with_missing_timestamps(make_release):
    conflicting_rows = [
        outage(utility_id=2),
        outage(),
        outage(),
        outage(utility_id=None),
    ]
    non_conflicting_rows = [
        outage(unit_id=11),
        outage(unit_id=11, utility_id=2, ended_at=None),
    ]
    claims_df = count_ownership_claims(
        make_release(NEW, conflicting_rows + non_conflicting_rows).rows
    )
    assert collect_sorted_tuples(find_ownership_conflicts(claims_df)) == [
        (10, [1, 2], 3)
    ]
