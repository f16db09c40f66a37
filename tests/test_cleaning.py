"""Tests for cleaning and validating individual releases."""

from datetime import datetime

import pytest

from darkhours.errors import RejectedRelease
from darkhours.operators.cleaning import clean, cleaning_counters
from darkhours.operators.validation import count_release_violations, require_loadable
from darkhours.rules import NO_EXCLUSION
from darkhours.sources.layouts import LEGACY, NEW
from tests.builders import collect_as_dict, outage, collect_sorted_tuples


def test_both_layouts_produce_same_schema(make_release):
    legacy_df, new_df = (
        clean(make_release(layout, [outage()])) for layout in (LEGACY, NEW)
    )
    assert legacy_df.dtypes == new_df.dtypes


@pytest.mark.parametrize("direction", [1, -1])
def test_deduplication_keeps_highest_ranked_record(make_release, direction):
    duplicates = [
        outage("precise beats cut", seconds=60),
        outage("precise beats cut", seconds=76, affected=1),
        outage("precise beats later", seconds=120),
        outage("precise beats later", seconds=76, affected=1),
        outage("later", seconds=60.5),
        outage("later", seconds=120, affected=1),
        outage("smallest row", unit_id=11, affected=0),
        outage("smallest row", unit_id=10, affected=1),
        outage("nulls last", feeder=None),
        outage("nulls last", feeder="Z", affected=1),
        outage("only dated rows compete", ended_at=None),
        outage("only dated rows compete", seconds=76, declared_month=13),
        outage("only dated rows compete", affected=1),
    ]
    affected_by_code = collect_as_dict(
        clean(make_release(NEW, duplicates[::direction])), "outage_code", "affected"
    )
    assert affected_by_code == {row["outage_code"]: 1 for row in duplicates}


def test_legacy_duplicate_keys_get_stage_sequence_numbers(make_release):
    stages = [
        outage(feeder=None, affected=75),
        outage(feeder="", affected=1, active=None),
        outage(feeder=None, affected=1),
        outage(feeder=None, affected=1),
        outage(feeder=" ", affected=2),
    ]
    cleaned_rows = collect_sorted_tuples(
        clean(make_release(LEGACY, stages)), "feeder", "seq", "affected", "active"
    )
    assert cleaned_rows == [
        ("", 1, 1, 1000),
        ("", 2, 1, 1000),
        ("", 3, 1, None),
        ("", 4, 75, 1000),
        (" ", 1, 2, 1000),
    ]


def test_only_new_layout_uses_declared_period(make_release):
    rows = [outage(start=datetime(2026, 8, 1), declared_month=7)]
    assert collect_sorted_tuples(
        clean(make_release(NEW, rows), cutoff=202607), "period"
    ) == [(202607,)]
    assert collect_sorted_tuples(clean(make_release(LEGACY, rows)), "period") == [
        (202608,)
    ]


def test_new_layout_fields_are_derived(make_release):
    rows = [
        outage("a", municipality=999_999),
        outage(
            "b",
            municipality=1_000_000,
            exclusion_reason=NO_EXCLUSION,
            cause_detail="Raio",
        ),
        outage(
            "c",
            municipality=10**7,
            exclusion_reason="",
            cause_origin="Rede",
            cause_group="",
        ),
    ]
    cleaned_df = clean(make_release(NEW, rows))
    assert collect_sorted_tuples(
        cleaned_df, "outage_code", "municipality", "excluded", "cause"
    ) == [
        ("a", None, None, ""),
        ("b", 1_000_000, False, "Raio"),
        ("c", None, True, "Rede - "),
    ]


def test_counters_account_for_every_row(make_release):
    week_seconds = 7 * 86_400
    release = make_release(
        NEW,
        [
            outage("undated", started_at=None),
            outage("invalid", declared_month=0),
            outage("resent after the cutoff", declared_month=6, seconds=76),
            outage("resent after the cutoff", feeder=""),
            outage("resent", feeder=None, municipality=5),
            outage("resent", feeder=None, municipality=5),
            outage("a week", seconds=week_seconds + 59),
            outage("longer", seconds=week_seconds + 60),
        ],
    )
    counters = (
        cleaning_counters(release.rows, clean(release, 202605), 202605).first().asDict()
    )
    assert counters == {
        "rows_read": 8,
        "undated": 1,
        "past_cutoff": 2,
        "duplicates": 1,
        "kept": 4,
        "null_feeder": 1,
        "bad_municipality": 1,
        "long_duration": 1,
    }


def test_counts_violations_per_rule(make_release, states):
    # Synthetic rows, deliberately corrupted for this test.
    release = make_release(
        NEW,
        [
            outage(municipality=3_550_308),
            outage(started_at="em aberto", utility_id=None),
            outage(ended_at=None, utility_id=3, affected=None),
            outage(utility_id=None, affected=None, municipality=99),
            outage(unit_id=None),
            outage(unit_id=None, utility_id=2, code=None),
            outage(unit_id=20, declared_year=None, municipality=9_900_001),
            outage(unit_id=20, declared_month=13, utility_id=2),
            outage(unit_id=20, declared_year=10_000, utility_id=3),
        ],
    )
    expected = {
        "bad_time": 1,
        "null_utility": 1,
        "null_unit": 2,
        "null_code": 1,
        "null_affected": 1,
        "bad_period": 3,
        "unknown_state": 1,
        "shared_unit": 1,
    }
    with pytest.raises(RejectedRelease) as exc_info:
        require_loadable(release, states)
    assert exc_info.value.violations == expected


@pytest.mark.parametrize(
    "rows", [[], [outage(), outage(), outage(ended_at=None, unit_id=None)]]
)
def test_valid_release_has_no_violations(make_release, states, rows):
    counts_df = count_release_violations(make_release(LEGACY, rows), states)
    assert collect_sorted_tuples(counts_df, "violations", "loadable") == [(0, True)] * 8
