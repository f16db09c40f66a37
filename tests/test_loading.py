"""Tests for merging facts and dimensions into a store."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from darkhours import ReleaseHistory
from darkhours.errors import UnknownState
from darkhours.operators.cleaning import clean
from darkhours.operators.dimensions import municipalities
from darkhours.plans import aggregate, loading
from darkhours.sources.layouts import LEGACY, NEW
from tests.builders import (
    make_fact_row,
    make_facts_df,
    collect_as_dict,
    outage,
    collect_sorted_tuples,
)

JANUARY = datetime(2026, 1, 5)


def merge(store, release) -> loading.MergeResult:
    return loading.merge_facts(store, clean(release), release.span)


def test_merge_updates_changed_rows_and_inserts_new_keys(store, make_release):
    codes = ["same", "renamed", "null to value", "longer", "new feeder", "withdrawn"]
    merge(store, make_release(NEW, [outage(code) for code in codes]))
    republished = make_release(
        NEW,
        [
            outage("same"),
            outage("renamed", unit_name="Other", active=5),
            outage("null to value", exclusion_reason="Temporal"),
            outage("longer", seconds=7200),
            outage("new feeder", feeder="F2"),
            outage("late", start=JANUARY, declared_month=3),
        ],
    )
    assert merge(store, republished).counts(6) == {
        "inserted": 2,
        "updated": 2,
        "unchanged": 2,
    }
    assert collect_sorted_tuples(
        store.facts.read(), "outage_code", "feeder", "minutes", "excluded"
    ) == [
        ("late", "F1", 60, None),
        ("longer", "F1", 120, None),
        ("new feeder", "F1", 60, None),
        ("new feeder", "F2", 60, None),
        ("null to value", "F1", 60, True),
        ("renamed", "F1", 60, None),
        ("same", "F1", 60, None),
        ("withdrawn", "F1", 60, None),
    ]

    files_before = store.facts.read().inputFiles()
    assert merge(store, republished).counts(6) == {
        "inserted": 0,
        "updated": 0,
        "unchanged": 6,
    }
    assert store.facts.read().inputFiles() == files_before


def test_period_change_moves_fact_and_rewrites_only_affected_partitions(
    store, make_release
):
    unchanged_outage = outage("bystander", start=JANUARY)
    merge(
        store, make_release(NEW, [unchanged_outage, outage("moved", declared_month=11)])
    )
    changes_df = merge(
        store, make_release(NEW, [unchanged_outage, outage("moved")])
    ).changes
    assert collect_sorted_tuples(changes_df, "action", "previous_period", "period") == [
        ("unchanged", 202601, None),
        ("updated", 202611, 202603),
    ]
    periods = collect_as_dict(store.facts.read(), "outage_code", "period")
    assert periods == {"bystander": 202601, "moved": 202603}
    assert store.superseded_paths() == [f"{store.facts.path}/version=1/period=202611"]


def test_refresh_aggregates_only_changed_periods(store, make_release, monkeypatch):
    unchanged_outage = outage("bystander", start=JANUARY)
    initial_release = make_release(
        NEW, [unchanged_outage, outage("moved", declared_month=11)]
    )
    merge(store, initial_release)
    loading.upsert_units(store, ReleaseHistory([initial_release]).namings)
    assert aggregate.refresh_indicators(store).periods == (202601, 202611)

    merge(store, make_release(NEW, [unchanged_outage, outage("moved", affected=30)]))
    rollup_spy = Mock(wraps=aggregate.rollup)
    monkeypatch.setattr(aggregate, "rollup", rollup_spy)
    aggregate.refresh_indicators(store)
    assert collect_sorted_tuples(rollup_spy.call_args.args[0], "outage_code") == [
        ("moved",)
    ]
    assert collect_as_dict(store.indicators.read(), "period", "customer_hours") == {
        202601: 10,
        202603: 30,
    }


def test_legacy_correction_renumbers_other_stages_of_same_outage(store, make_release):
    merge(store, make_release(LEGACY, [outage(affected=count) for count in (1, 2, 3)]))
    corrected = make_release(LEGACY, [outage(affected=count) for count in (1, 9, 3)])
    assert merge(store, corrected).counts(3) == {
        "inserted": 0,
        "updated": 2,
        "unchanged": 1,
    }


def test_release_history_matches_incremental_loads(store, make_release):
    releases = [
        make_release(
            LEGACY, [outage(), outage(), outage("old", JANUARY, unit_id=7)], "first"
        ),
        make_release(
            LEGACY, [outage(affected=2, utility_id=1), outage(utility_id=9)], "second"
        ),
        make_release(
            NEW, [outage(affected=3, unit_name=None, utility_code="\u00a0Z ")], "third"
        ),
    ]
    for release in releases:
        single_release_history = ReleaseHistory([release])
        merge(store, release)
        loading.upsert_units(store, single_release_history.namings)
        loading.upsert_utilities(store, single_release_history.namings)

    history = ReleaseHistory(releases)
    assert collect_sorted_tuples(history.facts) == collect_sorted_tuples(
        store.facts.read()
    )
    republished_df = history.facts.filter("outage_code = 'A' AND utility_id = 1")
    assert collect_sorted_tuples(republished_df, "seq", "layout", "affected") == [
        (1, "new", 3),
        (2, "legacy", 10),
    ]
    expected_units = [(7, 1, "Ten", "first"), (10, 1, None, "third")]
    assert (
        collect_sorted_tuples(history.units)
        == collect_sorted_tuples(store.units.read())
        == expected_units
    )
    expected_utilities = [(1, "Z", None), (9, "ONE", None)]
    assert (
        collect_sorted_tuples(history.utility_names)
        == collect_sorted_tuples(store.utilities.read())
        == expected_utilities
    )


def test_unknown_state_prefix_rejects_entire_municipality_upsert(
    store, make_release, states
):
    def make_municipalities_df(*codes):
        rows = [outage(str(code), municipality=code) for code in codes]
        return municipalities(clean(make_release(NEW, rows)), states)

    loading.upsert_municipalities(store, make_municipalities_df(3_550_308, 12))
    with pytest.raises(UnknownState, match="99"):
        loading.upsert_municipalities(
            store, make_municipalities_df(3_304_557, 9_900_001)
        )
    assert collect_sorted_tuples(store.municipalities.read()) == [(3_550_308, "SP")]


def test_registered_reconfiguration_is_not_overwritten(store, make_release):
    def load_customer_counts(release_name: str, monthly_counts: list[int]) -> int:
        rows = [
            outage(str(month), declared_month=month, active=count)
            for month, count in enumerate(monthly_counts, start=1)
        ]
        loading.upsert_customers(
            store, ReleaseHistory([make_release(NEW, rows)]).customers
        )
        return loading.register_reconfigurations(store, release_name)

    assert load_customer_counts("first", [1000] * 2 + [4000] * 3) == 1
    assert load_customer_counts("second", [1000] * 2 + [5000] * 4) == 0
    assert load_customer_counts("third", [1000] * 3 + [5000] * 4) == 1
    reconfigurations = collect_sorted_tuples(
        store.reconfigurations.read(), "period", "median_after", "release_name"
    )
    assert reconfigurations == [(202603, 4000.0, "first"), (202604, 5000.0, "third")]


def test_only_skewed_unit_is_split_across_many_files(spark, store):
    base_df = make_facts_df(spark, [make_fact_row()]).withColumn(
        "n", F.expr("explode(sequence(1, 900000))")
    )
    column_overrides = {
        "unit_id": F.expr("bigint(IF(n % 3 = 0, 500, n % 1000))"),
        "seq": F.col("n"),
    }
    store.write_facts(base_df.withColumns(column_overrides), {202603: 900_000})
    unit_files_df = store.facts.read().select("unit_id", F.input_file_name()).distinct()
    file_counts = collect_as_dict(
        unit_files_df.groupBy("unit_id").count(), "unit_id", "count"
    )
    assert file_counts.pop(500) >= 3
    assert max(file_counts.values()) <= 2
