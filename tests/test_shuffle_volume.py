"""Check that batch loads and streams shuffle full rows no more often than necessary."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from darkhours.operators import merge
from darkhours.operators.cleaning import clean
from darkhours.plans import loading
from darkhours.sources.layouts import LEGACY, NEW
from darkhours.sources.tables import VersionedTable
from tests.builders import START, outage, collect_sorted_tuples
from tests.plans import executed_plan


@pytest.fixture
def write_plans(spark, monkeypatch):
    """Capture the plan of the last write to each table, with automatic broadcast joins disabled."""
    plans, original_write = {}, VersionedTable.write

    def capture_write_plan(table, rows, *args, **kwargs):
        plans[table.path.rpartition("/")[2]] = executed_plan(
            rows.select(*table.columns)
        )
        original_write(table, rows, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "write", capture_write_plan)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_wide_shuffles(plan: str) -> int:
    """Count the shuffles that include non-key outage columns."""
    return len(re.findall(r"\) Exchange\nInput .*\baffected#", plan))


def make_staged_outages() -> list[dict]:
    return [
        outage(
            code,
            seconds=60 * (n % 4),
            affected=n % 3,
            active=900 - n,
            cause=f"{n}",
            feeder=feeder,
        )
        for code, feeder in (("A", "F1"), ("B", None), ("B", ""))
        for n in range(15)
    ]


@pytest.mark.parametrize("file_rows", [4, 1000])
def test_initial_load_of_legacy_year_shuffles_once(
    store, states, make_release, write_plans, monkeypatch, file_rows
):
    monkeypatch.setattr("darkhours.sources.clustering._MIN_FILE_ROWS", file_rows)
    release = make_release(LEGACY, make_staged_outages())
    loading.load_release(store, release, states)
    assert collect_sorted_tuples(store.facts.read()) == collect_sorted_tuples(
        clean(release), *store.facts.columns
    )
    assert count_wide_shuffles(write_plans["facts"]) == 1


def test_skewed_outage_is_numbered_across_partitions(
    store, states, make_release, write_plans, tiny_group_limit
):
    release = make_release(LEGACY, make_staged_outages())
    loading.load_release(store, release, states)
    assert collect_sorted_tuples(store.facts.read()) == collect_sorted_tuples(
        clean(release), *store.facts.columns
    )
    assert "_slice" in write_plans["facts"]


@pytest.mark.parametrize(
    ("replaced", "shuffles"),
    [
        ({}, 1),
        ({"MAX_BROADCAST_ROWS": 0}, 2),
        ({"MAX_BROADCAST_ROWS": 2, "_key_hash": lambda: F.xxhash64("unit_id")}, 2),
        ({"MAX_BROADCAST_ROWS": 2}, 1),
    ],
    ids=["few_updates", "many_updates", "colliding_hashes", "hashed_updates"],
)
def test_upsert_minimizes_shuffles_of_stored_facts(
    store, states, make_release, write_plans, monkeypatch, replaced, shuffles
):
    for name, value in replaced.items():
        monkeypatch.setattr(merge, name, value)
    initial_rows = [outage("A"), outage("B"), outage("C"), outage("D")]
    corrected_rows = [
        outage("A", affected=7),
        outage("B", declared_month=4),
        outage("C"),
        outage("E"),
    ]
    for outages in (initial_rows, corrected_rows):
        loading.load_release(store, make_release(NEW, outages), states)
    assert collect_sorted_tuples(
        store.facts.read(), "outage_code", "period", "affected"
    ) == [
        ("A", 202603, 7),
        ("B", 202604, 10),
        *((code, 202603, 10) for code in "CDE"),
    ]
    assert count_wide_shuffles(write_plans["facts"]) == shuffles


def test_late_arriving_rows_are_not_compared_with_entire_month(
    store, states, make_release, monkeypatch
):
    initial_rows = [outage(f"{n}", START + timedelta(minutes=n)) for n in range(40)]
    loading.load_release(store, make_release(NEW, initial_rows), states)
    compared_codes = []
    original_change_log = merge.change_log

    def capture_compared_codes(incoming, stored):
        compared_codes.extend(collect_sorted_tuples(stored, "outage_code"))
        return original_change_log(incoming, stored)

    monkeypatch.setattr(merge, "change_log", capture_compared_codes)
    late_rows = [
        initial_rows[1],
        initial_rows[2] | {"declared_month": 5},
        outage("new", declared_month=5),
    ]
    counters = loading.load_release(store, make_release(NEW, late_rows), states)
    assert [counters[action] for action in merge.MERGE_ACTIONS] == [1, 1, 1]
    assert collect_sorted_tuples(store.facts.read().groupBy("period").count()) == [
        (202603, 39),
        (202605, 2),
    ]
    assert compared_codes == [("0",), ("1",), ("2",)]
