"""Check outage stage consolidation and major event days against hand-calculated values."""

import random
from datetime import date, datetime, time, timedelta

from darkhours.operators.skew import LARGE_GROUP_SETTING
from darkhours.operators.studies.major_events import (
    flag_major_event_days,
    summarize_major_events,
)
from darkhours.operators.studies.stages import consolidate_stages
from tests.builders import START, make_fact_row, make_facts_df, collect_sorted_tuples
from tests.plans import executed_plan


def after(minutes: int) -> datetime:
    return START + timedelta(minutes=minutes)


def test_consolidate_stages_computes_pattern_and_half_restoration_time(spark):
    stages_by_code = {
        "single": [(60, 5)],
        "repeated": [(60, 5), (60, 5)],
        "split": [(-60, 5), (-60, 6)],
        "staged": [(120, 4), (30, 1), (60, 3)],
        "mixed": [(30, 1), (30, 1), (90, 3)],
        "nobody": [(30, 0), (60, 0)],
    }
    rows = [
        make_fact_row(code, minutes=m, affected=n)
        for code, stages in stages_by_code.items()
        for m, n in stages
    ]
    consolidated_df = consolidate_stages(
        make_facts_df(spark, [*rows, make_fact_row("single", feeder="F1 ")])
    )
    columns = (
        "outage_code",
        "pattern",
        "stages",
        "customer_hours",
        "half_restored_at",
        "last_end",
    )
    assert collect_sorted_tuples(consolidated_df, *columns) == [
        ("mixed", "mixed", 3, 5.5, after(90), after(90)),
        ("nobody", "staged", 2, 0, None, after(60)),
        ("repeated", "repeated", 2, 10, after(60), after(60)),
        ("single", "single", 1, 5, after(60), after(60)),
        ("single", "single", 1, 10, after(60), after(60)),
        ("split", "split", 2, -11, after(-60), after(-60)),
        ("staged", "staged", 3, 11.5, after(60), after(120)),
    ]
    assert executed_plan(consolidated_df).count("hashpartitioning") == 1


def test_skewed_outage_is_split_without_changing_result(spark, tiny_group_limit):
    rng = random.Random(3)
    rows = [
        make_fact_row(
            code, after(start), rng.randint(-200, 900), affected=rng.randint(-2, 9)
        )
        for code, start, count in (
            ("A", 0, 2000),
            ("B", 0, 3),
            ("C", 1, 100),
            ("D", 2, 5),
        )
        for _ in range(count)
    ]
    consolidated_df = consolidate_stages(make_facts_df(spark, rows))
    assert "hour" in executed_plan(consolidated_df).replace("customer_hours", "")
    actual = collect_sorted_tuples(consolidated_df)
    spark.conf.set(LARGE_GROUP_SETTING, "100000")
    assert actual == collect_sorted_tuples(
        consolidate_stages(make_facts_df(spark, rows[::-1]))
    )


def make_fact_on_day(day: date, customer_minutes: int, **fields) -> dict:
    return make_fact_row(
        "A",
        datetime.combine(day, time(23, 59)),
        minutes=1,
        affected=customer_minutes,
        **fields
    )


# Twelve days of 1 to 12 customer-minutes give Q1 = 3.75, Q3 = 9.25 and an outlier threshold of 25.75.
HISTORY = [make_fact_on_day(date(2025, 11, day), day) for day in range(1, 13)]


def test_major_event_spans_month_boundary_and_ends_at_gap(spark):
    impact_by_day = {
        (12, 1): 25,
        (12, 30): 26,
        (12, 31): 600,
        (1, 1): 900,
        (1, 3): 900,
        (1, 4): 1,
    }
    rows = [
        make_fact_on_day(date(2025 + (month == 1), month, day), n)
        for (month, day), n in impact_by_day.items()
    ]
    rows += [
        make_fact_on_day(date(2025, 12, 31), 300, unit_id=11),
        make_fact_on_day(date(2025, 12, 31), 9999, utility_id=2),
    ]
    facts_df = make_facts_df(spark, HISTORY + rows)
    days_df = flag_major_event_days(facts_df)
    recent_days_df = days_df.filter("utility_id = 1 AND start_day >= '2025-11-12'")
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            recent_days_df, "start_day", "units", "points", "event_start"
        )
    ] == [
        (1, 0, None),
        (1, 12, None),
        (1, 12, date(2025, 12, 30)),
        (2, 12, date(2025, 12, 30)),
        (1, 15, date(2025, 12, 30)),
        (1, 15, date(2026, 1, 3)),
        (1, 15, None),
    ]
    assert collect_sorted_tuples(days_df.select("hours_limit").distinct()) == [
        (None,),
        (25.75 / 60,),
        (32.5 / 60,),
    ]
    events_df = summarize_major_events(facts_df, days_df)
    assert collect_sorted_tuples(
        events_df, "event_end", "events", "units", "worst_unit_id", "worst_unit_share"
    ) == [
        (date(2026, 1, 1), 4, 2, 10, 1526 / 1826),
        (date(2026, 1, 3), 1, 1, 10, 1),
    ]


def test_threshold_is_strict_and_exact_beyond_double_precision_and_requires_twelve_days(
    spark,
):
    baseline = 2**62
    rows = [
        make_fact_on_day(date(2025, 11, 1 + n), baseline, utility_id=u)
        for u in (11, 12)
        for n in range(u)
    ]
    rows += [
        make_fact_on_day(date(2025, 12, 1 + n), baseline + n, utility_id=u)
        for u in (11, 12)
        for n in (0, 1)
    ]
    days_df = flag_major_event_days(make_facts_df(spark, rows))
    assert collect_sorted_tuples(
        days_df.filter("major"), "utility_id", "start_day"
    ) == [(12, date(2025, 12, 2))]
    assert flag_major_event_days(make_facts_df(spark, [])).isEmpty()


def test_cli_lists_events_and_stages(spark, store, run_command):
    major_event_rows = [
        make_fact_on_day(date(2025, 12, 1), 60, layout="legacy", seq=seq)
        for seq in (1, 2)
    ]
    store.facts.write(make_facts_df(spark, HISTORY + major_event_rows))
    (event,), (consolidated_outage,) = (
        run_command(name, "--store", store.root) for name in ("events", "stages")
    )
    assert (event["event_start"], event["customer_hours"]) == ("2025-12-01", 2)
    assert (consolidated_outage["stages"], consolidated_outage["pattern"]) == (
        2,
        "repeated",
    )
