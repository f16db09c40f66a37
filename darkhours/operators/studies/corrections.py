"""Analyze corrections between publications, stale facts and outage reporting delays."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.domain import is_alert, outage_totals
from darkhours.functions.periods import months_apart
from darkhours.operators.merge import find_unmatched_rows
from darkhours.operators.skew import join_lookup
from darkhours.schemas import CORRECTABLE_COLUMNS, FACT_KEY, OUTAGE_KEY


def count_corrected_fields(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Count corrections per utility and changed field, for facts present in both publications."""

    def pack_values(facts: DataFrame, alias: str) -> DataFrame:
        return facts.select(*FACT_KEY, F.struct(*CORRECTABLE_COLUMNS).alias(alias))

    diff_counts = (
        F.expr(f"count_if(old.{field} IS DISTINCT FROM new.{field}) AS {field}")
        for field in CORRECTABLE_COLUMNS
    )
    return (
        pack_values(earlier, "old")
        .join(pack_values(later, "new"), FACT_KEY)
        .groupBy("utility_id")
        .agg(F.expr("count(*) AS matched"), *diff_counts)
        .unpivot(["utility_id", "matched"], CORRECTABLE_COLUMNS, "field", "corrected")
        .filter("corrected > 0")
        .selectExpr(
            "utility_id",
            "field",
            "corrected",
            "matched",
            "corrected / matched AS share",
        )
    )


def summarize_stale_facts(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Summarize facts missing from ``later`` that an upsert would retain, per utility and period.

    A ``rekeyed`` outage is still published under another unit, feeder or stage. A
    ``start_corrected`` outage matches a new fact in the later publication on code, unit, feeder and
    end time. Both are double-counted after the upsert. Outage codes are reused, so all other stale
    facts are classified as ``withdrawn``.
    """
    match_keys = ["ended_at", "outage_code", "utility_id", "unit_id", "feeder"]
    published_keys = (
        later.select(*OUTAGE_KEY).distinct().withColumn("rekeyed", F.lit(True))
    )
    inserted_keys = (
        find_unmatched_rows(earlier, later, FACT_KEY).select(*match_keys).distinct()
    )
    stale_facts = join_lookup(
        find_unmatched_rows(later, earlier, FACT_KEY),
        published_keys,
        OUTAGE_KEY,
        "left",
    )
    stale_reason = "CASE WHEN rekeyed THEN 'rekeyed' WHEN moved THEN 'start_corrected' ELSE 'withdrawn' END"
    return (
        join_lookup(
            stale_facts,
            inserted_keys.withColumn("moved", F.lit(True)),
            match_keys,
            "left",
        )
        .groupBy("utility_id", "period", F.expr(f"{stale_reason} AS fate"))
        .agg(*outage_totals())
    )


def summarize_period_states(
    facts: DataFrame, indicators: DataFrame, detections: DataFrame
) -> DataFrame:
    """Summarize facts, indicators and detections for every period present in any of them."""
    summaries = (
        facts.groupBy("period").agg(F.expr("count(*) AS facts")),
        indicators.groupBy("period").agg(
            F.expr("count(*) AS units"), F.expr("sum(customer_hours) AS customer_hours")
        ),
        detections.groupBy("period").agg(
            F.expr("max(run_id) AS served_by"), F.count_if(is_alert()).alias("alerts")
        ),
    )
    return reduce(lambda left, right: left.join(right, "period", "full"), summaries)


def track_period_revisions(states: DataFrame, run_ids: Collection[int]) -> DataFrame:
    """Track period totals across runs, given :func:`summarize_period_states` output per ``run_id``.

    Each period has one row per run, starting from the first run in which it has facts. Totals are
    zero-filled for runs in which corrections left the period empty.
    """
    run_id_array = F.lit(sorted(run_ids)).cast("array<bigint>")
    states = states.filter(F.array_contains(run_id_array, F.col("run_id")))
    first_runs = (
        states.filter("facts > 0")
        .groupBy("period")
        .agg(F.expr("min(run_id) AS first_run"))
    )
    grid = first_runs.withColumn("run_id", F.explode(run_id_array)).filter(
        "run_id >= first_run"
    )
    total_columns = ["facts", "units", "customer_hours"]
    filled = grid.join(states, ["run_id", "period"], "left").fillna(0, total_columns)
    previous_hours = "lag(customer_hours) OVER (PARTITION BY period ORDER BY run_id) AS previous_hours"
    return filled.selectExpr(
        "run_id", "period", *total_columns, previous_hours, "served_by", "alerts"
    )


def compute_reporting_delays(facts: DataFrame) -> DataFrame:
    """Aggregate facts by utility and delay in months from outage start to reporting period."""
    delay = months_apart("period", "start_month").cast("int").alias("months_late")
    return facts.groupBy("utility_id", delay).agg(*outage_totals())
