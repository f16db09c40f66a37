"""Consolidate legacy outage rows, distinguishing staged restorations from split or repeated rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darkhours.operators.skew import GroupSizes, join_lookup
from darkhours.schemas import STAGE_KEY

_STAGE_PATTERN_SQL = """
    CASE WHEN sum(stages) = 1 THEN 'single'
         WHEN count(*) = 1 AND bool_and(are_equal) THEN 'repeated'
         WHEN count(*) = 1 THEN 'split'
         WHEN count(*) = sum(stages) THEN 'staged'
         ELSE 'mixed' END"""


def consolidate_stages(facts: DataFrame) -> DataFrame:
    """Aggregate facts whose keys differ only in ``seq`` into one row with totals and a ``pattern``.

    The pattern is ``single`` for one row, ``repeated`` if all rows share an end time and customer
    count, ``split`` if they share only the end time, ``staged`` if all end times differ, and
    ``mixed`` otherwise. ``half_restored_at`` is the earliest end time by which at least half of
    the customers were restored, or null if none were affected.

    Non-skewed keys need one shuffle. Skewed keys are pre-aggregated by end time first.
    """
    stages = facts.selectExpr(
        *STAGE_KEY, "ended_at", "affected", "affected * minutes AS impact"
    )
    # A skewed key implies a skewed start time, and one column is much cheaper to scan than five.
    regular, skewed = GroupSizes.of(stages, ["started_at"]).split(stages)
    consolidated = _aggregate_stages(
        _with_cumulative_restored(
            _ends(regular.repartition(*STAGE_KEY)), STAGE_KEY, "ended_at"
        )
    )
    return (
        consolidated
        if skewed is None
        else consolidated.unionByName(
            _aggregate_stages(_with_bucketed_cumulative_restored(_ends(skewed)))
        )
    )


def _ends(stages: DataFrame) -> DataFrame:
    return stages.groupBy(*STAGE_KEY, "ended_at").agg(
        F.expr("count(*) AS stages"),
        F.expr("min(affected) = max(affected) AS are_equal"),
        F.expr("sum(affected) AS affected"),
        F.expr("sum(impact) AS impact"),
    )


def _with_cumulative_restored(
    df: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Add the running sum of ``restored`` customers within each group, and the group's ``total``."""
    running_window = Window.partitionBy(*keys).orderBy(order_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    affected_sum = F.sum("affected")
    return df.withColumns(
        {
            "restored": affected_sum.over(running_window),
            "total": affected_sum.over(full_window),
        }
    )


def _with_bucketed_cumulative_restored(end_time_totals: DataFrame) -> DataFrame:
    """Compute the running sum within hourly end-time buckets, then add the prior buckets' total."""
    hour_key = [*STAGE_KEY, "hour"]
    bucketed = end_time_totals.withColumn(
        "hour", F.expr("bigint(ended_at - started_at) div 3600")
    )
    hourly_totals = bucketed.groupBy(*hour_key).agg(F.expr("sum(affected) AS affected"))
    bucket_offsets = _with_cumulative_restored(
        hourly_totals, STAGE_KEY, "hour"
    ).selectExpr(*hour_key, "restored - affected AS earlier", "total")
    partial_sums = _with_cumulative_restored(bucketed, hour_key, "ended_at").drop(
        "total"
    )
    return join_lookup(partial_sums, bucket_offsets, hour_key).withColumn(
        "restored", F.expr("restored + earlier")
    )


def _aggregate_stages(end_time_totals: DataFrame) -> DataFrame:
    return end_time_totals.groupBy(*STAGE_KEY).agg(
        F.expr("sum(stages) AS stages"),
        F.expr("sum(affected) AS affected"),
        F.expr("sum(impact) / 60 AS customer_hours"),
        F.expr("min(ended_at) AS first_end"),
        F.expr("max(ended_at) AS last_end"),
        F.expr(
            "min(IF(total > 0 AND 2 * restored >= total, ended_at, NULL)) AS half_restored_at"
        ),
        F.expr(f"{_STAGE_PATTERN_SQL} AS pattern"),
    )
