"""Detect major event days, when a utility's lost customer-hours far exceed its historical baseline.

A storm lasts days, so monthly detection can neither date it nor distinguish it from a month of poor
service. Facts are pre-aggregated to one row per utility and day, so window partitions are bounded
by the number of days, regardless of the utility's size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.periods import period_from_timestamp
from darkhours.operators.skew import join_lookup
from darkhours.rules import DEFAULT_RULES, Rules

_UTILITY_DAY_KEY = ["utility_id", "start_day"]
_DAILY_WINDOW = "OVER (PARTITION BY utility_id ORDER BY start_day)"


def flag_major_event_days(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per utility and outage start day, with a ``major`` flag.

    Each outage is attributed entirely to its start day. A day is major if it exceeds
    ``hours_limit``, the upper Tukey fence of the utility's daily totals in all prior months,
    provided there are enough ``points``. Later facts therefore never change a row. ``event_start``
    is the first day in a run of consecutive major days.
    """
    daily_groups = _with_start_day(facts).groupBy(*_UTILITY_DAY_KEY)
    daily_totals = daily_groups.agg(
        F.expr("count(*) AS events"),
        F.expr("count(DISTINCT unit_id) AS units"),
        F.expr("sum(affected * minutes) AS impact"),
    )
    previous_day_major_sql = (
        f"lag(IF(major, start_day, NULL)) {_DAILY_WINDOW} <=> date_sub(start_day, 1)"
    )
    return (
        _with_thresholds(daily_totals.repartition("utility_id"), rules)
        .withColumn("major", F.expr("coalesce(4BD * impact > fourfold_limit, false)"))
        .withColumn("opens", F.expr(f"major AND NOT {previous_day_major_sql}"))
        .selectExpr(
            *_UTILITY_DAY_KEY,
            "events",
            "units",
            "impact / 60 AS customer_hours",
            "points",
            "double(fourfold_limit) / 240 AS hours_limit",
            "major",
            f"IF(major, max(IF(opens, start_day, NULL)) {_DAILY_WINDOW}, NULL) AS event_start",
        )
    )


def summarize_major_events(facts: DataFrame, flagged_days: DataFrame) -> DataFrame:
    """Summarize each run of major days from :func:`flag_major_event_days`: dates, extent and impact.

    ``excess_hours`` is the total above the daily thresholds. ``worst_unit_id`` is the unit that lost
    the most customer-hours, with ties broken by lowest ID. ``worst_unit_share`` is its share of the
    event total: near 1 for a local fault and small for a storm.
    """
    event_key = ["utility_id", "event_start"]
    major_days = flagged_days.filter("major")
    event_totals = major_days.groupBy(*event_key).agg(
        F.expr("max(start_day) AS event_end"),
        F.expr("sum(events) AS events"),
        F.expr("sum(customer_hours - hours_limit) AS excess_hours"),
    )
    outages = join_lookup(
        _with_start_day(facts),
        major_days.select(*_UTILITY_DAY_KEY, "event_start"),
        _UTILITY_DAY_KEY,
    )
    unit_impact = outages.groupBy(*event_key, "unit_id").agg(
        F.expr("sum(affected * minutes) AS impact")
    )
    event_impact = unit_impact.groupBy(*event_key).agg(
        F.expr("count(*) AS units"),
        F.expr("sum(impact) / 60 AS customer_hours"),
        F.expr("min(struct(-impact, unit_id)).unit_id AS worst_unit_id"),
        F.expr("try_divide(max(impact), sum(impact)) AS worst_unit_share"),
    )
    return event_totals.join(event_impact, event_key)


def _with_start_day(facts: DataFrame) -> DataFrame:
    return facts.withColumn("start_day", F.to_date("started_at"))


def _with_thresholds(daily_totals: DataFrame, rules: Rules) -> DataFrame:
    """Add each day's ``points`` and its threshold in customer-minutes, scaled by 4 to stay exact."""
    days_by_month = daily_totals.groupBy(
        "utility_id", period_from_timestamp("start_day").alias("month")
    ).agg(F.expr("collect_list(struct(start_day, events, units, impact)) AS days"))
    prior_months_window = """PARTITION BY utility_id ORDER BY month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    history_sql = (
        f"sort_array(flatten(collect_list(days.impact) OVER ({prior_months_window})))"
    )
    threshold_sql = f"q3 + {rules.major_day_fence}BD * (q3 - q1)"
    return (
        days_by_month.withColumn("history", F.expr(history_sql))
        .selectExpr(
            "utility_id",
            "days",
            "bigint(size(history)) AS points",
            f"{_scaled_quartile_sql(1)} AS q1",
            f"{_scaled_quartile_sql(3)} AS q3",
            f"IF(points >= {rules.min_history_days}, {threshold_sql}, NULL) AS fourfold_limit",
        )
        .selectExpr("utility_id", "points", "fourfold_limit", "inline(days)")
    )


def _scaled_quartile_sql(quartile: int) -> str:
    """Build SQL for an interpolated quartile of the sorted ``history``, scaled by 4 to an integer."""
    scaled_index = f"({quartile} * (size(history) - 1))"
    lower, upper = (
        f"CAST(get(history, int(({scaled_index} + {offset}) div 4)) AS decimal(20, 0))"
        for offset in (0, 3)
    )
    return f"(4 * {lower} + tinyint({scaled_index} % 4) * ({upper} - {lower}))"
