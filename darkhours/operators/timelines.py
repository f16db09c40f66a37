"""Attach each unit's monthly history to each target period.

Baselines, gaps and absences all depend on a single unit's history. Collecting it into arrays once
makes each of them a plain column expression: one shuffle by unit serves every period, and the
history is never duplicated per period before a shuffle. A unit has one entry per month, so the
arrays stay small regardless of its outage count.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.periods import period_array
from darkhours.operators.coverage import Calendar, submission_failures
from darkhours.operators.skew import join_lookup
from darkhours.rules import DEFAULT_RULES, Rules

# Predicate for indicator rows eligible for the seasonal index and the baselines.
IS_TRUSTED_MONTH = "period_covered AND utility_covered AND dec_approx IS NOT NULL"

_MEASURES_SQL = """struct(events, affected, active, active_outlier, dec_approx, top_share,
                      period_covered, utility_covered)"""


def build_unit_timelines(
    indicators: DataFrame,
    calendar: Calendar,
    target_periods: Iterable[int],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per target ``period`` and unit that first reported in or before it.

    ``reported`` flags whether the unit has indicators in the period; the indicator columns keep
    their names. The arrays cover the unit's full history from ``first_period``, including months
    after the target period:

    - ``reported_periods``: months in which the unit has a row.
    - ``failed_periods``: months in which its utility's submission failed.
    - ``missing_periods``: the remaining months in the calendar.
    - ``trusted``: the ``period`` and ``dec_approx`` of the rows eligible for a baseline.
    """
    series = indicators.groupBy("unit_id", "utility_id").agg(
        F.expr("min(period) AS first_period"),
        F.expr(
            f"map_from_entries(collect_list(struct(period, {_MEASURES_SQL}))) AS months"
        ),
        F.expr(
            f"collect_list(struct(period, dec_approx)) FILTER (WHERE {IS_TRUSTED_MONTH}) AS trusted"
        ),
    )
    failures = (
        submission_failures(indicators, calendar.periods, rules)
        .filter("failed")
        .groupBy("utility_id")
        .agg(F.expr("collect_list(period) AS owner_failures"))
    )
    unit_histories = (
        join_lookup(series, failures, ["utility_id"], "left")
        .withColumn("calendar", period_array(calendar.periods))
        .selectExpr(
            "* EXCEPT (calendar, owner_failures)",
            "map_keys(months) AS reported_periods",
            """filter(coalesce(owner_failures, array()),
                      month -> month >= first_period) AS failed_periods""",
            """filter(array_except(calendar, concat(reported_periods, failed_periods)),
                      month -> month >= first_period) AS missing_periods""",
        )
    )
    return (
        unit_histories.withColumn("period", F.explode(period_array(target_periods)))
        .filter("period >= first_period")
        .withColumn("measures", F.expr("months[period]"))
        .selectExpr(
            "* EXCEPT (months, measures)",
            "measures IS NOT NULL AS reported",
            "measures.*",
        )
    )
