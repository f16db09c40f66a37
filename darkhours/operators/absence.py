"""Detect missing data: gaps in a unit's history, and units absent from a month.

A missing row can mean a month without outages, a retired unit, or a utility that submitted nothing.
Only the first indicates reliable service, so the cases must be distinguished.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.functions.periods import months_apart, shift_period
from darkhours.rules import DEFAULT_RULES, Rules


def with_gaps(timelines: DataFrame) -> DataFrame:
    """Add gap counts between a unit's first month and the period; null if it has no history.

    ``submission_gaps`` counts months in which the utility's submission failed, even if it included
    this unit. ``unit_gaps`` counts the other months without a row. Months with no data from any
    utility are not counted, since they say nothing about an individual unit.
    """

    def count_prior_periods(periods_column: str) -> Column:
        count_expr = f"size(filter({periods_column}, month -> month < period))"
        return F.expr(f"IF(first_period < period, {count_expr}, NULL)")

    return timelines.withColumns(
        {
            "submission_gaps": count_prior_periods("failed_periods"),
            "unit_gaps": count_prior_periods("missing_periods"),
        }
    )


def with_absence(timelines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``last_seen`` and ``absence_reason`` for expected but missing units; null otherwise."""
    recent_periods = (
        "filter(reported_periods, month -> month >= window_start AND month < period)"
    )
    is_missing = f"NOT reported AND size({recent_periods}) >= {rules.expected_months}"
    reason = (
        F.when(F.isnull("last_seen"), None)
        .when(F.expr("array_contains(failed_periods, period)"), "utility_absent")
        .when(
            months_apart("period", "last_seen") >= rules.retired_after_months,
            "unit_retired",
        )
        .otherwise("unit_isolated")
    )
    return (
        timelines.withColumn(
            "window_start", shift_period("period", -rules.expected_window)
        )
        .withColumn(
            "last_seen", F.expr(f"IF({is_missing}, array_max({recent_periods}), NULL)")
        )
        .withColumn("absence_reason", reason)
        .drop("window_start")
    )


def history_gaps(timelines: DataFrame) -> DataFrame:
    """Return the :func:`with_gaps` counts for each period and unit with prior history."""
    gap_counts = with_gaps(timelines.filter("first_period < period"))
    return gap_counts.selectExpr("period", "unit_id", "submission_gaps", "unit_gaps")


def absent_units(timelines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the expected units missing from each period, with the likely reason."""
    missing = with_absence(timelines, rules).filter("last_seen IS NOT NULL")
    return missing.selectExpr(
        "period", "unit_id", "utility_id", "last_seen", "absence_reason"
    )
