"""Outage hours (DEC) and outages (FEC) per customer, for each unit and month.

They are called approximate because the official figures exclude exempted outages. The series
is sparse: a month without outages has no row, and is never zero-filled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.periods import in_periods
from darkhours.operators.coverage import Calendar, submission_failures
from darkhours.operators.numbering import get_top_n_per_group
from darkhours.operators.skew import join_lookup
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.schemas import FLEET_KEY, INDICATORS_SCHEMA, UNIT_MONTH_KEY, column_names


def rollup(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate facts by unit and period; ``top_share`` is the largest outages' share of impact.

    Four numeric fact columns are scanned twice. Each task emits one row of partial sums and at most
    ``top_events`` impacts per unit and period, so shuffle size does not grow with the fact count.
    """
    impacts = facts.selectExpr(
        *UNIT_MONTH_KEY, "affected", "affected * minutes AS impact"
    )
    totals = impacts.groupBy(*UNIT_MONTH_KEY).agg(
        F.expr("count(*) AS events"),
        F.expr("sum(affected) AS affected"),
        F.expr("sum(impact) AS impact"),
    )
    top_outages = get_top_n_per_group(
        impacts, UNIT_MONTH_KEY, [F.desc("impact")], rules.top_events
    )
    top_sums = top_outages.groupBy(*UNIT_MONTH_KEY).agg(
        F.expr("sum(impact) AS top_impact")
    )
    # Both sides are already partitioned by the join key, so a sort-merge join adds no shuffle.
    return totals.join(top_sums.hint("merge"), UNIT_MONTH_KEY).selectExpr(
        *UNIT_MONTH_KEY,
        "events",
        "affected",
        "impact / 60 AS customer_hours",
        "try_divide(top_impact, impact) AS top_share",
    )


def with_owner(unit_months: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``utility_id``, the unit's current owner, to its whole history."""
    return unit_months.join(units.selectExpr("unit_id", "utility_id"), "unit_id")


def indicators(
    totals: DataFrame,
    units: DataFrame,
    customers: DataFrame,
    calendar: Calendar,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Divide the result of :func:`rollup` by the customer counts, and flag low-coverage months.

    DEC and FEC are null unless the count is positive and not an outlier. ``totals`` is read twice,
    so it should be materialized.
    """
    totals_with_owner = with_owner(totals, units)
    partial_submissions = (
        submission_failures(totals_with_owner, calendar.periods, rules)
        .filter("failed AND units > 0")
        .selectExpr(*FLEET_KEY, "failed")
    )
    valid_active = "IF(active > 0 AND NOT active_outlier, active, NULL)"
    derived_columns = {
        "dec_approx": F.expr(f"customer_hours / {valid_active}"),
        "fec_approx": F.expr(f"affected / {valid_active}"),
        "active_outlier": F.expr("coalesce(active_outlier, false)"),
        "period_covered": in_periods("period", calendar.covered),
        "utility_covered": F.isnull("failed"),
    }
    joined = totals_with_owner.join(customers, UNIT_MONTH_KEY, "left")
    flagged = join_lookup(joined, partial_submissions, FLEET_KEY, "left").withColumns(
        derived_columns
    )
    return flagged.selectExpr(*column_names(INDICATORS_SCHEMA))


def indicator_totals(unit_months: DataFrame) -> DataFrame:
    """Return one row with the total indicator row count and a count per data quality issue."""
    return unit_months.selectExpr(
        "count(*) AS unit_months",
        "count_if(NOT period_covered) AS uncovered",
        "count_if(active_outlier) AS outliers",
        "count_if(dec_approx IS NULL) AS without_dec",
    )
