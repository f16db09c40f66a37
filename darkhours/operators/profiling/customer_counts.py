"""Data quality checks on the published customer counts used as a denominator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.domain import is_ratio_outlier
from darkhours.functions.periods import period_from_timestamp
from darkhours.operators.statistics import most_frequent, aggregate_with_quantiles
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.sources.scratch import materialize


def bound_violations(rows: DataFrame, part: str, whole: str) -> DataFrame:
    """Return one row with how often ``part`` exceeds ``whole`` and the maximum of each."""
    return rows.selectExpr(
        "count(*) AS row_count",
        f"count_if({part} > {whole}) AS violations",
        f"max({part}) AS max_{part}",
        f"max({whole}) AS max_{whole}",
    )


def mode_range(rows: DataFrame, value: str = "active") -> DataFrame:
    """Compute a column's distinct count, mode, minimum and maximum per unit and start month."""
    frequencies_df = (
        rows.filter("started_at IS NOT NULL")
        .groupBy(
            "unit_id", period_from_timestamp("started_at").alias("start_month"), value
        )
        .count()
    )
    return frequencies_df.groupBy("unit_id", "start_month").agg(
        F.expr(f"count({value}) AS distinct_values"),
        most_frequent(value, "count").alias(f"{value}_mode"),
        F.expr(f"min({value}) AS {value}_min"),
        F.expr(f"max({value}) AS {value}_max"),
    )


def stability(
    rows: DataFrame, worst: int = 20, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a one-row summary of how customer counts vary within each month and per unit.

    A unit's ``ratio`` is its maximum positive count divided by its minimum positive count.
    """
    month_stats_df = mode_range(rows).selectExpr(
        "struct(count(*) AS unit_months, count_if(distinct_values > 1) AS unsteady_unit_months)"
    )
    by_unit = rows.filter("active > 0").groupBy("unit_id")
    ratios_df = materialize(
        by_unit.agg(F.expr("max(active) / min(active) AS ratio")), "count-swings"
    )
    is_outlier = f"ratio > {rules.active_outlier_ratio}"
    top_outliers_df = (
        ratios_df.filter(is_outlier)
        .orderBy(F.desc("ratio"), "unit_id")
        .limit(worst)
        .selectExpr("sort_array(collect_list(struct(-ratio AS rank, unit_id))).unit_id")
    )
    quantiles = {
        f"p{percent}_ratio": ("ratio", percent / 100) for percent in (50, 95, 99)
    }
    ratio_stats_df = aggregate_with_quantiles(
        ratios_df,
        [],
        quantiles,
        F.expr("count(*) AS units"),
        F.expr("max(ratio) AS max_ratio"),
        F.expr(f"count_if({is_outlier}) AS wide_units"),
    )
    summary_df = ratio_stats_df.withColumns(
        {"months": month_stats_df.scalar(), "worst_unit_ids": top_outliers_df.scalar()}
    )
    return summary_df.select(
        "months.*", "units", *quantiles, "max_ratio", "wide_units", "worst_unit_ids"
    )


def outlier_report(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find unit-months whose positive count is an outlier against the unit's release median."""
    monthly_df = mode_range(rows.filter("active > 0")).selectExpr(
        "unit_id",
        "start_month",
        "active_mode AS active",
        "median(active_mode) OVER (PARTITION BY unit_id) AS unit_median",
    )
    filtered_df = monthly_df.filter(
        is_ratio_outlier("active", "unit_median", rules.active_outlier_ratio)
    )
    outliers_df = materialize(
        filtered_df.selectExpr("*", "active / unit_median AS ratio"), "count-outliers"
    )
    unit_count_df = outliers_df.agg(F.count_distinct("unit_id"))
    return outliers_df.withColumn("units_involved", unit_count_df.scalar())
