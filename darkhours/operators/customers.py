"""Compute monthly customer counts, the denominator of every indicator, and detect level shifts.

Window partitions span at most one year of one unit, so they stay small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darkhours.functions.domain import is_ratio_outlier
from darkhours.functions.periods import calendar_year
from darkhours.operators.statistics import most_frequent
from darkhours.rules import DEFAULT_RULES, Rules


def monthly_customers(
    loads: DataFrame, rules: Rules = DEFAULT_RULES, outages: str = "1"
) -> DataFrame:
    """Return one ``active`` count per unit and period, flagging outliers from the yearly median.

    Every outage repeats its unit's count, and the values can conflict, so the mode is used. Each
    release is evaluated separately, and the latest one with a count for a unit-month takes
    precedence. For pre-aggregated input, ``outages`` names the outage count column.
    """
    group_key = ["unit_id", "load_order", "period"]
    grouped = loads.filter("active IS NOT NULL").groupBy(*group_key, "active")
    frequencies = grouped.agg(F.expr(f"sum({outages}) AS count"))
    monthly = frequencies.groupBy(*group_key).agg(
        most_frequent("active", "count").alias("active")
    )
    unit_year_window = Window.partitionBy(
        "unit_id", "load_order", calendar_year("period")
    )
    is_outlier = is_ratio_outlier("active", "year_median", rules.active_outlier_ratio)
    return (
        monthly.repartition("unit_id")
        .withColumn("year_median", F.median("active").over(unit_year_window))
        .withColumn(
            "last_load", F.expr("max(load_order) OVER (PARTITION BY unit_id, period)")
        )
        .filter("load_order = last_load")
        .select(
            "unit_id",
            "period",
            "active",
            "year_median",
            is_outlier.alias("active_outlier"),
        )
    )


def reconfigurations(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Detect sustained level shifts in each unit's customer count, at most one per year.

    After a real shift the months at the old level look like outliers, so the candidate change point
    is the first month after the year's last outlier. It is accepted if the medians before and after
    differ enough, which rules out one-month anomalies.
    """
    customers_with_year = customers.withColumn("year", calendar_year("period"))
    last_outlier = F.expr(
        "max(IF(active_outlier, period, NULL)) OVER (PARTITION BY unit_id, year)"
    )
    candidates = (
        customers_with_year.withColumn("settled", F.col("period") > last_outlier)
        .filter("settled IS NOT NULL")
        .groupBy("unit_id", "year")
        .agg(
            F.expr("min(IF(settled, period, NULL)) AS period"),
            F.expr("median(IF(settled, NULL, active)) AS median_before"),
            F.expr("median(IF(settled, active, NULL)) AS median_after"),
            F.expr("least(count_if(settled), count_if(NOT settled)) AS shorter_side"),
        )
    )
    min_median = "least(median_before, median_after)"
    max_median = "greatest(median_before, median_after)"
    shifts = candidates.filter(
        f"""shorter_side >= {rules.level_shift_months}
            AND {min_median} > 0 AND {max_median} > {rules.level_shift_ratio} * {min_median}"""
    )
    note_expr = """format_string('The customer count moved from about %d to about %d and stayed there.',
                            bigint(round(median_before)), bigint(round(median_after))) AS note"""
    return shifts.selectExpr(
        "unit_id", "period", "median_before", "median_after", note_expr
    )
