"""Sensitivity of detection results to alternative rules and corrected publications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.arrays import sorted_quantile
from darkhours.functions.domain import is_alert
from darkhours.operators.detection import evaluate_units, outcome
from darkhours.operators.seasonality import with_seasonal_factors
from darkhours.operators.statistics import aggregate_with_quantiles
from darkhours.rules import DEFAULT_RULES, Rules


def compare_log_scale_severity(
    timelines: DataFrame, index: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each evaluated unit's severity with the severity from IQR fences on log DEC.

    DEC is non-negative and right-skewed. On a log scale both the lower and upper fences are
    reachable, so drops need no separate rule.
    """
    quartiles = {
        "log_q1": sorted_quantile("logs", 0.25),
        "log_q3": sorted_quantile("logs", 0.75),
    }
    with_fences = (
        evaluate_units(timelines, index, rules)
        .withColumn("logs", F.expr("transform(filter(levels, x -> x > 0), x -> ln(x))"))
        .withColumns(quartiles)
        .selectExpr(
            "*",
            f"log_q1 - {rules.moderate_fence} * (log_q3 - log_q1) AS drop_fence",
            f"log_q3 + {rules.moderate_fence} * (log_q3 - log_q1) AS moderate_fence",
            f"log_q3 + {rules.high_fence} * (log_q3 - log_q1) AS high_fence",
        )
    )
    log_severity = """
        CASE WHEN ln(dec_norm) IS NULL OR log_q1 IS NULL THEN NULL
             WHEN ln(dec_norm) > high_fence THEN 'high'
             WHEN ln(dec_norm) > moderate_fence THEN 'moderate'
             WHEN ln(dec_norm) < drop_fence THEN 'drop'
             ELSE 'normal' END AS log_severity"""
    return with_fences.filter("status = 'evaluated'").selectExpr(
        "period",
        "unit_id",
        "severity",
        log_severity,
        "exp(drop_fence) AS lower_limit",
        "exp(moderate_fence) AS upper_limit",
    )


def compare_baseline_windows(
    timelines: DataFrame, index: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare three baseline windows per period, without seasonal adjustment.

    ``same_month`` uses the same calendar month in earlier years, ``adjacent_months`` adds the month
    on either side, and ``whole_history`` uses all earlier months. The narrow windows have few data
    points, while the full history has a ``seasonal_bias``: the mean seasonal factor of its points
    divided by the period's factor. ``flagged`` counts units above the unadjusted window's upper
    fence, and ``confirmed`` counts those that also alert under the standard rules.
    """
    months_ago = "((period div 100 - past.period div 100) * 12 + period % 100 - past.period % 100)"
    windows = {
        "same_month": f"{months_ago} >= 12 AND {months_ago} % 12 = 0",
        "adjacent_months": f"{months_ago} >= 11 AND ({months_ago} + 1) % 12 <= 2",
        "whole_history": f"{months_ago} >= 1",
    }
    map_entries = ", ".join(
        f"'{name}', filter(trusted, past -> {predicate})"
        for name, predicate in windows.items()
    )
    quartiles = {
        "raw_q1": sorted_quantile("raw", 0.25),
        "raw_q3": sorted_quantile("raw", 0.75),
    }
    bias = """aggregate(window, 0d, (total, past) ->
                        total + try_divide(factors[past.period % 100], factors[period % 100]))"""
    is_flagged = F.expr(
        f"dec_approx > raw_q3 + {rules.moderate_fence} * (raw_q3 - raw_q1)"
    )
    return (
        with_seasonal_factors(
            evaluate_units(timelines, index, rules).filter("status = 'evaluated'"),
            index,
        )
        .selectExpr("*", f"explode(map({map_entries})) AS (window_name, window)")
        .withColumn("raw", F.sort_array("window.dec_approx"))
        .withColumns(
            {**quartiles, "bias": F.expr(f"IF(size(window) > 0, {bias}, NULL)")}
        )
        .groupBy("period", "window_name")
        .agg(
            F.expr("count(*) AS units"),
            F.expr("avg(size(window)) AS mean_points"),
            F.expr("try_divide(sum(bias), sum(size(window))) AS seasonal_bias"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_flagged & is_alert()).alias("confirmed"),
        )
    )


def sweep_concentration_thresholds(
    detections: DataFrame, threshold_pcts: Sequence[int] = (50, 60, 70, 80, 90)
) -> DataFrame:
    """Count the alerts each threshold would flag as concentrated in a few outages, per period."""
    map_entries = ", ".join(
        f"{pct}, count_if(top_share >= {pct / 100})" for pct in threshold_pcts
    )
    period_stats = aggregate_with_quantiles(
        detections.filter(is_alert()),
        ["period"],
        {"median_top_share": ("top_share", 0.5)},
        F.expr("count(*) AS alerts"),
        F.expr(f"map({map_entries}) AS sweep"),
    )
    return period_stats.selectExpr(
        "*", "explode(sweep) AS (threshold_pct, flagged)"
    ).selectExpr(
        "period",
        "threshold_pct",
        "alerts",
        "flagged",
        "flagged / alerts AS flagged_share",
        "median_top_share",
    )


def find_changed_detections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the units whose outcome differs between two runs, for periods present in both."""

    def select_outcomes(run: DataFrame, other_run: DataFrame, prefix: str) -> DataFrame:
        # One row per period, so it is always small enough to broadcast.
        periods = F.broadcast(other_run.select("period").distinct())
        return run.join(periods, "period", "left_semi").select(
            "period",
            "unit_id",
            outcome().alias(f"{prefix}_outcome"),
            F.expr(f"dec_approx AS {prefix}_dec"),
        )

    joined = select_outcomes(old, new, "old").join(
        select_outcomes(new, old, "new"), ["period", "unit_id"], "full"
    )
    return joined.filter("old_outcome IS DISTINCT FROM new_outcome").select(
        "period", "unit_id", "old_outcome", "new_outcome", "old_dec", "new_dec"
    )
