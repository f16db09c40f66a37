"""Detect anomalies by comparing each unit with its own seasonally adjusted history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.operators.absence import with_absence, with_gaps
from darkhours.operators.seasonality import deseasonalize, with_baseline
from darkhours.rules import DEFAULT_RULES, PLACEHOLDER_UNIT, Rules
from darkhours.schemas import DETECTIONS_SCHEMA, column_names

DETECTION_RESULT_COLUMNS = [
    column for column in column_names(DETECTIONS_SCHEMA) if column != "run_id"
]


def detect(
    timelines: DataFrame,
    seasonal_index: DataFrame,
    reconfigurations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one detection result per target period and unit that reported or was expected to.

    Every result includes its baseline, gaps and context, regardless of status; an absent unit has
    null measures.
    """
    enriched = with_context(
        with_gaps(evaluate_units(timelines, seasonal_index, rules)), rules
    )
    return with_reconfigured(enriched, reconfigurations).selectExpr(
        *DETECTION_RESULT_COLUMNS
    )


def evaluate_units(
    timelines: DataFrame, seasonal_index: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the timelines of reporting and absent units with baseline, status and severity."""
    candidates = with_absence(timelines, rules).filter(
        "reported OR last_seen IS NOT NULL"
    )
    baselined = with_baseline(deseasonalize(candidates, seasonal_index), rules)
    return with_severity(with_status(baselined, rules), rules)


def with_status(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``status``: the first reason the unit cannot be evaluated, otherwise ``evaluated``."""
    status_expr = f"""
        CASE WHEN absence_reason IS NOT NULL THEN 'absent'
             WHEN unit_id = {PLACEHOLDER_UNIT} THEN 'invalid_unit'
             WHEN NOT (period_covered AND utility_covered) THEN 'low_coverage'
             WHEN active_outlier THEN 'active_outlier'
             WHEN dec_approx IS NULL OR active < {rules.min_active} THEN 'bad_denominator'
             WHEN points >= {rules.min_baseline_points} THEN 'evaluated'
             ELSE 'no_baseline' END"""
    return df.withColumn("status", F.expr(status_expr))


def with_severity(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``severity`` for evaluated units, using Tukey's fences.

    Outage hours cannot fall below zero, so the lower fence is rarely reachable; a drop is
    measured against the median instead.
    """
    severity_expr = f"""
        CASE WHEN status != 'evaluated' THEN NULL
             WHEN dec_norm > q3 + {rules.high_fence} * iqr THEN 'high'
             WHEN dec_norm > alert_limit THEN 'moderate'
             WHEN dec_norm < {rules.drop_share} * baseline_median THEN 'drop'
             ELSE 'normal' END"""
    return df.withColumn("severity", F.expr(severity_expr))


def with_context(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the IQR-scaled deviation from the baseline and warning flags. Severity is unaffected."""
    return df.selectExpr(
        "*",
        "IF(iqr > 0, (dec_norm - baseline_median) / iqr, NULL) AS iqr_score",
        "coalesce(submission_gaps > 0, false) AS gappy_baseline",
        f"top_share >= {rules.concentrated_share} AS concentrated",
    )


def with_reconfigured(df: DataFrame, reconfigurations: DataFrame) -> DataFrame:
    """Add ``reconfigured``: whether the unit changed size at or before the period."""
    first_shifts = reconfigurations.groupBy("unit_id").agg(
        F.expr("min(period) AS reconfigured_in")
    )
    return df.join(first_shifts, "unit_id", "left").selectExpr(
        "* EXCEPT (reconfigured_in)",
        "coalesce(reconfigured_in <= period, false) AS reconfigured",
    )


def outcome() -> Column:
    """Return the unit's severity if it was evaluated, otherwise its status."""
    return F.coalesce("severity", "status")
