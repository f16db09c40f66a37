"""Outage domain expressions that must stay consistent across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from darkhours.rules import (
    ALERT_SEVERITIES,
    MUNICIPALITY_MAX,
    MUNICIPALITY_MIN,
    NO_EXCLUSION,
)


def is_alert() -> Column:
    """Return whether a detection has high or moderate severity, or null for an unevaluated unit."""
    return F.expr(f"severity IN {ALERT_SEVERITIES}")


def is_excluded() -> Column:
    """Return whether an outage claims a regulatory exemption, or null if not recorded."""
    return F.expr(f"exclusion_reason != '{NO_EXCLUSION}'")


def is_valid_municipality() -> Column:
    """Return whether the municipality code has seven digits, or null if the code is null."""
    return F.expr(f"municipality BETWEEN {MUNICIPALITY_MIN} AND {MUNICIPALITY_MAX}")


def municipality_prefix() -> Column:
    """Return the municipality code's first two characters, which identify the state if it is valid."""
    return F.expr("left(string(municipality), 2)")


def is_ratio_outlier(value_col: str, baseline_col: str, ratio: float) -> Column:
    """Return whether a value is above or below a positive baseline by more than a factor of ``ratio``."""
    return F.expr(
        f"{baseline_col} > 0 AND ({value_col} > {ratio} * {baseline_col} OR {ratio} * {value_col} < {baseline_col})"
    )


def outage_totals() -> list[Column]:
    """Return the ``events``, ``affected`` and ``customer_hours`` aggregate expressions for facts.

    Customer-minutes are summed as integers and divided once, so the result does not depend on
    the order in which partitions are aggregated.
    """
    return [
        F.expr("count(*) AS events"),
        F.expr("sum(affected) AS affected"),
        F.expr("sum(affected * minutes) / 60 AS customer_hours"),
    ]
