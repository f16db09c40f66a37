"""Month-over-month alert trends: turnover, escalation and recurrence.

Only consecutive calendar months are compared; no comparison spans a month without detections.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.functions.domain import is_alert
from darkhours.functions.periods import months_apart
from darkhours.operators.numbering import get_top_n_per_group
from darkhours.operators.reports.queue import queue_order
from darkhours.rules import DEFAULT_RULES, Rules

TOP_UNITS_LIMIT = 5

_UNIT_WINDOW = "OVER (PARTITION BY unit_id ORDER BY period)"


def _has_consecutive_months(months: int, window: str = _UNIT_WINDOW) -> Column:
    """Check whether the preceding rows in ``window`` cover the previous ``months`` months."""
    return months_apart("period", f"lag(period, {months}) {window}").eqNullSafe(months)


def flag_alert_trends(detections: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return alerts with ``stayed`` (alerted last month), ``escalated`` and ``recurring`` flags."""
    severity_increased = F.expr(
        f"severity = 'high' AND lag(severity) {_UNIT_WINDOW} = 'moderate'"
    )
    return detections.filter(is_alert()).withColumns(
        {
            "stayed": _has_consecutive_months(1),
            "escalated": _has_consecutive_months(1) & severity_increased,
            "recurring": _has_consecutive_months(rules.recurrence_months - 1),
        }
    )


def with_turnover(period_counts: DataFrame) -> DataFrame:
    """Add queue turnover columns, derived from each period's ``alerts`` and ``stayed`` counts."""
    period_window = "OVER (ORDER BY period)"
    previous_alerts = F.when(
        _has_consecutive_months(1, period_window),
        F.expr(f"lag(alerts) {period_window}"),
    )
    return period_counts.withColumn("previous_alerts", previous_alerts).selectExpr(
        "* EXCEPT (stayed)",
        "alerts - previous_alerts AS alert_change",
        "IF(previous_alerts IS NULL, NULL, alerts - stayed) AS entered",
        "previous_alerts - stayed AS departed",
    )


def compute_queue_turnover(detections: DataFrame) -> DataFrame:
    """Count each period's alerts and the units that entered or left the queue since last month."""
    alert_counts = detections.groupBy("period").agg(
        F.count_if(is_alert()).alias("alerts")
    )
    alerts = flag_alert_trends(detections)
    stayed_counts = alerts.groupBy("period").agg(F.expr("count_if(stayed) AS stayed"))
    return with_turnover(
        alert_counts.join(stayed_counts.hint("merge"), "period", "left").fillna(
            0, ["stayed"]
        )
    )


def find_escalations(detections: DataFrame, limit: int = TOP_UNITS_LIMIT) -> DataFrame:
    """Return each period's top moderate-to-high escalations, ranked by customers affected."""
    escalated = flag_alert_trends(detections).filter("escalated")
    return get_top_n_per_group(escalated, ["period"], queue_order(), limit)


def find_recurring_alerts(
    detections: DataFrame, rules: Rules = DEFAULT_RULES, limit: int = TOP_UNITS_LIMIT
) -> DataFrame:
    """Return each period's top units with consecutive monthly alerts, by customers affected."""
    recurring = flag_alert_trends(detections, rules).filter("recurring")
    return get_top_n_per_group(recurring, ["period"], queue_order(), limit)
