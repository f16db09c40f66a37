"""Identify the alerts that a run raised, changed or cleared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.domain import is_alert
from darkhours.schemas import UNIT_MONTH_KEY


def find_alert_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per unit and period whose alert severity differs between two detection runs.

    Missing and non-alert rows are treated as having null severity. Cleared alerts take their
    details from ``previous``, and all others from ``current``.
    """

    def select_alerts(detections: DataFrame, alias: str) -> DataFrame:
        details = F.struct("severity", "utility_id", "affected").alias(alias)
        return detections.filter(is_alert()).select(*UNIT_MONTH_KEY, details)

    joined = select_alerts(previous, "old").join(
        select_alerts(current, "new"), UNIT_MONTH_KEY, "full"
    )
    return joined.filter("old.severity IS DISTINCT FROM new.severity").selectExpr(
        "period",
        "unit_id",
        "coalesce(new, old).utility_id AS utility_id",
        """CASE WHEN old IS NULL THEN 'raised'
                WHEN new IS NULL THEN 'cleared'
                WHEN new.severity = 'high' THEN 'escalated'
                ELSE 'eased' END AS kind""",
        "old.severity AS previous_severity",
        "new.severity",
        "coalesce(new, old).affected AS affected",
    )
