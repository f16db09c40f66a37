"""Queries for the monthly bulletin and its individual sections."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators.absence import absent_units
from darkhours.operators.dimensions import with_names, with_utility
from darkhours.operators.reports import bulletin, fleets, trends
from darkhours.plans.backfill import publish_results
from darkhours.plans.reports import Reports
from darkhours.plans.stored import StoredHistory
from darkhours.queries import inputs
from darkhours.schemas import FLEET_KEY
from darkhours.sources.exports import write_documents
from darkhours.sources.scratch import materialize

_RANKED_UNIT_COLUMNS = (
    "period",
    "place",
    "unit_id",
    "unit_name",
    "utility_id",
    "utility_code",
)


def monthly_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested JSON bulletin per detected month, and return their metrics and IDs."""
    store = inputs.new_store(spark)
    publish_results(store, inputs.history(spark, data_dir))
    history = StoredHistory(store)
    documents = Reports(history).bulletin(history.detected)
    return write_documents(
        documents, inputs.output_path(spark, "bulletins"), "period"
    ).selectExpr(
        "period",
        "coverage.considered",
        "coverage.evaluated",
        "coverage.absent",
        "coverage.no_baseline",
        "severities.*",
        "changes.previous_alerts",
        "changes.entered",
        "changes.departed",
        "changes.escalated.unit.id AS escalated_units",
        "recurrence.units.unit.id AS recurring_units",
        "recurrence.periods_detected AS recurrence_periods",
        "most_saturated.utility.id AS saturated_utility_id",
        "most_saturated.saturation",
        "coalesce(most_saturated.regional_event, false) AS regional_event",
        "absent_utilities.utility.id AS absent_utility_ids",
        "top_alerts.unit.id AS top_units",
    )


def detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units per month by status and by severity."""
    return bulletin.count_detections(inputs.history(spark, data_dir).detections)


def fleet_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each utility's monthly share of alerting units and flag regional events."""
    saturation = fleets.compute_fleet_saturation(
        inputs.history(spark, data_dir).detections
    )
    return saturation.drop("high", "moderate")


def most_saturated_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's utility with the highest share of alerting units, among larger fleets."""
    history = inputs.load_history_with_names(spark, data_dir)
    most_saturated = fleets.most_saturated(
        fleets.compute_fleet_saturation(history.detections)
    )
    return with_utility(most_saturated, history.utilities).select(
        *FLEET_KEY,
        "utility_code",
        "saturation",
        "alerts",
        "evaluated",
        "regional_event"
    )


def queue_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that enter and leave the queue each month."""
    return trends.compute_queue_turnover(inputs.history(spark, data_dir).detections)


def severity_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's five largest units that escalated from moderate to high severity."""
    history = inputs.load_history_with_names(spark, data_dir)
    enriched = with_names(
        trends.find_escalations(history.detections), history.units, history.utilities
    )
    return enriched.select(*_RANKED_UNIT_COLUMNS, "affected")


def recurring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's five largest units with alerts in three consecutive months."""
    history = inputs.load_history_with_names(spark, data_dir)
    recurring = trends.find_recurring_alerts(history.detections)
    enriched = with_names(recurring, history.units, history.utilities)
    return enriched.select(*_RANKED_UNIT_COLUMNS, "severity", "affected")


def absent_utilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the utilities that failed to submit data each month, with their missing units."""
    history = inputs.load_history_with_names(spark, data_dir)
    absences = materialize(absent_units(history.timelines), "absences")
    return fleets.absent_utilities(absences, history.utilities)
