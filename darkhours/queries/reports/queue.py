"""Queries for the investigation queue and its summaries."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators.absence import absent_units
from darkhours.operators.reports import fleets
from darkhours.operators.reports.queue import MAX_PAGE_SIZE, QueueRequest
from darkhours.plans.reports import Reports
from darkhours.queries import inputs
from darkhours.rules import ALERT_SEVERITIES
from darkhours.sources.exports import write_documents
from darkhours.sources.frames import union_with_label
from darkhours.sources.scratch import materialize


def investigation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three queue pages for the report month: alerts, absent units and unfiltered page 2."""
    reports = Reports(
        inputs.load_history_with_names(spark, data_dir, [inputs.REPORT_PERIOD]),
        strict=False,
    )
    requests = {
        "alerts": QueueRequest(severities=ALERT_SEVERITIES),
        "absent": QueueRequest(statuses=["absent"], size=MAX_PAGE_SIZE),
        "all": QueueRequest(page=2, size=20),
    }
    pages = {
        name: reports.queue(request, inputs.REPORT_PERIOD)
        for name, request in requests.items()
    }
    return union_with_label("request", pages).selectExpr(
        "request",
        "bigint(place) AS place",
        "total",
        "unit_id",
        "unit_name",
        "utility_id",
        "utility_code",
        "status",
        "severity",
        "affected",
        "dec_approx",
    )


def queue_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report month's detections as nested JSON items, and return them flattened."""
    reports = Reports(
        inputs.load_history_with_names(spark, data_dir, [inputs.REPORT_PERIOD]),
        strict=False,
    )
    items = reports.queue_items(period=inputs.REPORT_PERIOD)
    return write_documents(items, inputs.output_path(spark, "queue-items")).selectExpr(
        "unit.id AS unit_id",
        "unit.name AS unit_name",
        "utility.code AS utility_code",
        "utility.tax_id AS utility_tax_id",
        "status",
        "severity",
        "affected",
        "dec_approx",
        "dec_norm",
        "baseline.median AS baseline_median",
        "baseline.iqr",
        "baseline.alert_limit",
        "baseline.points",
        "iqr_score",
        "context.reconfigured",
        "context.concentrated",
        "context.submission_gaps",
        "context.unit_gaps",
        "context.saturation",
        "context.fleet_evaluated",
        "context.regional_event",
        "note",
    )


def queue_by_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first maximum-size page of each month's queue, grouped by utility."""
    history = inputs.history(spark, data_dir)
    groups = Reports(history).queue_by_utility(
        QueueRequest(size=MAX_PAGE_SIZE), history.detected
    )
    return groups.drop("total")


def regional_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's alerts, with each regional event aggregated into one ranked block."""
    history = inputs.history(spark, data_dir)
    return Reports(history).regional_blocks(period=history.detected)


def absence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group missing units by month, utility and reason, with an explanatory note."""
    history = inputs.load_history_with_names(spark, data_dir)
    absences = materialize(absent_units(history.timelines), "absences")
    return fleets.group_absences(absences, history.utilities)
