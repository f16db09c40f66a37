"""Queries for the unit drill-down report and its individual sections."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.concurrency import run_concurrently
from darkhours.operators.reports import detail
from darkhours.operators.reports.bulletin import MAX_HEADLINE_ALERTS
from darkhours.operators.reports.queue import QueueRequest, paginate_queue
from darkhours.plans.reports import Reports
from darkhours.plans.stored import StoredHistory
from darkhours.queries import inputs
from darkhours.sources.exports import write_documents


def unit_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON document per unit for the report month, and return their content."""
    reports = Reports(
        inputs.load_history_with_names(spark, data_dir, [inputs.REPORT_PERIOD]),
        strict=False,
    )
    documents = reports.unit_detail(period=inputs.REPORT_PERIOD)
    return write_documents(
        documents, inputs.output_path(spark, "unit-documents")
    ).selectExpr(
        "unit.id AS unit_id",
        "unit.name AS unit_name",
        "utility.id AS utility_id",
        "utility.code AS utility_code",
        "summary.status",
        "summary.severity",
        "series",
        "same_month",
        "causes",
        "feeders",
        "feeders_available",
    )


def unit_series_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's monthly series with the report month's baseline band, scaled by season."""
    history = inputs.history(spark, data_dir, [inputs.REPORT_PERIOD])
    return detail.compute_series_band(
        history.indicators,
        history.detections,
        history.seasonal_index,
        inputs.REPORT_PERIOD,
    )


def same_month_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's outage hours for the report's calendar month in every year."""
    return detail.same_month(
        inputs.history(spark, data_dir).indicators, inputs.REPORT_PERIOD
    )


def top_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten causes by customer-hours for each unit and month."""
    return detail.get_top_causes(inputs.history(spark, data_dir).facts)


def top_feeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty feeders by customer-hours for each unit and month."""
    return detail.get_top_feeders(inputs.history(spark, data_dir).facts)


def alert_outage_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts and indicators, then look up the outages for each month's top alerts."""
    history = inputs.history(spark, data_dir)
    store = inputs.new_store(spark)
    request = QueueRequest(severities=("high", "moderate"), size=MAX_HEADLINE_ALERTS)
    top_alert_keys, *_ = run_concurrently(
        spark,
        lambda: paginate_queue(history.detections, request)
        .select("unit_id", "period")
        .collect(),
        lambda: store.write_facts(history.facts, history.period_rows),
        lambda: store.write_indicators(
            history.indicators, history.calendar.unit_months
        ),
        lambda: store.units.write(history.units),
    )
    return Reports(StoredHistory(store)).outages(top_alert_keys)
