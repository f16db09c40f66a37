"""An analyst's reporting workflow, served from a read-only store."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators.reports.queue import QueueRequest
from darkhours.plans.backfill import backfill
from darkhours.plans.reports import Reports
from darkhours.plans.stored import StoredHistory
from darkhours.queries import inputs
from darkhours.rules import ALERT_SEVERITIES
from darkhours.sources.frames import union_all
from darkhours.sources.store import Store


def serve_reports_read_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and reopen a store, then read reports from the period list down to the top unit."""
    store = inputs.new_store(spark)
    backfill(
        store, inputs.history(spark, data_dir), inputs.state_prefixes(spark, data_dir)
    )
    return _build_report_sections(
        Reports(StoredHistory(Store(spark, store.root))), inputs.REPORT_PERIOD
    )


def _build_report_sections(reports: Reports, period: int) -> DataFrame:
    sections = [_build_section(reports.periods(), "'periods'", "place", "period")]
    if period not in reports.history.detected:
        return sections[0]

    section_map_expr = """map('top_units', top_alerts.unit.id,
                   'escalated_units', changes.escalated.unit.id,
                   'recurring_units', recurrence.units.unit.id,
                   'absent_utility_ids', absent_utilities.utility.id)"""
    bulletin = reports.bulletin(period).selectExpr(
        f"explode({section_map_expr}) AS (name, ids)"
    )
    alerts = reports.queue(QueueRequest(severities=ALERT_SEVERITIES), period)
    sections += [
        _build_section(
            bulletin.selectExpr("name", "posexplode(ids)"), "name", "pos + 1", "col"
        ),
        _build_section(
            reports.ranking(period=period),
            "'ranking'",
            "place",
            "utility_id",
            "median_dec",
        ),
        _build_section(alerts, "'queue'", "place", "unit_id", "dec_approx"),
    ]
    if top_alert := alerts.filter("place = 1").first():
        series_expr = "transform(series, p -> struct(bigint(p.period) AS item, p.band_limit AS figure))"
        causes_expr = "transform(causes, c -> struct(c.events AS item, c.customer_hours AS figure))"
        section_map_expr = f"map('series', {series_expr}, 'causes', {causes_expr})"
        detail = reports.unit_detail(top_alert.unit_id, period).selectExpr(
            f"explode({section_map_expr})"
        )
        entries = detail.selectExpr("key", "posexplode(value)")
        sections.append(
            _build_section(entries, "key", "pos + 1", "col.item", "col.figure")
        )
    return union_all(sections)


def _build_section(
    df: DataFrame,
    name_expr: str,
    rank_expr: str,
    item_expr: str,
    metric_expr: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        f"{name_expr} AS section",
        f"int({rank_expr}) AS place",
        f"bigint({item_expr}) AS item",
        f"double({metric_expr}) AS figure",
    )
