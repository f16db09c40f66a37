"""The monthly bulletin: one nested document per period that combines the other reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darkhours.functions.periods import month_index, period_label
from darkhours.operators.dimensions import with_unit_name, with_utility
from darkhours.operators.numbering import get_top_n_per_group
from darkhours.operators.reports import trends
from darkhours.operators.reports.fleets import (
    compute_fleet_saturation,
    with_absence_note,
)
from darkhours.operators.reports.queue import (
    queue_item,
    queue_order,
    unit_label,
    utility_label,
)
from darkhours.rules import DEFAULT_RULES, STATUSES, Rules
from darkhours.schemas import FLEET_KEY

MAX_HEADLINE_ALERTS = 3

# Maps each severity to its count column.
_SEVERITY_COUNT_COLUMNS = {
    "high": "high",
    "moderate": "moderate",
    "normal": "normal",
    "drop": "drops",
}

# Maps each per-period unit count column to its SQL predicate.
_COUNT_CONDITIONS = {
    "considered": "status IS NOT NULL",
    **{status: f"status = '{status}'" for status in STATUSES},
    **{
        column: f"severity = '{severity}'"
        for severity, column in _SEVERITY_COUNT_COLUMNS.items()
    },
}


def _counts() -> list[Column]:
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    ]


def count_detections(detections_df: DataFrame) -> DataFrame:
    """Count each period's units by status and by severity, and compute each severity's share."""
    counts_df = detections_df.groupBy("period").agg(*_counts())
    share_exprs = (
        f"coalesce(try_divide({column}, evaluated), 0) AS {severity}_share"
        for severity, column in _SEVERITY_COUNT_COLUMNS.items()
    )
    return counts_df.selectExpr("*", *share_exprs)


def bulletins(
    detections_df: DataFrame,
    units_df: DataFrame,
    utilities_df: DataFrame,
    runs_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one document per period in ``detections_df``, which must include ``run_id``.

    ``recurrence.periods_detected`` distinguishes "no recurring alerts" from "not enough history".
    The result is a single lazy plan with no writes: detections are aggregated to one row per
    fleet, then combined with the top alerts into one row per period.
    """
    alerts_df = trends.flag_alert_trends(detections_df, rules)
    fleets_df = with_utility(
        _summarize_fleets(detections_df, alerts_df, rules), utilities_df
    )
    overview_df = _build_overview(
        fleets_df, _select_top_alerts(alerts_df, units_df), rules
    )
    run_metadata_df = runs_df.selectExpr(
        "run_id",
        """struct(run_id, status, finished, release_name, file, rows_read, inserted, updated,
                  absent_utilities) AS run""",
    )
    lookback_window = Window.orderBy(month_index("period")).rangeBetween(
        1 - rules.recurrence_months, 0
    )
    enriched_df = (
        # Only one row per period remains, and the cross-period windows need a single partition.
        trends.with_turnover(overview_df.coalesce(1))
        .withColumn("periods_detected", F.count("*").over(lookback_window).cast("int"))
        .join(run_metadata_df, "run_id", "left")
    )
    return enriched_df.withColumn("label", period_label("period")).selectExpr(
        "period",
        "label",
        "run",
        f"struct(considered, {', '.join(STATUSES)}) AS coverage",
        f"struct({', '.join(_SEVERITY_COUNT_COLUMNS.values())}) AS severities",
        "struct(alerts, previous_alerts, alert_change, entered, departed, escalated) AS changes",
        f"""struct({rules.recurrence_months} AS months, periods_detected,
                   recurring AS units) AS recurrence""",
        "most_saturated",
        "absent_utilities",
        "top_alerts",
    )


def _summarize_fleets(
    detections_df: DataFrame, alerts_df: DataFrame, rules: Rules
) -> DataFrame:
    """Compute each fleet's saturation, counts and alerts ongoing from last month (``stayed``)."""
    statuses_df = detections_df.selectExpr(
        *FLEET_KEY, "run_id", "status", "severity", "absence_reason"
    )
    ongoing_df = alerts_df.filter("stayed").selectExpr(*FLEET_KEY, "stayed")
    return compute_fleet_saturation(
        statuses_df.unionByName(ongoing_df, allowMissingColumns=True),
        rules,
        F.struct(*_counts(), F.expr("count(stayed) AS stayed")).alias("counts"),
        F.expr("count_if(absence_reason = 'utility_absent') AS silent_units"),
        F.expr("max(run_id) AS run_id"),
    )


def _select_top_alerts(alerts_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Select the top alerts overall and for each trend, at most 15 rows per period."""
    sections = "map('all', true, 'escalated', escalated, 'recurring', recurring)"
    entries_df = alerts_df.selectExpr(
        "* EXCEPT (run_id)", f"explode({sections}) AS (section, is_listed)"
    )
    group_keys = ["period", "section"]
    top_df = get_top_n_per_group(
        entries_df.filter("is_listed"),
        group_keys,
        queue_order(),
        trends.TOP_UNITS_LIMIT,
    )
    return with_unit_name(top_df, units_df)


def _build_sortable_entry(condition: str, order: str, entry: Column) -> Column:
    """Wrap ``entry`` in a struct that sorts by ``order``; null unless ``condition`` is true."""
    return F.when(
        F.expr(condition), F.struct(F.expr(f"struct({order})"), entry.alias("entry"))
    )


def _build_overview(
    fleets_df: DataFrame, top_alerts_df: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate counts, utility lists and unit lists into one row per period."""
    # Each fleet produces one row for its counts, plus one for each of its listed alerts.
    joined_df = (
        fleets_df.selectExpr(
            "*", "evaluated AS fleet_evaluated", "stack(2, false, true) AS is_listed"
        )
        .join(F.broadcast(top_alerts_df), [*FLEET_KEY, "is_listed"], "left")
        .filter("NOT is_listed OR section IS NOT NULL")
    )
    alert_summary = F.struct(unit_label(), utility_label(), "severity", "affected")
    is_headline = f"section = 'all' AND place <= {MAX_HEADLINE_ALERTS}"
    list_entries = {
        "absent_utilities": _build_sortable_entry(
            "NOT is_listed AND silent_units > 0",
            "-silent_units, utility_id",
            F.struct(
                utility_label(), F.expr("silent_units AS units"), "last_submission"
            ),
        ),
        "top_alerts": _build_sortable_entry(is_headline, "place", queue_item()),
        "escalated": _build_sortable_entry(
            "section = 'escalated'", "place", alert_summary
        ),
        "recurring": _build_sortable_entry(
            "section = 'recurring'", "place", alert_summary
        ),
    }
    saturation_entry = _build_sortable_entry(
        f"evaluated >= {rules.regional_fleet}",
        "-saturation, -alerts, utility_id",
        F.struct(
            utility_label(), "saturation", "alerts", "evaluated", "regional_event"
        ),
    )
    entries_df = with_absence_note(joined_df).withColumns(
        {**list_entries, "saturated": saturation_entry}
    )
    fleet_row_filter = "FILTER (WHERE NOT is_listed)"
    return entries_df.groupBy("period").agg(
        *(
            F.expr(f"sum(counts.{name}) {fleet_row_filter} AS {name}")
            for name in (*_COUNT_CONDITIONS, "stayed")
        ),
        F.expr(f"sum(alerts) {fleet_row_filter} AS alerts"),
        F.expr("max(run_id) AS run_id"),
        F.expr("min(saturated).entry AS most_saturated"),
        *(
            F.expr(f"sort_array(collect_list({name})).entry AS {name}")
            for name in list_entries
        ),
    )
