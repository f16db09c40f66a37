"""Filter, paginate and group the investigation queue of units.

The queue is ordered by customers affected rather than by deviation from the baseline, because a
small deviation in a large unit matters more than a large deviation in a small one. Alerts can be
grouped so that one regional event, such as a storm, does not dominate the queue.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darkhours.errors import InvalidRequest
from darkhours.functions.arrays import collect_ordered_list
from darkhours.functions.domain import is_alert
from darkhours.functions.text import tax_id
from darkhours.operators.numbering import (
    can_use_window_group_limit,
    rank_rows,
    get_top_n_per_group,
)
from darkhours.operators.reports.fleets import with_absence_note, with_saturation
from darkhours.rules import SEVERITIES, STATUSES
from darkhours.schemas import FLEET_KEY

MAX_PAGE_SIZE = 200

_QUEUE_ORDER = ("affected IS NULL", "-affected", "unit_id")


@dataclass(frozen=True)
class QueueRequest:
    """Queue filters and pagination. Filters are combined with AND; empty filters are ignored."""

    severities: Collection[str] = ()
    statuses: Collection[str] = ()
    utility_id: int | None = None
    page: int = 1
    size: int = 50

    def __post_init__(self) -> None:
        for requested, allowed in (
            (self.severities, SEVERITIES),
            (self.statuses, STATUSES),
        ):
            if unknown := sorted(set(requested) - set(allowed)):
                raise InvalidRequest(
                    f"Unknown filter values {unknown}; choose from {allowed}"
                )
        if self.page < 1:
            raise InvalidRequest("Pages are numbered from 1")
        if not 1 <= self.size <= MAX_PAGE_SIZE:
            raise InvalidRequest(f"A page holds 1 to {MAX_PAGE_SIZE} units")

    def matching(self, detections: DataFrame) -> DataFrame:
        """Return the detections that match every filter."""
        utility_ids = () if self.utility_id is None else (self.utility_id,)
        filters = {
            "severity": self.severities,
            "status": self.statuses,
            "utility_id": utility_ids,
        }
        for column, values in filters.items():
            if values:
                detections = detections.filter(F.col(column).isin(*values))
        return detections


def queue_order() -> list[Column]:
    """Return the sort keys: customers affected descending, absent units last, then unit ID."""
    return list(map(F.expr, _QUEUE_ORDER))


def paginate_queue(detections: DataFrame, request: QueueRequest) -> DataFrame:
    """Return the requested page per period, with each row's ``place`` and the unpaged ``total``."""
    filtered = request.matching(detections)
    max_rank = request.page * request.size
    if can_use_window_group_limit(filtered, max_rank):
        top_rows = get_top_n_per_group(filtered, ["period"], queue_order(), max_rank)
    else:
        ranked = rank_rows(filtered, ["period"], _QUEUE_ORDER).filter(
            f"place <= {max_rank}"
        )
        top_rows = ranked.withColumn("place", F.expr("int(place)"))
    # One row per period, so it is always small enough to broadcast.
    totals = filtered.groupBy("period").agg(F.expr("count(*) AS total"))
    return top_rows.filter(f"place > {max_rank - request.size}").join(
        F.broadcast(totals), "period"
    )


def group_by_utility(page: DataFrame, member: str = "unit_id") -> DataFrame:
    """Aggregate a queue page to one row per period and utility, ranked by descending alert count.

    ``page`` must include the fleet saturation columns. Its ``member`` values are collected in queue
    order into an array column named ``{member}s``.
    """
    groups = page.groupBy(*FLEET_KEY, "total", "saturation", "regional_event").agg(
        F.count_if(is_alert()).alias("alerts"),
        F.expr("min(place) AS first_place"),
        collect_ordered_list(F.col(member), by="place").alias(f"{member}s"),
    )
    rank_window = Window.partitionBy("period").orderBy(F.desc("alerts"), "first_place")
    return groups.withColumn("place", F.row_number().over(rank_window)).selectExpr(
        *FLEET_KEY,
        "place",
        "alerts",
        "saturation",
        "regional_event",
        f"{member}s",
        "total",
    )


def regional_blocks(detections: DataFrame, fleets: DataFrame) -> DataFrame:
    """Rank all alerts per period, aggregating each regional event into a single entry."""
    entries = (
        with_saturation(detections.filter(is_alert()), fleets)
        .groupBy(*FLEET_KEY, F.expr("IF(regional_event, NULL, unit_id) AS single_unit"))
        .agg(
            F.expr("count(*) AS units"),
            F.expr("count_if(severity = 'high') AS high"),
            F.expr("count_if(severity = 'moderate') AS moderate"),
            F.expr("min(struct(-affected AS rank, unit_id)) AS first_in_queue"),
            F.expr("sum(affected) AS affected"),
        )
    )
    return rank_rows(entries, ["period"], ["-affected", "first_in_queue"]).selectExpr(
        "period",
        "place",
        "utility_id",
        "single_unit AS unit_id",
        "single_unit IS NULL AS is_block",
        "units",
        "high",
        "moderate",
        "affected",
    )


def unit_label() -> Column:
    """Build the ``unit`` struct used in report documents."""
    return F.expr("struct(unit_id AS id, unit_name AS name) AS unit")


def utility_label() -> Column:
    """Build the ``utility`` struct used in report documents."""
    fields = [F.expr("utility_id AS id"), F.expr("utility_code AS code")]
    return F.struct(*fields, tax_id("utility_id").alias("tax_id")).alias("utility")


def with_queue_item(named_detections: DataFrame, fleets: DataFrame) -> DataFrame:
    """Add an ``item`` struct, rounded for display, to detections already joined to their names."""
    return with_absence_note(with_saturation(named_detections, fleets)).withColumn(
        "item", queue_item()
    )


def queue_item() -> Column:
    """Build a detection's item struct. Requires the name, saturation and absence note columns."""
    fields = (
        "status",
        "severity",
        "absence_reason",
        "note",
        "events",
        "affected",
        "active",
        "round(dec_approx, 2) AS dec_approx",
        "round(dec_norm, 2) AS dec_norm",
        """IF(points IS NULL, NULL, struct(
               round(baseline_median, 2) AS median,
               round(iqr, 2) AS iqr,
               round(alert_limit, 2) AS alert_limit,
               points)) AS baseline""",
        "round(iqr_score, 1) AS iqr_score",
        """struct(
               reconfigured,
               gappy_baseline,
               coalesce(concentrated, false) AS concentrated,
               coalesce(submission_gaps, 0) AS submission_gaps,
               coalesce(unit_gaps, 0) AS unit_gaps,
               round(saturation, 4) AS saturation,
               fleet_evaluated,
               regional_event) AS context""",
    )
    return F.struct(unit_label(), utility_label(), *map(F.expr, fields))
