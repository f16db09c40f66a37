"""Unit drill-down: the time series with its baseline band, and a breakdown of outage hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.arrays import collect_ordered_list
from darkhours.functions.domain import outage_totals
from darkhours.functions.periods import calendar_month
from darkhours.operators.numbering import get_top_n_per_group
from darkhours.operators.reports.queue import unit_label, utility_label
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.schemas import UNIT_MONTH_KEY

TOP_CAUSES_LIMIT = 10
TOP_FEEDERS_LIMIT = 20

_SERIES_MEASURES = ("events", "affected", "dec_approx", "fec_approx", "active_outlier")
_TOTAL_COLUMNS = ("events", "affected", "customer_hours")


def compute_series_band(
    indicators_df: DataFrame,
    detections_df: DataFrame,
    seasonal_index_df: DataFrame,
    period: int,
) -> DataFrame:
    """Return each unit's full series, with its baseline median and alert limit as of ``period``.

    The baseline is deseasonalized, so a constant band over raw DEC would be wrong in both high and
    low seasons. Each month's band is rescaled by that calendar month's seasonal factor.
    """
    period_detections_df = detections_df.filter(f"period = {period}")
    bands_df = period_detections_df.select("unit_id", "baseline_median", "alert_limit")
    # At most 12 rows, so it is safe to broadcast.
    factors_df = seasonal_index_df.filter(f"period = {period}").select(
        "calendar_month", "factor"
    )
    return (
        indicators_df.withColumn("calendar_month", calendar_month("period"))
        .join(F.broadcast(factors_df), "calendar_month", "left")
        .join(bands_df, "unit_id", "left")
        .selectExpr(
            *UNIT_MONTH_KEY,
            *_SERIES_MEASURES,
            "baseline_median * coalesce(factor, 1) AS band_median",
            "alert_limit * coalesce(factor, 1) AS band_limit",
            f"calendar_month = {period % 100} AS same_month",
        )
    )


def same_month(indicators_df: DataFrame, period: int) -> DataFrame:
    """Return each unit's DEC in the period's calendar month across years, as a model-free check."""
    same_month_df = indicators_df.filter(calendar_month("period") == period % 100)
    return same_month_df.selectExpr(*UNIT_MONTH_KEY, "dec_approx")


def get_top_causes(facts_df: DataFrame, n: int = TOP_CAUSES_LIMIT) -> DataFrame:
    """Return the top ``n`` causes by customer-hours per unit and period, using raw cause text."""
    return _get_top_by_customer_hours(facts_df, "cause", n)


def get_top_feeders(
    facts_df: DataFrame, n: int = TOP_FEEDERS_LIMIT, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ``n`` feeders by customer-hours per unit and period.

    About half of all feeder codes changed with the layout, so only new-layout codes are used.
    """
    return _get_top_by_customer_hours(
        facts_df.filter(_has_usable_feeder(rules)), "feeder", n
    )


def _has_usable_feeder(rules: Rules) -> str:
    return f"layout = 'new' AND period >= {rules.new_layout_since} AND feeder != ''"


def _get_top_by_customer_hours(
    facts_df: DataFrame, column: str, n: int, *extra_keys: str
) -> DataFrame:
    keys = [*UNIT_MONTH_KEY, *extra_keys]
    totals_df = facts_df.groupBy(*keys, column).agg(
        F.expr("sum(affected * minutes) AS impact"), *outage_totals()
    )
    top_df = get_top_n_per_group(
        totals_df, keys, [F.desc("impact"), F.asc_nulls_last(column)], n
    )
    return top_df.selectExpr(*keys, "place", column, *_TOTAL_COLUMNS)


def _get_top_causes_and_feeders(facts_df: DataFrame, rules: Rules) -> DataFrame:
    """Build both top lists in one pass; entries have a ``place`` and a ``cause`` or ``feeder``."""
    stacked_df = facts_df.selectExpr(
        "*", "stack(2, true, cause, false, feeder) AS (is_cause, label)"
    )
    stacked_df = stacked_df.filter(f"is_cause OR ({_has_usable_feeder(rules)})")
    total_cols = ", ".join(_TOTAL_COLUMNS)
    return _get_top_by_customer_hours(
        stacked_df, "label", max(TOP_CAUSES_LIMIT, TOP_FEEDERS_LIMIT), "is_cause"
    ).selectExpr(
        "unit_id",
        "place",
        f"place <= IF(is_cause, {TOP_CAUSES_LIMIT}, {TOP_FEEDERS_LIMIT}) AS is_listed",
        f"IF(is_listed AND is_cause, struct(label AS cause, {total_cols}), NULL) AS cause",
        f"IF(is_listed AND NOT is_cause, struct(label AS feeder, {total_cols}), NULL) AS feeder",
    )


def unit_documents(
    units_df: DataFrame,
    queue_items_df: DataFrame,
    series_df: DataFrame,
    facts_df: DataFrame,
    period: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one nested document per unit in ``units_df``, which must include the utility code.

    ``queue_items_df`` holds the period's queue items and ``series_df`` comes from
    :func:`compute_series_band`. A unit without a detection result has a null ``summary``. Each
    section has at most a few dozen rows per unit, so the sections are unioned and aggregated in a
    single shuffle instead of joined.
    """
    point = F.struct("period", *_SERIES_MEASURES, "band_median", "band_limit")
    combined_df = units_df.select(
        "unit_id", F.struct(unit_label(), utility_label()).alias("names")
    )
    for section_df in (
        queue_items_df.select("unit_id", "item"),
        series_df.select("unit_id", F.expr("period AS place"), point.alias("point")),
        _get_top_causes_and_feeders(facts_df.filter(f"period = {period}"), rules),
    ):
        combined_df = combined_df.unionByName(section_df, allowMissingColumns=True)
    documents_df = combined_df.groupBy("unit_id").agg(
        F.any_value("names", True).alias("names"),
        F.any_value("item", True).alias("summary"),
        collect_ordered_list(F.col("point"), by="place").alias("series"),
        collect_ordered_list(F.col("cause"), by="place").alias("causes"),
        collect_ordered_list(F.col("feeder"), by="place").alias("feeders"),
    )
    same_month_expr = f"filter(series, point -> point.period % 100 = {period % 100})"
    return documents_df.filter("names IS NOT NULL").select(
        "names.*",
        F.lit(period).alias("period"),
        "summary",
        "series",
        F.expr(
            f"transform({same_month_expr}, p -> struct(p.period, p.dec_approx)) AS same_month"
        ),
        "causes",
        "feeders",
        F.lit(period >= rules.new_layout_since).alias("feeders_available"),
    )


def compute_outage_contributions(
    facts_df: DataFrame, indicators_df: DataFrame
) -> DataFrame:
    """Compute each outage's ``customer_hours`` and contribution to monthly DEC (``dec_part``)."""
    customer_counts_df = indicators_df.select(*UNIT_MONTH_KEY, "active")
    return facts_df.join(customer_counts_df, UNIT_MONTH_KEY).selectExpr(
        "period",
        "utility_id",
        "outage_code",
        "unit_id",
        "feeder",
        "started_at",
        "seq",
        "ended_at",
        "affected",
        "cause",
        "affected * minutes / 60 AS customer_hours",
        "try_divide(customer_hours, active) AS dec_part",
    )
