"""Rank utilities and compute their year-on-year changes.

Utilities are scored by the median across their units, so a single very large or faulty unit cannot
dominate the score. One utility may own a large share of all units, so the medians are computed with
``aggregate_with_quantiles``, which handles skewed groups.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.errors import InvalidRequest
from darkhours.functions.arrays import collect_ordered_list
from darkhours.functions.periods import in_periods, period_label, shift_period
from darkhours.operators.numbering import get_top_n_per_group
from darkhours.operators.reports.queue import utility_label
from darkhours.operators.skew import GroupSizes
from darkhours.operators.statistics import aggregate_with_quantiles
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.schemas import FLEET_KEY, UNIT_MONTH_KEY

MAX_RANKING_LIMIT = 100

# Sort expression for each ranking order. FEC and change are compared at display precision.
RANKING_ORDERS = {
    "dec": "median_dec",
    "fec": "round(median_fec, 2)",
    "change": "round(change_pct, 1)",
}

_SCORECARD_COLUMNS = (
    "units",
    "active",
    "median_dec",
    "median_fec",
    "high",
    "moderate",
    "saturation",
)
_YEAR_ON_YEAR_COLUMNS = (
    "paired_units",
    "overlap",
    "comparable",
    "previous_dec",
    "change_pct",
    "reason",
    "partial_overlap",
)


def scorecard(
    indicators: DataFrame, fleets: DataFrame, periods: Collection[int]
) -> DataFrame:
    """Return size, medians and alert counts per period and utility, over units with a DEC."""
    return compute_ranking_metrics(indicators, fleets, periods).select(
        *FLEET_KEY, *_SCORECARD_COLUMNS
    )


def compute_paired_year_on_year(
    indicators: DataFrame, periods: Collection[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the year-on-year change in median DEC per period and utility, over matched units.

    Utilities renumber their units, so comparing whole fleets would compare different areas. The
    change is null if too few units appear in both periods.
    """
    return _compute_fleet_medians(indicators, periods, rules).select(
        *FLEET_KEY, *_YEAR_ON_YEAR_COLUMNS
    )


def compute_ranking_metrics(
    indicators: DataFrame,
    fleets: DataFrame,
    periods: Collection[int],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute scorecard and year-on-year metrics together, counting and shuffling fleets once."""
    alerts = fleets.selectExpr(*FLEET_KEY, "high", "moderate", "saturation")
    # Both sides are already partitioned by fleet, so a sort-merge join needs no extra shuffle.
    joined = _compute_fleet_medians(indicators, periods, rules).join(
        alerts.hint("merge"), FLEET_KEY, "left"
    )
    return joined.fillna(0, ["high", "moderate"]).select(
        *FLEET_KEY, *_SCORECARD_COLUMNS, *_YEAR_ON_YEAR_COLUMNS
    )


def _compute_fleet_medians(
    indicators: DataFrame, periods: Collection[int], rules: Rules
) -> DataFrame:
    with_dec = indicators.filter("dec_approx IS NOT NULL")
    current = with_dec.filter(in_periods("period", periods))
    prior_year = with_dec.filter(
        in_periods("period", (period - 100 for period in periods))
    ).select(
        "unit_id",
        shift_period("period", 12).alias("period"),
        F.expr("dec_approx AS dec_then"),
    )
    pairs = current.join(prior_year, UNIT_MONTH_KEY, "left").withColumn(
        "dec_now", F.expr("IF(dec_then IS NULL, NULL, dec_approx)")
    )
    source_columns = {
        "dec": "dec_approx",
        "fec": "fec_approx",
        "now": "dec_now",
        "then": "dec_then",
    }
    medians = aggregate_with_quantiles(
        pairs,
        FLEET_KEY,
        {f"median_{name}": (column, 0.5) for name, column in source_columns.items()},
        F.expr("count(*) AS units"),
        F.expr("sum(active) AS active"),
        F.expr("count(dec_then) AS paired_units"),
        sizes=GroupSizes.of(current, FLEET_KEY),
    )
    return medians.selectExpr(
        "*",
        "paired_units / units AS overlap",
        f"coalesce(overlap >= {rules.min_overlap} AND median_then > 0, false) AS comparable",
        "IF(comparable, median_then, NULL) AS previous_dec",
        "IF(comparable, 100 * (median_now - median_then) / median_then, NULL) AS change_pct",
        "IF(comparable, NULL, 'insufficient_overlap') AS reason",
        f"comparable AND round(overlap, 3) < {rules.full_overlap} AS partial_overlap",
    )


def rank_utilities(
    metrics: DataFrame, orders: Sequence[str] = ("dec",), limit: int = 20
) -> DataFrame:
    """Return the ``limit`` worst utilities per period for each order, labelled in ``sort_by``.

    Ties are broken by unrounded DEC descending, then by utility ID ascending.
    """
    if not orders or not RANKING_ORDERS.keys() >= set(orders):
        raise InvalidRequest(
            f"Cannot order by {list(orders)}; choose from {list(RANKING_ORDERS)}"
        )
    if not 1 <= limit <= MAX_RANKING_LIMIT:
        raise InvalidRequest(f"A ranking holds 1 to {MAX_RANKING_LIMIT} utilities")
    sort_keys = ", ".join(
        f"'{order}', {RANKING_ORDERS[order]}" for order in dict.fromkeys(orders)
    )
    entries = metrics.selectExpr(
        "*", f"explode(map({sort_keys})) AS (sort_by, sort_key)"
    )
    worst_first = [F.desc_nulls_last("sort_key"), F.desc("median_dec"), "utility_id"]
    return get_top_n_per_group(entries, ["period", "sort_by"], worst_first, limit).drop(
        "sort_key"
    )


def ranking_documents(ranked: DataFrame) -> DataFrame:
    """Build one document per period and order from ranked, named utilities, rounded for display."""
    fields = (
        "units",
        "active",
        "round(median_dec, 2) AS dec_approx",
        "round(median_fec, 2) AS fec_approx",
        """struct(round(previous_dec, 2) AS previous_dec, round(change_pct, 1) AS change_pct,
                  paired_units, round(overlap, 3) AS overlap, reason) AS previous_year""",
        "struct(high, moderate, round(saturation, 4) AS saturation) AS alerts",
    )
    item = F.struct("place", utility_label(), *map(F.expr, fields))
    documents = ranked.groupBy("period", "sort_by").agg(
        collect_ordered_list(item, "place").alias("items")
    )
    return documents.select(
        "period", period_label("period").alias("label"), "sort_by", "items"
    )
