"""Compute the seasonal index of outage hours and each unit's seasonally adjusted baseline.

Both use only months strictly before the target period, so an anomalous month cannot leak into its
own baseline.
"""

from collections import defaultdict
from collections.abc import Collection
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.arrays import sorted_quantile
from darkhours.functions.periods import period_array
from darkhours.operators.skew import GroupSizes
from darkhours.operators.statistics import aggregate_with_quantiles
from darkhours.operators.timelines import IS_TRUSTED_MONTH
from darkhours.rules import DEFAULT_RULES, Rules

BASELINE_COLUMNS = ("points", "q1", "baseline_median", "q3", "iqr", "alert_limit")

# A pool is the trusted history before a cutoff (horizon), for one calendar month or for all months.
_POOL_KEY = ["calendar_month", "horizon"]
_ALL_MONTHS = 0


def seasonal_index(
    indicators: DataFrame, target_periods: Collection[int], row_count: int | None = None
) -> DataFrame:
    """Compute each calendar month's median DEC divided by the overall median, per target period.

    Passing the ``row_count`` of ``indicators`` can avoid an extra scan.
    """
    history = _build_pooled_history(indicators, target_periods)
    medians = aggregate_with_quantiles(
        history,
        _POOL_KEY,
        {"month_median": ("dec_approx", 0.5)},
        F.expr("count(*) AS points"),
        sizes=GroupSizes.of(history, _POOL_KEY, at_most=row_count),
    )
    return _compute_seasonal_factors(medians, target_periods).drop(
        "month_median", "overall_median"
    )


def approximate_seasonal_index(
    indicators: DataFrame, target_periods: Collection[int], accuracy: int = 2000
) -> DataFrame:
    """Estimate the index in one pass, from medians with relative rank error <= ``1 / accuracy``."""
    medians = (
        _build_pooled_history(indicators, target_periods)
        .groupBy(*_POOL_KEY)
        .agg(
            F.expr("count(*) AS points"),
            F.percentile_approx("dec_approx", 0.5, accuracy).alias("month_median"),
        )
    )
    return _compute_seasonal_factors(medians, target_periods)


def _get_pool_upper_bound(target_period: int, month: int) -> int:
    """Return the exclusive upper bound on the periods in a target period's pool for ``month``.

    A calendar month's pool grows only once a year, so twelve consecutive target periods share it.
    """
    if month == _ALL_MONTHS:
        return target_period
    year = (
        target_period // 100
        if month < target_period % 100
        else target_period // 100 - 1
    )
    return year * 100 + month + 1


def _build_pooled_history(
    indicators: DataFrame, target_periods: Collection[int]
) -> DataFrame:
    """Explode each trusted DEC value into one row per pool that contains it."""
    horizons = [
        period_array(_get_pool_upper_bound(period, month) for period in target_periods)
        for month in range(13)
    ]
    return (
        indicators.filter(IS_TRUSTED_MONTH)
        .withColumn(
            "calendar_month", F.expr(f"explode(array(period % 100, {_ALL_MONTHS}))")
        )
        .withColumn("horizon", F.explode(F.get(F.array(*horizons), "calendar_month")))
        .filter("period < horizon")
    )


def _compute_seasonal_factors(
    medians: DataFrame, target_periods: Collection[int]
) -> DataFrame:
    """Map pool medians to target periods and divide each monthly median by the overall median."""
    periods_by_pool = defaultdict(list)
    for period, month in product(sorted(set(target_periods)), range(13)):
        periods_by_pool[_get_pool_upper_bound(period, month) * 100 + month].append(
            str(period)
        )
    map_entries = ", ".join(
        f"{pool}, array({', '.join(periods)})"
        for pool, periods in periods_by_pool.items()
    )
    pool_map = f"CAST(map({map_entries}) AS map<int, array<int>>)"
    overall_median = f"max(IF(calendar_month = {_ALL_MONTHS}, month_median, NULL))"
    return (
        medians.withColumn(
            "period", F.expr(f"explode({pool_map}[horizon * 100 + calendar_month])")
        )
        .selectExpr(
            "period",
            "calendar_month",
            "points",
            "month_median",
            f"{overall_median} OVER (PARTITION BY period) AS overall_median",
        )
        .filter(f"calendar_month != {_ALL_MONTHS}")
        .withColumn("factor", F.try_divide("month_median", "overall_median"))
    )


def with_seasonal_factors(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``factors``, an array of the period's seasonal factors indexed by calendar month."""
    factor_map = (
        "map_from_entries(collect_list(struct(calendar_month, factor))) AS by_month"
    )
    # One row per target period, so the factors are always small enough to broadcast.
    factors = (
        index.groupBy("period")
        .agg(F.expr(factor_map))
        .selectExpr(
            "period", "transform(sequence(0, 12), month -> by_month[month]) AS factors"
        )
    )
    return df.join(F.broadcast(factors), "period", "left")


def deseasonalize(timelines: DataFrame, index: DataFrame) -> DataFrame:
    """Seasonally adjust DEC into ``dec_norm`` and the trusted history into sorted ``levels``.

    Values whose calendar month has a missing or zero factor are excluded.
    """
    adjust_expr = """month -> IF(month.period < period,
                              try_divide(month.dec_approx, factors[month.period % 100]), NULL)"""
    return with_seasonal_factors(timelines, index).selectExpr(
        "* EXCEPT (factors)",
        "try_divide(dec_approx, factors[period % 100]) AS dec_norm",
        f"sort_array(array_compact(transform(trusted, {adjust_expr}))) AS levels",
    )


def with_baseline(deseasonalized: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the quartiles, IQR and alert threshold of ``levels``; all are null if it is empty."""
    quartiles = {
        "points": F.expr("nullif(size(levels), 0)"),
        "q1": sorted_quantile("levels", 0.25),
        "baseline_median": sorted_quantile("levels", 0.5),
        "q3": sorted_quantile("levels", 0.75),
    }
    return deseasonalized.withColumns(quartiles).selectExpr(
        "*", "q3 - q1 AS iqr", f"q3 + {rules.moderate_fence} * (q3 - q1) AS alert_limit"
    )


def compute_baselines(
    timelines: DataFrame, index: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a baseline per period and unit with usable history, even if absent in that period."""
    baselines = with_baseline(deseasonalize(timelines, index), rules)
    return baselines.filter("points IS NOT NULL").selectExpr(
        "period", "unit_id", *BASELINE_COLUMNS
    )
