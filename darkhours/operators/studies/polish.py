"""Decompose log DEC into unit and calendar-month effects using Tukey's median polish.

The basic seasonal index pools all units, so it shifts when units with unusual levels enter or
leave the data. Fitting both effects jointly removes that bias.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.arrays import sorted_quantile
from darkhours.operators.skew import GroupSizes
from darkhours.operators.statistics import aggregate_with_quantiles
from darkhours.operators.timelines import IS_TRUSTED_MONTH
from darkhours.sources.scratch import materialize


def fit_median_polish(indicators: DataFrame, sweeps: int = 10) -> DataFrame:
    """Decompose each trusted, positive DEC into ``unit_level * season_factor * residual_ratio``.

    Each unit's series is collected into a small array once, so sweeps compute unit effects
    without shuffling by unit. Only the twelve month effects are carried between sweeps.
    """
    point_sql = "struct(period, period % 100 AS month, dec_approx, ln(dec_approx) AS y)"
    points_by_unit = (
        indicators.filter(f"{IS_TRUSTED_MONTH} AND dec_approx > 0")
        .groupBy("unit_id")
        .agg(F.expr(f"collect_list({point_sql}) AS points"))
    )
    series = materialize(points_by_unit, "log-series")
    group_sizes = GroupSizes.of(series.selectExpr("inline(points)"), ["month"])

    month_effects = [0.0] * 12
    for _ in range(max(sweeps, 1)):
        points = _with_unit_effect(series, month_effects)
        medians = aggregate_with_quantiles(
            points, ["month"], {"effect": ("remainder", 0.5)}, sizes=group_sizes
        )
        fitted_effects = dict(medians.collect())
        month_effects = [fitted_effects.get(month, 0.0) for month in range(1, 13)]

    factors = points.withColumn("effects", F.lit(month_effects)).selectExpr(
        "unit_id",
        "period",
        "dec_approx",
        "exp(unit_effect) AS unit_level",
        "exp(effects[month - 1]) AS season_factor",
    )
    return factors.selectExpr(
        "*", "dec_approx / (unit_level * season_factor) AS residual_ratio"
    )


def _with_unit_effect(series: DataFrame, month_effects: list[float]) -> DataFrame:
    """Return one row per point with its unit effect and remainder, given the month effects."""
    deseasonalized_sql = (
        "sort_array(transform(points, point -> point.y - effects[point.month - 1]))"
    )
    return (
        series.withColumn("effects", F.lit(month_effects))
        .withColumn("adjusted", F.expr(deseasonalized_sql))
        .withColumn("unit_effect", sorted_quantile("adjusted", 0.5))
        .selectExpr("unit_id", "unit_effect", "inline(points)")
        .selectExpr("*", "y - unit_effect AS remainder")
    )
