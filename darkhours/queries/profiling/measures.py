"""Queries that profile outage durations, customer counts and the raw monthly series."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.concurrency import map_concurrently
from darkhours.operators.profiling import series
from darkhours.plans.profile import profile
from darkhours.queries import inputs
from darkhours.sources.releases import map_and_union_releases


def duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile outage durations per release, including invalid values and outliers."""
    return profile(inputs.releases(spark, data_dir), "lengths")


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate outage duration quantiles for each release, by utility and overall."""
    return profile(inputs.releases(spark, data_dir), "lengths-by-utility")


def affected_over_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often an outage's affected customers exceed its unit's active customers."""
    return profile(inputs.releases(spark, data_dir), "bounds")


def active_mode_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode, minimum and maximum customer count per unit and month."""
    return profile(inputs.releases(spark, data_dir), "counts")


def active_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile customer count stability within months and years, with the largest variations."""
    return profile(inputs.releases(spark, data_dir), "count-stability")


def active_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit-months whose customer count differs from the unit's typical count by over 3x."""
    return profile(inputs.releases(spark, data_dir), "count-outliers")


def start_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile seasonality and sparse boundary months in each release."""
    monthly_series = map_and_union_releases(
        inputs.releases(spark, data_dir),
        lambda release: series.build_raw_series(release.rows),
    )
    return series.profile_months(monthly_series, "release_name")


def dec_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly DEC (outage hours per customer) quantiles per release as a sanity check."""
    return profile(inputs.releases(spark, data_dir), "dec")


def release_comparability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics for the same units across the two layouts, up to the report month."""
    releases = inputs.releases(
        spark, data_dir, (inputs.RELEASE_2025, inputs.RELEASE_2026)
    )
    legacy_series, new_series = map_concurrently(
        spark, lambda release: series.build_raw_series(release.rows), releases
    )
    return series.compute_median_ratio(
        legacy_series, new_series, months=range(1, inputs.REPORT_PERIOD % 100 + 1)
    )
