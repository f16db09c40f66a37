"""Queries on two stored detection runs, before and after the latest year is republished."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.concurrency import run_concurrently
from darkhours.functions.periods import trailing_periods
from darkhours.operators import versions
from darkhours.operators.studies.calibration import find_changed_detections
from darkhours.plans.backfill import publish_results
from darkhours.plans.history import ReleaseHistory
from darkhours.plans.stored import StoredHistory
from darkhours.queries import inputs


def _two_runs(spark: SparkSession, data_dir: str) -> StoredHistory:
    """Store run 1 (all periods, before republication) and run 2 (the republished year only)."""
    names = (*inputs.LEGACY_YEARS, inputs.PRIOR_2026, inputs.RELEASE_2026)
    *prior_releases, republished = inputs.releases(spark, data_dir, names)
    republished_periods = trailing_periods(republished.year * 100 + 12, 12)
    before = ReleaseHistory(prior_releases)
    after = ReleaseHistory([*prior_releases, republished], republished_periods)
    store = inputs.new_store(spark)
    run_concurrently(
        spark,
        lambda: publish_results(store, before),
        lambda: after.indicators,
        lambda: after.units,
    )
    publish_results(store, after)
    return StoredHistory(store)


def current_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's stored detections from the latest run that covers it."""
    return _two_runs(spark, data_dir).detections.select(
        "period",
        "unit_id",
        "run_id",
        "utility_id",
        "status",
        "severity",
        "affected",
        "dec_norm",
    )


def detected_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months available for reporting, newest first, with the latest run for each."""
    return versions.get_detected_periods(_two_runs(spark, data_dir).detection_versions)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detections that change after loading the corrected publication."""
    detection_versions = _two_runs(spark, data_dir).detection_versions
    return find_changed_detections(
        detection_versions.filter("run_id = 1"), detection_versions.filter("run_id = 2")
    )
