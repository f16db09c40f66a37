"""Queries for anomaly detection and its intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkhours.operators import absence, seasonality
from darkhours.operators.detection import outcome
from darkhours.plans.backfill import publish_results
from darkhours.plans.detect import redetect
from darkhours.plans.stored import StoredHistory
from darkhours.queries import inputs


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal index of outage hours per detection period, using earlier months only."""
    return inputs.history(spark, data_dir).seasonal_index


def approx_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal index computed from single-pass approximate medians."""
    history = inputs.history(spark, data_dir)
    return seasonality.approximate_seasonal_index(history.indicators, history.detected)


def unit_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's baseline range of seasonally adjusted outage hours per detection period."""
    history = inputs.history(spark, data_dir)
    return seasonality.compute_baselines(history.timelines, history.seasonal_index)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each unit's history, split into failed submissions and unit-level gaps."""
    return absence.history_gaps(inputs.history(spark, data_dir).timelines)


def absent_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regularly reporting units that are missing from a month, with the likely reason."""
    return absence.absent_units(inputs.history(spark, data_dir).timelines)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the indicators, evaluate every unit in every detectable month, and return the results."""
    store = inputs.new_store(spark)
    publish_results(store, inputs.history(spark, data_dir))
    return StoredHistory(store).detections.select(
        "period",
        "unit_id",
        "utility_id",
        "status",
        "severity",
        "absence_reason",
        "affected",
        "dec_approx",
        "dec_norm",
    )


def detection_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detection's IQR score and the flags that warn it may be less reliable."""
    return inputs.history(spark, data_dir).detections.select(
        "period",
        "unit_id",
        "iqr_score",
        "gappy_baseline",
        "reconfigured",
        "concentrated",
    )


def detect_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection on a store's latest well-covered month without reloading; count units by outcome."""
    store = inputs.new_store(spark)
    publish_results(store, inputs.history(spark, data_dir, periods=()))
    by_outcome = redetect(store).groupBy("period", outcome().alias("outcome"))
    return by_outcome.agg(F.expr("count(*) AS units"))
