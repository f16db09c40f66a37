"""Supplementary analyses that evaluate, explain and group the outages in alternative ways."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators.cleaning import clean
from darkhours.operators.studies import calibration, impact, major_events
from darkhours.operators.studies.lineage import find_connected_units
from darkhours.operators.studies.peaks import compute_monthly_peaks
from darkhours.operators.studies.polish import fit_median_polish
from darkhours.operators.studies.stages import consolidate_stages
from darkhours.queries import inputs
from darkhours.sources.releases import map_and_union_releases
from darkhours.sources.scratch import materialize


def log_scale_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each detection's severity with the result of using log-scale alert fences."""
    history = inputs.history(spark, data_dir)
    return calibration.compare_log_scale_severity(
        history.timelines, history.seasonal_index
    )


def concentration_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each candidate concentration threshold would flag."""
    return calibration.sweep_concentration_thresholds(
        inputs.history(spark, data_dir).detections
    )


def alert_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each alert to unusually high outage count, duration or customers affected."""
    history = inputs.history(spark, data_dir)
    return impact.profile_alerts(
        impact.compute_outage_stats(history.facts), history.detections
    )


def indicators_net_of_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outage hours and frequency net of exclusions, for months with exclusion data."""
    history = inputs.history(spark, data_dir)
    return impact.compute_indicators_net_of_exclusions(
        history.indicators, history.facts
    )


def state_month_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outage impact and alerts by state and month to reveal cross-utility events."""
    history = inputs.history(spark, data_dir)
    states = inputs.state_prefixes(spark, data_dir)
    return impact.compute_state_impact(history.facts, history.detections, states)


def unit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renumbered, split and neighbouring units that are connected by shared feeders."""
    return find_connected_units(inputs.history(spark, data_dir).facts)


def seasonal_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unit and seasonal effects jointly with median polish, so neither biases the other."""
    return fit_median_polish(inputs.history(spark, data_dir).indicators)


def baseline_window_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare same-month, adjacent-month and full-history baselines without a seasonal index."""
    history = inputs.history(spark, data_dir)
    return calibration.compare_baseline_windows(
        history.timelines, history.seasonal_index
    )


def peak_customers_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the number of customers without supply peaked, per utility and month."""
    return compute_monthly_peaks(inputs.history(spark, data_dir).facts)


def consolidate_legacy_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per legacy outage, flagging staged restorations, splits and repeats."""
    releases = inputs.releases(spark, data_dir, inputs.LEGACY_YEARS)
    outages = map_and_union_releases(
        releases, lambda release: consolidate_stages(clean(release))
    )
    key_columns = [
        "release_name",
        "utility_id",
        "outage_code",
        "unit_id",
        "feeder",
        "started_at",
    ]
    return outages.select(*key_columns, *outages.drop(*key_columns).columns)


def major_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each utility's days, flagging those with customer-hours far above earlier days."""
    return major_events.flag_major_event_days(inputs.history(spark, data_dir).facts)


def major_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration, impact and extent of each run of consecutive major event days."""
    facts = inputs.history(spark, data_dir).facts
    utility_days = materialize(
        major_events.flag_major_event_days(facts), "utility-days"
    )
    return major_events.summarize_major_events(facts, utility_days)
