"""Queries for monthly indicators and their data completeness."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.concurrency import run_concurrently
from darkhours.operators import coverage
from darkhours.operators.indicators import indicator_totals
from darkhours.plans.aggregate import rebuild_indicators
from darkhours.queries import inputs


def unit_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outage totals per unit and month, with the share from the five largest outages."""
    return inputs.history(spark, data_dir).rollup


def aggregate_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store facts, units and customer counts, then rebuild the indicators from those tables only."""
    store = inputs.new_store(spark)
    history = inputs.history(spark, data_dir)
    run_concurrently(
        spark,
        lambda: store.write_facts(history.facts, history.period_rows),
        lambda: store.units.write(history.units),
        lambda: store.customers.write(history.customers),
    )
    rebuild_indicators(store)
    return store.indicators.read()


def indicator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the total, uncovered, outlier and missing-DEC indicator row counts."""
    return indicator_totals(inputs.history(spark, data_dir).indicators)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's completeness, usability and whether it has enough history for detection."""
    history = inputs.history(spark, data_dir)
    return coverage.period_coverage(history.indicators, history.calendar)


def submission_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per utility and month, whether it submitted no data or far fewer units than usual."""
    history = inputs.history(spark, data_dir)
    return coverage.submission_failures(history.indicators, history.calendar.periods)
