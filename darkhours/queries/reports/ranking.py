"""Queries for utility rankings and year-on-year comparisons."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators.reports import ranking
from darkhours.plans.reports import Reports
from darkhours.queries import inputs
from darkhours.sources.exports import write_documents


def utility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median unit metrics, customers and alerts per utility and detected month."""
    history = inputs.history(spark, data_dir)
    return Reports(history).scorecard(history.detected)


def paired_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each utility's outage hours year on year, using only units present in both years."""
    history = inputs.history(spark, data_dir)
    return ranking.compute_paired_year_on_year(history.indicators, history.detected)


def utility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's twenty worst utilities by outage hours, by frequency and by change."""
    history = inputs.load_history_with_names(spark, data_dir)
    ranked_utilities = Reports(history).ranking(
        list(ranking.RANKING_ORDERS), period=history.detected
    )
    return ranked_utilities.select(
        "period",
        "sort_by",
        "place",
        "utility_id",
        "utility_code",
        "units",
        "median_dec",
        "median_fec",
        "change_pct",
        "overlap",
        "high",
        "moderate",
        "saturation",
    )


def ranking_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each month's three rankings as user-facing JSON documents, and return their items."""
    history = inputs.load_history_with_names(spark, data_dir)
    sort_orders = list(ranking.RANKING_ORDERS)
    documents = Reports(history).ranking_documents(sort_orders, period=history.detected)
    exported_documents = write_documents(
        documents, inputs.output_path(spark, "rankings"), "period"
    )
    return exported_documents.selectExpr("*", "inline(items)").selectExpr(
        "period",
        "sort_by",
        "place",
        "label AS period_label",
        "utility.code AS utility_code",
        "utility.tax_id AS utility_tax_id",
        "units",
        "active",
        "dec_approx",
        "fec_approx",
        "previous_year",
        "alerts.*",
    )
