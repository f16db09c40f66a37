"""Queries that compare publications of the same year."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators.cleaning import clean
from darkhours.operators.studies import corrections
from darkhours.plans.archive import Archive
from darkhours.plans.history import ReleaseHistory
from darkhours.queries import inputs
from darkhours.schemas import CORRECTABLE_COLUMNS


def _load_both_publications(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    names = (inputs.PRIOR_2026, inputs.RELEASE_2026)
    return ReleaseHistory(inputs.releases(spark, data_dir, names)).cleaned


def corrected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections between consecutive publications by utility and field."""
    return corrections.count_corrected_fields(*_load_both_publications(spark, data_dir))


def leftover_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the customer-hours of stale facts: still stored, but not in the republication."""
    return corrections.summarize_stale_facts(*_load_both_publications(spark, data_dir))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each utility's delay, in months, between outage start and reporting."""
    return corrections.compute_reporting_delays(
        clean(inputs.release(spark, data_dir, inputs.RELEASE_2026))
    )


def publication_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive three publications in order, the last one twice, and return all row versions."""
    archive_path = inputs.output_path(spark, "archive")
    names = (
        inputs.FIRST_2026,
        inputs.PRIOR_2026,
        inputs.RELEASE_2026,
        inputs.RELEASE_2026,
    )
    for release in inputs.releases(spark, data_dir, names):
        Archive(spark, archive_path).record(release)
    key_cols = ["utility_id", "outage_code", "unit_id", "feeder", "started_at", "seq"]
    validity_cols = ["valid_from", "valid_to", "opened_by", "closed_by"]
    return (
        Archive(spark, archive_path)
        .versions()
        .select(*key_cols, *validity_cols, *CORRECTABLE_COLUMNS)
        .drop("layout")
    )
