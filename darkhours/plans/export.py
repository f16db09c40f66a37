"""Export facts and customer counts as CSV for bulk loading into another system."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from darkhours.concurrency import run_concurrently
from darkhours.schemas import column_names
from darkhours.sources.exports import read_csv, write_csv

# The files have no header, so the order of these columns is part of the format.
FACTS_CSV_SCHEMA = """
    layout string, utility_id bigint, outage_code string, unit_id bigint, feeder string,
    started_at timestamp_ntz, seq int, ended_at timestamp_ntz, period int, affected bigint,
    municipality bigint, outage_type string, cause string, exclusion_reason string,
    event_code string, occurrence_code string
"""
CUSTOMERS_CSV_SCHEMA = (
    "unit_id bigint, period int, active bigint, active_outlier boolean"
)


class ExportTables(NamedTuple):
    """The facts and customers tables of a CSV export."""

    facts: DataFrame
    customers: DataFrame


def export_csv(facts: DataFrame, customers: DataFrame, folder: str) -> None:
    """Write ``<folder>/facts`` and ``<folder>/customers`` as CSV, excluding derived columns."""
    run_concurrently(
        facts.sparkSession,
        lambda: write_csv(
            facts.selectExpr(*column_names(FACTS_CSV_SCHEMA)), f"{folder}/facts"
        ),
        lambda: write_csv(
            customers.select(*column_names(CUSTOMERS_CSV_SCHEMA)), f"{folder}/customers"
        ),
    )


def read_export(spark: SparkSession, folder: str) -> ExportTables:
    """Read a CSV export using its declared schemas."""
    return ExportTables(
        facts=read_csv(spark, f"{folder}/facts", FACTS_CSV_SCHEMA),
        customers=read_csv(spark, f"{folder}/customers", CUSTOMERS_CSV_SCHEMA),
    )
