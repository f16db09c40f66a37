"""Queries for cleaning, validation and the fact table."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators import validation
from darkhours.operators.cleaning import FACT_COLUMNS, clean
from darkhours.plans.export import export_csv, read_export
from darkhours.queries import inputs
from darkhours.sources.frames import union_with_label, union_all
from darkhours.sources.releases import map_and_union_releases


def clean_legacy_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize legacy releases to the common schema, numbering repeated rows as outage stages."""
    cleaned = map_and_union_releases(
        inputs.releases(spark, data_dir, inputs.LEGACY_YEARS), clean
    )
    key_cols = [
        "release_name",
        "utility_id",
        "outage_code",
        "unit_id",
        "feeder",
        "started_at",
        "seq",
    ]
    return cleaned.select(
        *key_cols,
        "ended_at",
        "period",
        "minutes",
        "affected",
        "active",
        "outage_type",
        "cause"
    )


def clean_new_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the new-layout release to the common schema and deduplicate resubmitted outages."""
    cleaned = clean(inputs.release(spark, data_dir, inputs.RELEASE_2026))
    return cleaned.select(*FACT_COLUMNS, "active").drop("layout", "start_month")


def outage_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table for all years, organized by period and unit, and read it back."""
    store = inputs.new_store(spark)
    history = inputs.history(spark, data_dir)
    store.write_facts(history.facts, history.period_rows)
    return store.facts.read().drop("start_month")


def export_facts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export facts and customer counts to CSV, and read the exported facts back."""
    history = inputs.history(spark, data_dir)
    export_dir = inputs.output_path(spark, "export")
    export_csv(history.facts, history.customers, export_dir)
    return read_export(spark, export_dir).facts


def release_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each blocking validation rule per publication."""
    names = (
        *inputs.ALL_YEARS,
        inputs.PRIOR_2025,
        inputs.PRIOR_2026,
        inputs.FAULTY_2026,
    )
    states = inputs.state_prefixes(spark, data_dir)
    return map_and_union_releases(
        inputs.releases(spark, data_dir, names),
        lambda release: validation.count_release_violations(release, states),
    )


def ownership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units assigned to multiple utilities, within a publication or across ``all`` years."""
    releases = inputs.releases(spark, data_dir, (*inputs.ALL_YEARS, inputs.FAULTY_2026))
    claims = {
        release.name: validation.count_ownership_claims(release.as_published)
        for release in releases
    }
    claims["all"] = union_all(claims[name] for name in inputs.ALL_YEARS)
    return validation.find_ownership_conflicts(
        union_with_label("scope", claims), "scope"
    )
