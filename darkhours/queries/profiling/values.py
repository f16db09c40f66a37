"""Profiles of categorical columns: frequencies, exemptions, causes and municipality codes."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators.profiling import values
from darkhours.plans.profile import profile
from darkhours.queries import inputs
from darkhours.sources.frames import union_all


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each release's categorical columns, most frequent first."""
    return profile(inputs.releases(spark, data_dir), "values")


def exclusion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outages claiming a regulatory exemption and profile their distribution across units."""
    return values.exclusion_profile(
        inputs.release(spark, data_dir, inputs.RELEASE_2026).rows
    )


def cause_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy cause before and after normalizing case, accents and separators."""
    releases = inputs.releases(spark, data_dir, inputs.LEGACY_YEARS)
    return values.profile_cause_normalization(
        union_all(release.rows.select("cause") for release in releases)
    )


def cause_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cardinality of raw and normalized legacy causes with the new cause taxonomy."""
    return profile(inputs.releases(spark, data_dir), "causes")


def municipality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile municipality code quality and list the utilities with the most malformed codes."""
    return values.municipality_profile(
        inputs.release(spark, data_dir, inputs.RELEASE_2026).rows
    )


def municipality_code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile municipality code lengths to distinguish dropped zeros from other coding schemes."""
    outages = inputs.release(spark, data_dir, inputs.RELEASE_2026).rows
    return values.code_lengths(outages, "municipality")
