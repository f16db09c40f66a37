"""Queries that profile release structure: layouts, columns, keys and duplicates."""

from itertools import combinations, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkhours.operators.profiling import keys, structure
from darkhours.plans.cardinality import KeySketchStore
from darkhours.plans.profile import profile
from darkhours.queries import inputs
from darkhours.schemas import OUTAGE_KEY
from darkhours.sources.frames import union_all
from darkhours.sources.releases import map_and_union_releases

_ENTITY_KEYS = {
    "utility": ["utility_id"],
    "unit": ["unit_id"],
    "feeder": ["utility_id", "feeder"],
}


def release_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each release's layout, size and time span."""
    return profile(inputs.releases(spark, data_dir), "overview")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, removed columns and type changes between consecutive publications."""
    releases = inputs.releases(spark, data_dir, (*inputs.ALL_YEARS, inputs.FAULTY_2026))
    return union_all(
        structure.detect_schema_drift(old.raw, new.raw).select(
            F.lit(old.name).alias("old_release"),
            F.lit(new.name).alias("new_release"),
            "*",
        )
        for old, new in pairwise(releases)
    )


def key_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap of utility, unit and feeder keys for each pair of years."""
    rows_by_release = {
        release.name: release.rows for release in inputs.releases(spark, data_dir)
    }
    return keys.compute_key_overlap(
        rows_by_release, list(combinations(rows_by_release, 2)), _ENTITY_KEYS
    )


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uniqueness of candidate keys and the number of raw rows per key."""
    return profile(inputs.releases(spark, data_dir), "keys")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all raw rows with a duplicate outage key, using one release per layout."""
    key_cols = ["utility_id", "outage_code", "started_at"]
    output_cols = [*key_cols, "unit_id", "feeder", "ended_at", "affected", "active"]
    return map_and_union_releases(
        inputs.releases(spark, data_dir, (inputs.RELEASE_2025, inputs.RELEASE_2026)),
        lambda release: keys.find_duplicate_rows(
            release.rows.select(*output_cols), OUTAGE_KEY
        ),
    )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate outages by utility, including differences in end timestamp precision."""
    outages = inputs.release(spark, data_dir, inputs.RELEASE_2026).rows
    return keys.duplicate_profile(outages, OUTAGE_KEY, by="utility_id")


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct units, feeders and outages per release and overall from stored sketches."""
    sketch_store = KeySketchStore(spark, inputs.output_path(spark, "key-sketches"))
    sketch_store.add(inputs.releases(spark, data_dir))
    return sketch_store.estimates()
