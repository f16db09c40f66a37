"""Incrementally estimate the distinct units, feeders and outages across all releases seen so far."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators.profiling.sketches import (
    KEY_SKETCHES_SCHEMA,
    estimate_key_cardinality,
    key_sketches,
)
from darkhours.schemas import OUTAGE_KEY
from darkhours.sources.frames import union_with_label
from darkhours.sources.releases import Release
from darkhours.sources.tables import VersionedTable

ENTITY_KEYS = {
    "unit": ["unit_id"],
    "feeder": ["utility_id", "feeder"],
    "outage": OUTAGE_KEY,
}


class KeySketchStore:
    """Stores a few kilobytes of sketches per release, so totals never rescan earlier releases."""

    def __init__(self, spark: SparkSession, path: str):
        self._sketches = VersionedTable(
            spark, path, KEY_SKETCHES_SCHEMA, partition_by=["release_name"]
        )

    def add(self, releases: Sequence[Release]) -> None:
        """Compute and store sketches for each release, overwriting any with the same release name."""
        sketches = {
            release.name: key_sketches(release.rows, ENTITY_KEYS)
            for release in releases
        }
        self._sketches.write(union_with_label("release_name", sketches))

    def estimates(self) -> DataFrame:
        """Estimate distinct keys per entity, for each release and for ``all`` releases combined."""
        return estimate_key_cardinality(self._sketches.read())
