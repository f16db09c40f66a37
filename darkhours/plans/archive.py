"""Archive every publication of a release so it stays queryable after the regulator replaces it."""

import logging
import uuid
from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from darkhours.errors import NotFound
from darkhours.functions.periods import period_from_timestamp
from darkhours.operators.cleaning import clean
from darkhours.operators.revisions import (
    CHANGE_TYPES,
    apply_revisions,
    revisions,
    get_facts_as_of,
)
from darkhours.operators.validation import require_valid_columns
from darkhours.schemas import FACTS_SCHEMA
from darkhours.sources.folders import Folder
from darkhours.sources.frames import create_local_df
from darkhours.sources.releases import Release, rejecting_corrupt_files
from darkhours.sources.scratch import materialize, scratch_scope
from darkhours.sources.tables import MultiTableTransaction, VersionedTable

log = logging.getLogger(__name__)

VERSIONS_SCHEMA = (
    f"{FACTS_SCHEMA}, valid_from int, valid_to int, opened_by string, closed_by string"
)
PUBLICATIONS_SCHEMA = f"""
    publication int, release_name string, file string, recorded timestamp,
    {", ".join(f"{change_type} bigint" for change_type in CHANGE_TYPES)}
"""

# Sentinel ``closed_in`` partition value for versions that are still current.
_CURRENT = 0


class Archive:
    """SCD Type 2 history of one year's facts across its publications, which are numbered from 1.

    Versions are partitioned by closing publication and start month. A load therefore rewrites only
    the current versions of changed months, closed versions are written once, and reading a
    publication prunes the partitions closed by then. Assumes a single writer.
    """

    def __init__(
        self, spark: SparkSession, root: str, transaction_id: str | None = None
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self._drafts = MultiTableTransaction(
            Folder(spark, f"{self.root}/_published"), transaction_id
        )
        self._publications = self._table(
            "publications", PUBLICATIONS_SCHEMA, "publication"
        )
        schema = f"{VERSIONS_SCHEMA}, closed_in int"
        self._versions = self._table("versions", schema, "closed_in", "start_month")

    @property
    def latest(self) -> int:
        """The latest publication number, or 0 if the archive is empty."""
        return max(
            (int(number) for (number,) in self._publications.partitions()), default=0
        )

    def publications(self) -> DataFrame:
        """Return one row per publication with inserted, corrected, restored and withdrawn counts."""
        return self._publications.read()

    def versions(self) -> DataFrame:
        """Return all fact versions with the publications and changes that opened and closed them."""
        return self._versions.read().drop("closed_in")

    def facts(self, publication: int | None = None) -> DataFrame:
        """Return the cleaned rows as of a publication (default: latest), without its source files."""
        latest = self.latest
        number = latest if publication is None else publication
        if not 1 <= number <= latest:
            raise NotFound(
                f"The archive has {latest} publications, and none numbered {number}"
            )
        candidate_versions = self._versions.read().filter(
            f"closed_in = {_CURRENT} OR closed_in > {number}"
        )
        return get_facts_as_of(candidate_versions, number)

    @scratch_scope()
    def record(self, release: Release) -> int:
        """Add a release's cleaned rows as the next publication, and return its number.

        Load validation rules are not enforced, since the archive reflects what was published. Schema
        errors still reject the release, as they would look like a withdrawal of all its facts.

        If the name and facts match the latest publication, this is a no-op that returns its number.
        An interrupted load commits nothing, so it is always safe to retry.
        """
        latest = self.latest
        stored_versions = self._versions.read()
        current = stored_versions.filter(f"closed_in = {_CURRENT}").drop("closed_in")
        withdrawn = stored_versions.filter(
            f"closed_in != {_CURRENT} AND closed_by = 'withdrawn'"
        )
        with rejecting_corrupt_files(release):
            require_valid_columns(release)
            changes = materialize(
                revisions(current, withdrawn, clean(release)), "revisions"
            )
        counts = Counter(dict.fromkeys(CHANGE_TYPES, 0))
        changed_partitions = set()
        monthly_counts = changes.groupBy(
            "change", period_from_timestamp("started_at")
        ).count()
        for change_type, month, row_count in monthly_counts.collect():
            counts[change_type] += row_count
            changed_partitions.add((_CURRENT, month))
        if not changed_partitions and self._name_of(latest) == release.name:
            return latest

        number = latest + 1
        staging = Archive(self.spark, self.root, uuid.uuid4().hex)
        revised = apply_revisions(
            self._versions.read(changed_partitions).drop("closed_in"), changes, number
        )
        revised = revised.selectExpr(
            "*", f"coalesce(valid_to, {_CURRENT}) AS closed_in"
        )
        staging._versions.write(
            revised.hint("rebalance", "closed_in", "start_month"), changed_partitions
        )
        metadata = {
            "release_name": release.name,
            "file": release.path,
            "recorded": datetime.now(UTC),
        }
        entry = {"publication": number, **metadata, **counts}
        staging._publications.write(
            create_local_df(self.spark, [entry], PUBLICATIONS_SCHEMA)
        )
        staging._drafts.publish()
        log.info(
            "Recorded %s as publication %d: %s", release.name, number, dict(counts)
        )
        return number

    def _name_of(self, publication: int) -> str | None:
        entry = self._publications.read({(publication,)}).first()
        return entry and entry.release_name

    def _table(self, name: str, schema: str, *partition_by: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{name}", schema, partition_by, self._drafts
        )
