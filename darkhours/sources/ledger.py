"""Audit ledger that records the inputs, change counts and status of every load."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from darkhours.errors import RejectedRelease, StoreStateError
from darkhours.sources.frames import create_local_df
from darkhours.sources.releases import Release
from darkhours.sources.tables import VersionedTable

RUN_STATUSES = ("running", "success", "failed")
MAX_ERROR_LENGTH = 2000

COUNTERS = (
    "rows_read",
    "undated",
    "past_cutoff",
    "duplicates",
    "kept",
    "null_feeder",
    "bad_municipality",
    "long_duration",
    "inserted",
    "updated",
    "unchanged",
    "reconfigurations",
    "unit_months",
    "periods_detected",
    "alerts",
    "absent_utilities",
)

RUNS_SCHEMA = f"""
    run_id bigint, release_name string, file string, year int, layout string, cutoff int,
    status string, started timestamp, finished timestamp, broken_rules array<string>,
    error string, {", ".join(f"{counter} bigint" for counter in COUNTERS)}
"""


class Run:
    """A single ledger record, updated by the job that owns it."""

    def __init__(self, table: VersionedTable, record: dict):
        self._table = table
        self._record = record
        self.id: int = record["run_id"]

    @property
    def release_name(self) -> str:
        """The comma-separated names of the releases this run reads."""
        return self._record["release_name"]

    def update(self, **values) -> None:
        """Update the given fields and persist the record."""
        self._record = {**self._record, **values}
        self._table.write(
            create_local_df(self._table.spark, [self._record], RUNS_SCHEMA)
        )

    def succeed(self, **counters: int | None) -> None:
        """Mark the run as successful. Its detections are not visible to reports until then."""
        self.update(status="success", finished=datetime.now(UTC), **counters)

    def fail(self, error: Exception) -> None:
        """Mark the run as failed and record the error."""
        self.update(
            status="failed",
            finished=datetime.now(UTC),
            broken_rules=(
                list(error.violations) if isinstance(error, RejectedRelease) else []
            ),
            error=f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH],
        )


class Ledger:
    """The run history table. It is written separately from the data, so it survives a failed load."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, RUNS_SCHEMA, partition_by=["run_id"])

    def read(self) -> DataFrame:
        """Return the latest record for each run."""
        return self.table.read()

    @contextmanager
    def start(
        self, source: Release | Sequence[Release], cutoff: int | None = None
    ) -> Iterator[Run]:
        """Start a run with the next id. Exceptions in the block are recorded and re-raised.

        The block must call :meth:`Run.succeed` explicitly, so an interrupted job stays ``running``.
        A multi-release run lists every release, and records a year or layout only if they share it.
        """
        releases = [source] if isinstance(source, Release) else source
        years = {release.year for release in releases}
        layouts = {release.layout.name for release in releases}
        last_id = max((int(run_id) for (run_id,) in self.table.partitions()), default=0)
        run = Run(self.table, {"run_id": last_id + 1, **dict.fromkeys(COUNTERS, 0)})
        run.update(
            release_name=", ".join(release.name for release in releases),
            file=", ".join(release.path for release in releases),
            year=years.pop() if len(years) == 1 else None,
            layout=layouts.pop() if len(layouts) == 1 else None,
            cutoff=cutoff,
            status="running",
            started=datetime.now(UTC),
            broken_rules=[],
        )
        try:
            yield run
        except Exception as error:
            run.fail(error)
            raise

    def successes(self) -> set[int]:
        """Return the ids of all successful runs."""
        successful_runs = self.read().filter("status = 'success'").select("run_id")
        return {run_id for (run_id,) in successful_runs.collect()}

    def last_successful(self) -> Run:
        """Return the most recent successful run."""
        successful_runs = (
            self.read().filter("status = 'success'").orderBy("run_id", ascending=False)
        )
        records = successful_runs.limit(1).toArrow().to_pylist()
        if not records:
            raise StoreStateError(
                "The store has no successful run; ingest a release first"
            )
        return Run(self.table, records[0])
