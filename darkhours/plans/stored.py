"""A read-only view of a store for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.concurrency import computed_once
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.sources.store import Store


class StoredHistory:
    """The current tables of a store, exposed under the same names as in ``ReleaseHistory``.

    Each period is served by the latest successful run that evaluated it, so results of failed or
    unfinished runs are never visible. Each table's version is pinned on first access; create a new
    instance to see later runs.
    """

    def __init__(self, store: Store, rules: Rules = DEFAULT_RULES):
        self._store = store
        self.rules = rules

    @computed_once
    def runs(self) -> DataFrame:
        """The run ledger."""
        return self._store.ledger.read()

    @computed_once
    def facts(self) -> DataFrame:
        """One row per outage fact."""
        return self._store.facts.read()

    @computed_once
    def units(self) -> DataFrame:
        """Each unit's current owner and name."""
        return self._store.units.read()

    @computed_once
    def utilities(self) -> DataFrame:
        """Each utility's names and last submission."""
        submissions_df = self._store.last_submissions.read()
        return self._store.utilities.read().join(submissions_df, "utility_id", "left")

    @computed_once
    def indicators(self) -> DataFrame:
        """DEC and FEC per unit and period, with quality flags."""
        return self._store.indicators.read()

    @computed_once
    def _successes(self) -> set[int]:
        return self._store.ledger.successes()

    @computed_once
    def detection_versions(self) -> DataFrame:
        """The detection results of all successful runs."""
        return self._store.detections.read().filter(
            F.col("run_id").isin(sorted(self._successes))
        )

    @computed_once
    def _serving_runs(self) -> dict[int, int]:
        return self._store.serving_runs(self._successes)

    @property
    def detected(self) -> tuple[int, ...]:
        """The periods that have detection results, oldest first."""
        return tuple(sorted(self._serving_runs))

    @computed_once
    def detections(self) -> DataFrame:
        """The current detection results for every evaluated period."""
        return self._store.detections.read(self._served_partitions())

    @computed_once
    def seasonal_index(self) -> DataFrame:
        """The seasonal factors used to compute the current detection results."""
        return self._store.seasonal_index.read(self._served_partitions())

    def _served_partitions(self) -> set[tuple[int, int]]:
        return {(run_id, period) for period, run_id in self._serving_runs.items()}
