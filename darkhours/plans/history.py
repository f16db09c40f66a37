"""Compute all derived tables directly from release files, without a store."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from darkhours.concurrency import computed_once, map_concurrently, run_concurrently
from darkhours.operators import (
    cleaning,
    customers,
    detection,
    dimensions,
    indicators,
    merge,
    seasonality,
)
from darkhours.operators.coverage import Calendar
from darkhours.operators.timelines import build_unit_timelines
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.sources.frames import create_local_df
from darkhours.sources.ledger import RUNS_SCHEMA
from darkhours.sources.releases import Release
from darkhours.sources.scratch import materialize


class ReleaseHistory:
    """The tables a store would contain after successfully loading the given releases in order.

    Intended for ad hoc queries and backfills. Each table is computed on first access. The facts
    remain a view over the release files; aggregates with at most one row per unit and month are
    materialized in the shared folder, and all other tables derive from those. ``periods`` restricts
    detection to a subset of the detectable periods.
    """

    def __init__(
        self,
        releases: Sequence[Release],
        periods: Iterable[int] | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        self.releases = list(releases)
        self.rules = rules
        self.spark = self.releases[0].raw.sparkSession
        self._wanted = None if periods is None else set(periods)

    @computed_once
    def cleaned(self) -> list[DataFrame]:
        """The cleaned rows of each release."""
        return map_concurrently(self.spark, cleaning.clean, self.releases)

    @computed_once
    def facts(self) -> DataFrame:
        """Facts deduplicated by key, keeping the row from the latest release that contains it."""
        cleaned_dfs, spans = run_concurrently(
            self.spark,
            lambda: self.cleaned,
            lambda: map_concurrently(
                self.spark, lambda release: release.span, self.releases
            ),
        )
        loads = [(df, span.start_months) for df, span in zip(cleaned_dfs, spans)]
        return merge.get_latest_facts(loads).selectExpr(*cleaning.FACT_COLUMNS)

    @property
    def period_rows(self) -> Counter[int]:
        """The source row count per period, an upper bound on its fact count."""
        return sum((release.span.period_rows() for release in self.releases), Counter())

    @computed_once
    def rollup(self) -> DataFrame:
        """Outage totals per unit and period."""
        return materialize(indicators.rollup(self.facts, self.rules), "rollup")

    @computed_once
    def loads(self) -> DataFrame:
        """The union of all cleaned releases, with a ``load_order`` column."""
        release_names = [release.name for release in self.releases]
        return merge.union_with_load_order(list(zip(release_names, self.cleaned)))

    @computed_once
    def namings(self) -> DataFrame:
        """The owners and names reported in each release."""
        return materialize(dimensions.namings(self.loads), "namings")

    @computed_once
    def units(self) -> DataFrame:
        """Each unit's current owner and name."""
        return materialize(dimensions.units(self.namings), "units")

    @computed_once
    def utility_names(self) -> DataFrame:
        """Each utility's current code and name."""
        return dimensions.utilities(self.namings)

    @computed_once
    def utilities(self) -> DataFrame:
        """Each utility's names and last submission."""
        submissions_df = dimensions.last_submissions(self.indicators)
        return self.utility_names.join(submissions_df, "utility_id", "left")

    @computed_once
    def customers(self) -> DataFrame:
        """Each unit's monthly customer count."""
        return materialize(
            customers.monthly_customers(self.loads, self.rules), "customers"
        )

    @computed_once
    def reconfigurations(self) -> DataFrame:
        """Persistent level shifts in the customer counts."""
        return customers.reconfigurations(self.customers, self.rules)

    @computed_once
    def calendar(self) -> Calendar:
        """The periods that have data."""
        return Calendar.of(self.rollup, self.rules)

    @computed_once
    def indicators(self) -> DataFrame:
        """DEC and FEC per unit and period, with quality flags."""
        owners_df, customers_df, calendar = run_concurrently(
            self.spark,
            lambda: materialize(dimensions.owners(self.loads), "owners"),
            lambda: self.customers,
            lambda: self.calendar,
        )
        indicators_df = indicators.indicators(
            self.rollup, owners_df, customers_df, calendar, self.rules
        )
        return materialize(indicators_df, "indicators")

    @computed_once
    def detected(self) -> tuple[int, ...]:
        """The periods selected for detection."""
        detectable = self.calendar.detectable
        return (
            detectable
            if self._wanted is None
            else tuple(sorted(self._wanted & {*detectable}))
        )

    @computed_once
    def seasonal_index(self) -> DataFrame:
        """The seasonal factors for each detection period."""
        return seasonality.seasonal_index(
            self.indicators, self.detected, self.calendar.unit_months
        )

    @computed_once
    def timelines(self) -> DataFrame:
        """Each unit's history as of each detection period."""
        return build_unit_timelines(
            self.indicators, self.calendar, self.detected, self.rules
        )

    @computed_once
    def detections(self) -> DataFrame:
        """The detection results for the selected periods."""
        timelines_df, index_df = run_concurrently(
            self.spark, lambda: self.timelines, lambda: self.seasonal_index
        )
        detections_df = detection.detect(
            timelines_df, index_df, self.reconfigurations, self.rules
        )
        return materialize(detections_df, "detections").selectExpr(
            "bigint(NULL) AS run_id", "*"
        )

    @property
    def detection_versions(self) -> DataFrame:
        """The same as ``detections``, since there are no other runs."""
        return self.detections

    @property
    def runs(self) -> DataFrame:
        """An empty run ledger, since nothing was loaded into a store."""
        return create_local_df(self.spark, [], RUNS_SCHEMA)
