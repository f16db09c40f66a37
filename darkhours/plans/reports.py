"""Entry points for the queue, ranking, bulletin and drill-down reports."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.errors import NotFound
from darkhours.functions.periods import in_periods, trailing_periods
from darkhours.operators.dimensions import with_names, with_utility
from darkhours.operators.reports import bulletin, detail, fleets, queue, ranking
from darkhours.operators.reports.queue import QueueRequest
from darkhours.operators.versions import get_detected_periods
from darkhours.plans.history import ReleaseHistory
from darkhours.plans.stored import StoredHistory

# One period, several periods, or None for the latest period with detections.
Periods = int | Collection[int] | None

_DEFAULT_QUEUE_REQUEST = QueueRequest()


class Reports:
    """Reports built from a store or directly from releases. Every report returns a DataFrame.

    Requesting a period without detections raises :class:`~darkhours.errors.NotFound`. With
    ``strict=False`` it returns no rows instead, which is useful for scheduled extracts.

    Reports on a store are read-only: they write no tables, need no scratch folder and cache no
    data in the session. Only the drill-down and the outage list read the fact table.
    """

    def __init__(self, history: StoredHistory | ReleaseHistory, strict: bool = True):
        self.history = history
        self.rules = history.rules
        self.strict = strict

    def periods(self) -> DataFrame:
        """Return the available periods, each with its rank (``place``, newest first) and its run."""
        return get_detected_periods(self.history.detection_versions)

    def queue(
        self, request: QueueRequest = _DEFAULT_QUEUE_REQUEST, period: Periods = None
    ) -> DataFrame:
        """Return a page of the investigation queue: detections with names, ``place`` and ``total``."""
        return self._named(queue.paginate_queue(self._verdicts(period), request))

    def queue_by_utility(
        self, request: QueueRequest = _DEFAULT_QUEUE_REQUEST, period: Periods = None
    ) -> DataFrame:
        """Return a queue page with one row per utility, listing its ``unit_ids``."""
        page_df = queue.paginate_queue(self._verdicts(period), request)
        return queue.group_by_utility(
            fleets.with_saturation(page_df, self.fleets(period))
        )

    def queue_items(
        self, request: QueueRequest | None = None, period: Periods = None
    ) -> DataFrame:
        """Return nested documents, rounded for display, for one page or (by default) all detections."""
        if request is None:
            detections_df = self._named(self._verdicts(period))
            position_cols = ["period"]
        else:
            detections_df = self.queue(request, period)
            position_cols = ["period", "place", "total"]
        return queue.with_queue_item(detections_df, self.fleets(period)).select(
            *position_cols, "item.*"
        )

    def queue_groups(
        self, request: QueueRequest = _DEFAULT_QUEUE_REQUEST, period: Periods = None
    ) -> DataFrame:
        """Return a queue page as one document per utility, with nested ``items``."""
        page_df = queue.with_queue_item(
            self.queue(request, period), self.fleets(period)
        )
        return queue.group_by_utility(page_df, member="item")

    def regional_blocks(
        self, request: QueueRequest = _DEFAULT_QUEUE_REQUEST, period: Periods = None
    ) -> DataFrame:
        """Return all alerts matching the filters, unpaginated, with one entry per regional event."""
        return queue.regional_blocks(
            request.matching(self._verdicts(period)), self.fleets(period)
        )

    def absences(
        self, request: QueueRequest = _DEFAULT_QUEUE_REQUEST, period: Periods = None
    ) -> DataFrame:
        """Return all missing units matching the filters, unpaginated, grouped by utility and reason."""
        filtered_df = request.matching(self._verdicts(period))
        return fleets.group_absences(filtered_df, self.history.utilities)

    def fleets(self, period: Periods = None) -> DataFrame:
        """Return the share of each utility's units that have alerts."""
        return fleets.compute_fleet_saturation(self._verdicts(period), self.rules)

    def scorecard(self, period: Periods = None) -> DataFrame:
        """Return each utility's size, median across units and alerts."""
        periods = self._resolve(period)
        return ranking.scorecard(self.history.indicators, self.fleets(periods), periods)

    def ranking(
        self,
        order: str | Sequence[str] = "dec",
        limit: int = 20,
        period: Periods = None,
    ) -> DataFrame:
        """Rank the worst-performing utilities by one or more of ``dec``, ``fec`` and ``change``."""
        periods = self._resolve(period)
        sort_keys = [order] if isinstance(order, str) else order
        alerts_df = self.fleets(periods)
        metrics_df = ranking.compute_ranking_metrics(
            self.history.indicators, alerts_df, periods, self.rules
        )
        ranked_df = ranking.rank_utilities(metrics_df, sort_keys, limit)
        return with_utility(ranked_df, self.history.utilities)

    def ranking_documents(
        self,
        order: str | Sequence[str] = "dec",
        limit: int = 20,
        period: Periods = None,
    ) -> DataFrame:
        """Return the ranking as one nested document per period and order, rounded for display."""
        return ranking.ranking_documents(self.ranking(order, limit, period))

    def bulletin(self, period: Periods = None) -> DataFrame:
        """Return one nested bulletin per period, reading only the months in its lookback window."""
        periods = self._resolve(period)
        lookback_months = max(self.rules.recurrence_months, 2)
        lookback_periods = {
            month for end in periods for month in trailing_periods(end, lookback_months)
        }
        bulletins_df = bulletin.bulletins(
            self.history.detections.filter(in_periods("period", lookback_periods)),
            self.history.units,
            self.history.utilities,
            self.history.runs,
            self.rules,
        )
        return bulletins_df.filter(in_periods("period", periods))

    def unit_detail(
        self, unit_id: int | None = None, period: int | None = None
    ) -> DataFrame:
        """Return the drill-down document for one or all units. An unknown unit raises ``NotFound``."""
        history = self.history
        periods = self._resolve(period)
        predicate = F.lit(bool(periods))
        peers_df = self._verdicts(periods)
        if unit_id is not None:
            predicate &= F.col("unit_id") == unit_id
            peers_df = peers_df.filter(
                F.col("utility_id").isin(self._owners({unit_id}, peers_df))
            )
        report_period = max(periods, default=0)
        detections_df = peers_df.filter(predicate)
        return detail.unit_documents(
            with_utility(history.units.filter(predicate), history.utilities),
            queue.with_queue_item(
                self._named(detections_df),
                fleets.compute_fleet_saturation(peers_df, self.rules),
            ),
            detail.compute_series_band(
                history.indicators.filter(predicate),
                detections_df,
                history.seasonal_index,
                report_period,
            ),
            history.facts.filter(predicate),
            report_period,
            self.rules,
        )

    def outages(self, unit_months: Collection[tuple[int, int]]) -> DataFrame:
        """Return all outages for the given (unit, period) pairs. An unknown unit raises ``NotFound``.

        Facts are partitioned by period and clustered by unit range, so other units' files are skipped.
        """
        pairs_sql = ", ".join(
            f"({int(unit)}L, {int(period)})" for unit, period in unit_months
        )
        self._owners(unit_ids := {unit for unit, _ in unit_months})
        predicate = (
            F.col("unit_id").isin(sorted(unit_ids))
            & in_periods("period", {period for _, period in unit_months})
            & F.expr(f"(unit_id, period) IN ({pairs_sql})" if pairs_sql else "false")
        )
        facts_df = self.history.facts
        indicators_df = self.history.indicators
        return detail.compute_outage_contributions(
            facts_df.filter(predicate), indicators_df.filter(predicate)
        )

    def _owners(
        self, unit_ids: set[int], detections_df: DataFrame | None = None
    ) -> list[int]:
        """Return the utility IDs that own the units, now or in ``detections_df``, in one lookup."""
        owners_df = self.history.units.selectExpr(
            "unit_id", "utility_id", "true AS is_known"
        )
        if detections_df is not None:
            owners_df = owners_df.union(
                detections_df.selectExpr("unit_id", "utility_id", "false")
            )
        owner_rows = owners_df.filter(F.col("unit_id").isin(sorted(unit_ids))).collect()
        if unknown := sorted(
            unit_ids - {row.unit_id for row in owner_rows if row.is_known}
        ):
            raise NotFound(f"There are no units {unknown}")
        return sorted({row.utility_id for row in owner_rows})

    def _resolve(self, period: Periods) -> list[int]:
        detected = self.history.detected
        if period is None:
            if self.strict and not detected:
                raise NotFound("No period has been detected yet")
            return list(detected[-1:])
        requested = {period} if isinstance(period, int) else set(period)
        if self.strict and (missing := sorted(requested.difference(detected))):
            raise NotFound(f"There are no detections for {missing}")
        return sorted(requested.intersection(detected))

    def _verdicts(self, period: Periods) -> DataFrame:
        return self.history.detections.filter(
            in_periods("period", self._resolve(period))
        )

    def _named(self, df: DataFrame) -> DataFrame:
        return with_names(df, self.history.units, self.history.utilities)
