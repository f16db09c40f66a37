"""Backfill a store from multiple releases in one run, instead of merging them one by one."""

from functools import partial

from pyspark.sql import DataFrame

from darkhours.concurrency import run_concurrently
from darkhours.errors import StoreStateError
from darkhours.operators.cleaning import cleaning_counters
from darkhours.operators.dimensions import municipalities
from darkhours.operators.validation import require_loadable
from darkhours.plans.detect import detect_periods
from darkhours.plans.history import ReleaseHistory
from darkhours.plans.loading import (
    Counters,
    register_reconfigurations,
    upsert_municipalities,
)
from darkhours.sources.frames import union_all
from darkhours.sources.ledger import COUNTERS, Run
from darkhours.sources.releases import rejecting_corrupt_files
from darkhours.sources.store import Store


def backfill(store: Store, history: ReleaseHistory, state_prefixes: DataFrame) -> None:
    """Validate all releases and load them into a new store, ready for incremental ingestion.

    Data left by failed runs is overwritten, so a failed backfill is safe to retry.
    """
    if store.ledger.successes():
        raise StoreStateError(
            "The store is already in use; merge releases with ingest instead"
        )
    staging = store.draft()

    def get_unit_row_counts() -> DataFrame:
        return history.rollup.selectExpr("period", "unit_id", "events AS rows")

    def store_facts() -> int:
        stale_periods = {int(period): 0 for (period,) in staging.facts.partitions()}
        staging.write_facts(
            history.facts, {**stale_periods, **history.period_rows}, get_unit_row_counts
        )
        facts = staging.facts.read()
        upsert_municipalities(staging, municipalities(facts, state_prefixes))
        return facts.count()

    def compute_cleaning_counters() -> Counters:
        timestamp_dfs = (
            release.rows.select("started_at", "ended_at", "period")
            for release in history.releases
        )
        counters = cleaning_counters(
            union_all(timestamp_dfs), history.loads, rules=history.rules
        )
        return counters.first().asDict()

    checks = [
        partial(require_loadable, release, state_prefixes)
        for release in history.releases
    ]
    with store.ledger.start(history.releases) as run, rejecting_corrupt_files(
        *history.releases
    ):
        run_concurrently(store.spark, *checks, lambda: history.facts)
        if staging.reconfigurations.partitions():
            staging.reconfigurations.write(staging.reconfigurations.read().limit(0))
        rows_inserted, cleaning_counts, result_counts = run_concurrently(
            store.spark,
            store_facts,
            compute_cleaning_counters,
            lambda: _store_results(staging, history, run),
        )
        staging.publish()
        run.succeed(**(result_counts | cleaning_counts | {"inserted": rows_inserted}))


def publish_results(store: Store, history: ReleaseHistory) -> None:
    """Write everything except the facts as a new run; the release files remain the source of truth.

    This supports every report except the causes and feeders of a drill-down. Releases are not
    validated, and the cleaning and merge counters are null.
    """
    if store.facts.partitions():
        raise StoreStateError(
            "The store holds facts; merge releases with ingest instead"
        )
    staging = store.draft()
    with store.ledger.start(history.releases) as run, rejecting_corrupt_files(
        *history.releases
    ):
        rows_read, result_counts = run_concurrently(
            store.spark,
            lambda: sum(release.raw.count() for release in history.releases),
            lambda: _store_results(staging, history, run),
        )
        staging.publish()
        run.succeed(**(result_counts | {"rows_read": rows_read}))


def _store_results(
    store: Store, history: ReleaseHistory, run: Run
) -> dict[str, int | None]:
    """Write the dimensions and indicators, then run detection. Other steps' counters are left null."""

    def store_customers_and_reconfigurations() -> int:
        store.customers.write(history.customers)
        return register_reconfigurations(store, run.release_name, history.rules)

    reconfiguration_count, *_ = run_concurrently(
        store.spark,
        store_customers_and_reconfigurations,
        lambda: store.write_indicators(
            history.indicators, history.calendar.unit_months
        ),
        lambda: store.units.write(history.units),
        lambda: store.utilities.write(history.utility_names),
    )
    detection_counts = detect_periods(
        store, run.id, history.calendar, history.detected, history.rules
    )
    row_counts = {
        "reconfigurations": reconfiguration_count,
        "unit_months": history.calendar.unit_months,
    }
    return dict.fromkeys(COUNTERS) | row_counts | detection_counts
