"""Ingestion scenarios covering corrections, invalid files and interrupted runs."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkhours.concurrency import run_concurrently
from darkhours.errors import RejectedRelease
from darkhours.functions.domain import outage_totals
from darkhours.operators.cleaning import clean
from darkhours.operators.merge import MERGE_ACTIONS, with_merge_action
from darkhours.operators.studies.corrections import (
    track_period_revisions,
    summarize_period_states,
)
from darkhours.operators.validation import require_loadable
from darkhours.plans.backfill import backfill
from darkhours.plans.ingest import ingest
from darkhours.plans.integrity import audit, build_rejection_report
from darkhours.plans.loading import load_facts, load_release, merge_facts
from darkhours.plans.notify import notify
from darkhours.plans.stored import StoredHistory
from darkhours.queries import inputs
from darkhours.sources.frames import union_all
from darkhours.sources.scratch import materialize
from darkhours.sources.store import Store
from darkhours.sources.tables import VersionedTable

log = logging.getLogger(__name__)


def ingest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all years into an empty store, end to end, and return the ledger."""
    store = inputs.new_store(spark)
    with _suppress_rejection():
        ingest(
            store,
            inputs.releases(spark, data_dir),
            inputs.state_prefixes(spark, data_dir),
        )
    return store.ledger.read().select(
        "run_id",
        "release_name",
        "layout",
        "status",
        "rows_read",
        "undated",
        "duplicates",
        "null_feeder",
        "bad_municipality",
        "long_duration",
        *MERGE_ACTIONS,
        "unit_months",
        "periods_detected",
        "alerts",
        "absent_utilities",
    )


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning rule would affect per year, up to a cutoff, without loading."""
    releases = inputs.releases(spark, data_dir)
    return ingest(
        inputs.new_store(spark), releases, cutoff=inputs.CUTOFF_PERIOD, dry_run=True
    )


def ingest_republished_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new-layout republication and return every stored fact with its merge action."""
    merged = _merge_republication(
        spark, data_dir, [inputs.PRIOR_2026, inputs.RELEASE_2026]
    )
    return merged.drop("layout", "start_month")


def ingest_republished_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a legacy republication and summarize the changes by utility and period."""
    merged = _merge_republication(
        spark, data_dir, [inputs.PRIOR_2025, inputs.RELEASE_2025]
    )
    count_exprs = (
        F.expr(f"count_if(action = '{action}') AS {action}")
        for action in (*MERGE_ACTIONS, "retained")
    )
    return (
        merged.groupBy("utility_id", "period")
        .agg(*count_exprs, *outage_totals())
        .drop("events")
    )


def ingest_cutoff_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a release up to a cutoff, then in full, then again to demonstrate idempotency."""
    store = inputs.new_store(spark)
    release = inputs.release(spark, data_dir, inputs.RELEASE_2026)
    row_counts = []
    for cutoff in (inputs.CUTOFF_PERIOD, None, None):
        with store.ledger.start(release, cutoff) as run:
            run.succeed(**load_facts(store, release, clean(release, cutoff), cutoff))
        row_counts.append(_count_table_rows(run.id, stored_facts=store.facts))
    runs = store.ledger.read().join(union_all(row_counts), "run_id")
    return runs.select("run_id", "cutoff", "kept", *MERGE_ACTIONS, "stored_facts")


def ingest_rejected_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three publications; the second is rejected and leaves the stored data unchanged."""
    store = inputs.new_store(spark)
    states = inputs.state_prefixes(spark, data_dir)
    names = [inputs.PRIOR_2026, inputs.FAULTY_2026, inputs.RELEASE_2026]
    row_counts = []
    for run_id, release in enumerate(inputs.releases(spark, data_dir, names), start=1):
        with _suppress_rejection():
            ingest(store, [release], states)
        row_counts.append(
            _count_table_rows(
                run_id, stored_facts=store.facts, stored_units=store.units
            )
        )
    return (
        store.ledger.read()
        .join(union_all(row_counts), "run_id")
        .select(
            "run_id",
            "release_name",
            "status",
            "broken_rules",
            "inserted",
            "updated",
            "stored_facts",
            "stored_units",
            "error",
        )
    )


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the second run after its load step, then recover with a third run."""
    store = inputs.new_store(spark)
    states = inputs.state_prefixes(spark, data_dir)
    first_release, second_release = inputs.releases(
        spark, data_dir, inputs.LEGACY_YEARS
    )

    def abort_after_load() -> None:
        with store.ledger.start(second_release):
            load_release(store, second_release, states)

    attempts = [
        lambda: ingest(store, [first_release], states),
        abort_after_load,
        lambda: ingest(Store(spark, store.root), [second_release], states),
    ]
    tables = {
        "stored_facts": store.facts,
        "unit_months": store.indicators,
        "detections": store.detections,
    }
    row_counts = []
    for run_id, attempt in enumerate(attempts, start=1):
        with _suppress_rejection():
            attempt()
        row_counts.append(_count_table_rows(run_id, **tables))
    runs = store.ledger.read().selectExpr(
        "run_id", "status = 'success' AS succeeded", "inserted", "updated"
    )
    return runs.join(union_all(row_counts), "run_id")


def ingest_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort the second load after writing its facts, and count the rows visible to readers."""
    store = inputs.new_store(spark)
    states = inputs.state_prefixes(spark, data_dir)
    first_release, second_release = inputs.releases(
        spark, data_dir, [inputs.RELEASE_2025, inputs.RELEASE_2026]
    )

    def abort_after_fact_merge() -> None:
        with store.ledger.start(second_release):
            inspection, cleaned = run_concurrently(
                spark,
                lambda: require_loadable(second_release, states),
                lambda: clean(second_release),
            )
            merge_facts(store.draft(), cleaned, inspection.span)

    attempts = [
        lambda: ingest(store, [first_release], states),
        abort_after_fact_merge,
        lambda: ingest(Store(spark, store.root), [second_release], states),
    ]
    row_counts = []
    for run_id, attempt in enumerate(attempts, start=1):
        with _suppress_rejection():
            attempt()
        reader = Store(spark, store.root)
        tables = {
            "outage_facts": reader.facts,
            "utility_dimension": reader.utilities,
            "unit_dimension": reader.units,
            "municipality_dimension": reader.municipalities,
            "monthly_active_customers": reader.customers,
            "reconfiguration_history": reader.reconfigurations,
        }
        row_counts.append(_count_table_rows(run_id, **tables))
    visible_counts = union_all(row_counts).unpivot(
        "run_id", None, "table_name", "visible_rows"
    )
    return visible_counts.join(store.ledger.read(), "run_id").selectExpr(
        "run_id", "table_name", "status = 'success' AS succeeded", "visible_rows"
    )


def ingest_monthly_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track revisions to monthly totals across three publications of the same year."""
    store, snapshots = inputs.new_store(spark), []
    for run_id in _ingest_every_publication(store, data_dir):
        history = StoredHistory(store)
        snapshot = summarize_period_states(
            history.facts, history.indicators, history.detections
        )
        snapshots.append(snapshot.selectExpr("*", f"bigint({run_id}) AS run_id"))
    return track_period_revisions(
        materialize(union_all(snapshots), "states"), store.ledger.successes()
    )


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raised, changed and cleared alerts to the outbox after each publication."""
    store = inputs.new_store(spark)
    for run_id in _ingest_every_publication(store, data_dir):
        if run_id in store.ledger.successes():
            notify(store, run_id)
    return store.outbox.read()


def backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all years in one run and count violations of each table constraint.

    If a release is rejected, there is no store to audit. The result then reports the failed run
    and the violated rules, labeled with the release name.
    """
    store = inputs.new_store(spark)
    try:
        backfill(
            store,
            inputs.history(spark, data_dir),
            inputs.state_prefixes(spark, data_dir),
        )
    except RejectedRelease as error:
        return build_rejection_report(spark, error)
    return audit(store)


def _ingest_every_publication(store: Store, data_dir: str) -> Iterator[int]:
    """Ingest the legacy years and the latest year's valid publications, yielding each run ID."""
    names = (
        *inputs.LEGACY_YEARS,
        inputs.FIRST_2026,
        inputs.PRIOR_2026,
        inputs.RELEASE_2026,
    )
    states = inputs.state_prefixes(store.spark, data_dir)
    for run_id, release in enumerate(
        inputs.releases(store.spark, data_dir, names), start=1
    ):
        with _suppress_rejection():
            ingest(store, [release], states)
        yield run_id


@contextmanager
def _suppress_rejection() -> Iterator[None]:
    """Log and suppress ``RejectedRelease``; the ledger already records the failed run."""
    try:
        yield
    except RejectedRelease as error:
        log.warning("%s", error)


def _merge_republication(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    """Load two publications and return the stored facts with the second load's merge ``action``."""
    store = inputs.new_store(spark)
    prior_release, republished = inputs.releases(spark, data_dir, names)
    cleaned, span, _ = run_concurrently(
        spark,
        lambda: clean(republished),
        lambda: republished.span,
        lambda: store.write_facts(
            clean(prior_release), prior_release.span.period_rows()
        ),
    )
    changes = merge_facts(store, cleaned, span).changes
    return with_merge_action(store.facts.read(), changes)


def _count_table_rows(run_id: int, **tables: VersionedTable) -> DataFrame:
    """Return a single row with the run ID and each table's current row count."""
    count_exprs = (
        table.read().groupBy().count().scalar().alias(name)
        for name, table in tables.items()
    )
    spark = next(iter(tables.values())).spark
    return spark.range(run_id, run_id + 1, numPartitions=1).select(
        F.expr("id AS run_id"), *count_exprs
    )
