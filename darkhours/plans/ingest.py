"""Monthly ingestion job: load release files, store detections and record a ledger row per file."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.concurrency import map_concurrently
from darkhours.operators.cleaning import clean, cleaning_counters
from darkhours.plans.aggregate import refresh_indicators
from darkhours.plans.detect import detect_periods
from darkhours.plans.loading import load_release
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.sources.frames import union_all
from darkhours.sources.releases import Release, rejecting_corrupt_files
from darkhours.sources.states import read_state_prefixes
from darkhours.sources.store import Store

log = logging.getLogger(__name__)


def ingest(
    store: Store,
    releases: Iterable[Release],
    state_prefixes: DataFrame | None = None,
    *,
    cutoff: int | None = None,
    dry_run: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load releases in order and return their ledger rows. The first failure aborts the job.

    Each run validates and merges its release, rebuilds the indicators, and runs detection on every
    detectable period of the release's year, since a republication may correct any of them. Rows
    after the ``cutoff`` period are excluded. To recover from any interruption, rerun the job.

    With ``dry_run``, write nothing and return the cleaning counters for each release.
    """
    if dry_run:
        return union_all(
            map_concurrently(
                store.spark, lambda r: _dry_run_release(r, cutoff, rules), releases
            )
        )
    if state_prefixes is None:
        state_prefixes = read_state_prefixes(store.spark)
    run_ids = [
        _ingest_release(store, release, state_prefixes, cutoff, rules)
        for release in releases
    ]
    return store.ledger.read().filter(F.col("run_id").isin(run_ids))


def _ingest_release(
    store: Store,
    release: Release,
    state_prefixes: DataFrame,
    cutoff: int | None,
    rules: Rules,
) -> int:
    with store.ledger.start(release, cutoff) as run, rejecting_corrupt_files(release):
        load_counters = load_release(store, release, state_prefixes, cutoff, rules)
        calendar = refresh_indicators(store, rules)
        periods = calendar.detectable_in(release.year)
        detection_counters = detect_periods(store, run.id, calendar, periods, rules)
        run.succeed(
            **load_counters, unit_months=calendar.unit_months, **detection_counters
        )
    log.info(
        "Run %d loaded %s: %s",
        run.id,
        release.name,
        {**load_counters, **detection_counters},
    )
    return run.id


def _dry_run_release(release: Release, cutoff: int | None, rules: Rules) -> DataFrame:
    counters_df = cleaning_counters(release.rows, clean(release, cutoff), cutoff, rules)
    label_cols = [
        F.lit(release.name).alias("release_name"),
        F.lit(release.layout.name).alias("layout"),
    ]
    return counters_df.select(*label_cols, "*")
