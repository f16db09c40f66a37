"""Subcommand handlers. Function names are used as command names, and docstrings as help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

import darkhours
from darkhours.operators.reports.bulletin import count_detections
from darkhours.operators.studies.major_events import (
    flag_major_event_days,
    summarize_major_events,
)
from darkhours.operators.studies.stages import consolidate_stages
from darkhours.plans.export import export_csv
from darkhours.sources.states import read_state_prefixes
from darkhours.streaming.arrivals import Inbox, follow_release
from darkhours.streaming.base import OutageStream
from darkhours.streaming.early_warning import WarningStream
from darkhours.streaming.facts import FactStream
from darkhours.streaming.gate import Gate
from darkhours.streaming.totals import TotalsStream


def _store(spark: SparkSession, args: Namespace) -> darkhours.Store:
    return darkhours.Store(spark, args.store)


def _load_reports(spark: SparkSession, args: Namespace) -> darkhours.Reports:
    return darkhours.Reports(darkhours.StoredHistory(_store(spark, args)))


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load releases in order: validate, merge, aggregate and detect."""
    return darkhours.ingest(
        _store(spark, args),
        darkhours.read_releases(spark, args.releases, args.years),
        read_state_prefixes(spark, args.states),
        cutoff=args.cutoff,
        dry_run=args.dry_run,
    )


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill a new store from multiple releases in one run."""
    history = darkhours.ReleaseHistory(darkhours.read_releases(spark, args.releases))
    darkhours.backfill(
        _store(spark, args), history, read_state_prefixes(spark, args.states)
    )
    return runs(spark, args)


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive successive publications of one year so that any version can be read later."""
    release_archive = darkhours.Archive(spark, args.archive)
    for release in darkhours.read_releases(spark, args.releases):
        release_archive.record(release)
    return release_archive.publications().orderBy("publication")


def recall(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the facts of an archived publication; defaults to the latest."""
    return darkhours.Archive(spark, args.archive).facts(args.publication)


def aggregate(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the indicators from the stored facts."""
    darkhours.rebuild_indicators(_store(spark, args))


def detect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rerun detection for one period; defaults to the latest with sufficient coverage."""
    return count_detections(darkhours.redetect(_store(spark, args), args.period))


def notify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the alerts that a run raised, changed or cleared to the outbox."""
    return darkhours.notify(_store(spark, args), args.run).orderBy("period", "unit_id")


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the facts and customer counts as CSV."""
    store = _store(spark, args)
    export_csv(store.facts.read(), store.customers.read(), args.folder)


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count violations of key, allowed-value and referential integrity constraints."""
    return darkhours.audit(_store(spark, args))


def runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the runs in the ledger, newest first."""
    return _store(spark, args).ledger.read().orderBy("run_id", ascending=False)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders superseded by newer versions, for use by a retention job."""
    for path in _store(spark, args).superseded_paths():
        print(path)


def periods(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the periods available for reporting."""
    return _load_reports(spark, args).periods().orderBy("place")


def bulletin(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarize a month."""
    return _load_reports(spark, args).bulletin(args.period)


def queue(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the units to review, in priority order."""
    request = darkhours.QueueRequest(
        args.severity, args.status, args.utility, args.page, args.size
    )
    reports = _load_reports(spark, args)
    views = {
        "items": reports.queue_items,
        "utilities": reports.queue_groups,
        "blocks": reports.regional_blocks,
        "absences": reports.absences,
    }
    return views[args.view](request, args.period).orderBy("place")


def ranking(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank the worst-performing utilities."""
    return _load_reports(spark, args).ranking_documents(
        args.order, args.limit, args.period
    )


def unit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drill down into one unit or all units."""
    return _load_reports(spark, args).unit_detail(args.unit_id, args.period)


def outages(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the given units' outages for one month, by customer-hours descending."""
    outages_df = _load_reports(spark, args).outages(
        [(unit_id, args.period) for unit_id in args.unit_ids]
    )
    return outages_df.orderBy("customer_hours", ascending=False)


def events(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each utility's major events (consecutive days of extreme customer-hours), largest first."""
    facts_df = _store(spark, args).facts.read()
    return summarize_major_events(facts_df, flag_major_event_days(facts_df)).orderBy(
        "customer_hours", ascending=False
    )


def stages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Consolidate the stored rows of each legacy outage into one and classify their pattern."""
    return consolidate_stages(
        _store(spark, args).facts.read().filter("layout = 'legacy'")
    )


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile raw releases without loading them."""
    return darkhours.profile(darkhours.read_releases(spark, args.releases), args.show)


def follow_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a fact table from an inbox of successive publications."""
    stream = FactStream(spark, args.state, read_state_prefixes(spark, args.states))
    _run_stream(stream, Inbox(spark, args.source).follow(), args.interval)
    return stream.facts.read()


def follow_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update monthly totals from the incoming files of one publication."""
    stream = TotalsStream(spark, args.state, read_state_prefixes(spark, args.states))
    _run_stream(stream, follow_release(spark, args.source), args.interval)
    return stream.totals.read()


def follow_warnings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Warn when incoming months exceed thresholds derived from a store's earlier months."""
    history_df = _store(spark, args).indicators.read()
    state_prefixes = read_state_prefixes(spark, args.states)
    stream = WarningStream(
        spark, args.state, history_df, args.since, state_prefixes=state_prefixes
    )
    _run_stream(stream, follow_release(spark, args.source), args.interval)
    return stream.warnings.read()


def rejected(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files that a streaming job has rejected, with the reasons."""
    return Gate(spark, args.state).rejected_files().orderBy("checked", "file")


def _run_stream(
    stream: OutageStream, source_df: DataFrame, interval: str | None
) -> None:
    if interval is None:
        stream.catch_up(source_df)
    else:
        stream.start(source_df, interval).awaitTermination()
