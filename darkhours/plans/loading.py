"""Idempotent steps for loading one release into a store."""

import logging
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.concurrency import computed_once, run_concurrently
from darkhours.errors import UnknownState
from darkhours.functions.periods import in_periods
from darkhours.operators import cleaning, customers, dimensions, merge
from darkhours.operators.validation import require_loadable
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.schemas import UNIT_MONTH_KEY
from darkhours.sources.clustering import FileStep, UnitSizes
from darkhours.sources.files import count_stored_rows
from darkhours.sources.layouts import NEW
from darkhours.sources.releases import Release, Span
from darkhours.sources.scratch import materialize, scratch_scope
from darkhours.sources.store import Store
from darkhours.sources.tables import VersionedTable

log = logging.getLogger(__name__)

Counters = dict[str, int]


class MergeResult(NamedTuple):
    """A merge's change log and its counts of updated and unchanged facts."""

    changes: DataFrame
    updated: int
    unchanged: int

    def counts(self, incoming_count: int) -> Counters:
        """Return incoming fact counts by action. Inserts are derived by subtraction to avoid a scan."""
        inserted = incoming_count - self.updated - self.unchanged
        return {
            "inserted": inserted,
            "updated": self.updated,
            "unchanged": self.unchanged,
        }


@dataclass
class _LoadSummary:
    """A summary of a load's cleaned rows, shared by its concurrent steps."""

    store: Store
    cleaned: DataFrame
    rules: Rules

    @computed_once
    def table(self) -> DataFrame:
        """The summary table, materialized on first access."""
        return materialize(cleaning.digest(self.cleaned, self.rules), "digest")

    def counters(self) -> Counters:
        """Return the counters for the rows retained by cleaning."""
        sum_exprs = (
            f"coalesce(sum({name}), 0) AS {name}" for name in cleaning.KEPT_ROW_COUNTERS
        )
        return self.table.selectExpr(*sum_exprs).first().asDict()

    def unit_sizes(self) -> DataFrame:
        """Estimate the fact count per unit-month after the load, without scanning the facts."""
        incoming_df = self.table.selectExpr(*UNIT_MONTH_KEY, "kept", "0 AS events")
        combined_df = incoming_df.union(
            self.store.rollup.read().selectExpr(*UNIT_MONTH_KEY, "0", "events")
        )
        return combined_df.groupBy(*UNIT_MONTH_KEY).agg(
            F.expr("greatest(sum(kept), sum(events)) AS rows")
        )


@scratch_scope()
def load_release(
    store: Store,
    release: Release,
    state_prefixes: DataFrame,
    cutoff: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> Counters:
    """Validate a release, merge it into the facts and dimensions, and return its counters.

    All tables are published atomically, so readers never see a partial load. The cleaned rows are
    not staged: one narrow pass feeds every dimension, counter and file range, and only the facts
    themselves are shuffled in full.
    """
    inspection, (cleaned, numbering_step) = run_concurrently(
        store.spark,
        lambda: require_loadable(release, state_prefixes),
        lambda: _clean(release, cutoff),
    )
    release.require_year_in(inspection.span)
    span = inspection.span.up_to(cutoff)
    draft = store.draft()
    summary = _LoadSummary(store, cleaned, rules)
    merge_result, reconfiguration_count, counters = run_concurrently(
        store.spark,
        lambda: merge_facts(draft, cleaned, span, summary.unit_sizes, numbering_step),
        lambda: _load_dimensions(draft, release, summary.table, state_prefixes, rules),
        summary.counters,
    )
    draft.publish()
    counters["reconfigurations"] = reconfiguration_count
    input_counters = {
        "rows_read": inspection.rows_read,
        "undated": inspection.rows_read - inspection.span.total,
        "past_cutoff": inspection.span.total - span.total,
        "duplicates": span.total - counters["kept"],
    }
    return input_counters | counters | merge_result.counts(counters["kept"])


def _clean(release: Release, cutoff: int | None) -> tuple[DataFrame, FileStep | None]:
    """Return the cleaned rows and an optional step that numbers outage stages within each file.

    The step is only returned for legacy releases with no oversized outage.
    """
    if release.layout is NEW:
        return cleaning.clean(release, cutoff), None
    stage_sizes = cleaning.stage_sizes(release.rows)
    numbering_step = (
        cleaning.number_within_files if stage_sizes.is_large() is None else None
    )
    return cleaning.clean(release, cutoff, stage_sizes), numbering_step


def _load_dimensions(
    store: Store,
    release: Release,
    summary_df: DataFrame,
    state_prefixes: DataFrame,
    rules: Rules,
) -> int:
    """Upsert all dimensions from a validated release and return the number of new reconfigurations."""
    load_df = dimensions.with_trimmed_names(
        merge.union_with_load_order([(release.name, summary_df)])
    )

    def update_customers() -> int:
        upsert_customers(
            store, customers.monthly_customers(load_df, rules, outages="kept")
        )
        return register_reconfigurations(store, release.name, rules)

    def update_municipalities() -> None:
        if release.layout is NEW:
            municipalities_df = dimensions.municipalities(summary_df, state_prefixes)
            _upsert(store.municipalities, municipalities_df, ["municipality"])

    reconfiguration_count, *_ = run_concurrently(
        store.spark,
        update_customers,
        lambda: upsert_units(store, load_df),
        lambda: upsert_utilities(store, load_df),
        update_municipalities,
    )
    return reconfiguration_count


@scratch_scope()
def load_facts(
    store: Store,
    release: Release,
    cleaned: DataFrame,
    cutoff: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> Counters:
    """Merge a release's rows, cleaned up to ``cutoff``, and return the cleaning and merge counters."""
    merge_result, counters = run_concurrently(
        store.spark,
        lambda: merge_facts(store, cleaned, release.span.up_to(cutoff)),
        lambda: cleaning.cleaning_counters(
            release.rows, cleaned, cutoff, rules
        ).first(),
    )
    return counters.asDict() | merge_result.counts(counters.kept)


def merge_facts(
    store: Store,
    cleaned: DataFrame,
    span: Span,
    unit_sizes: UnitSizes | None = None,
    numbering_step: FileStep | None = None,
) -> MergeResult:
    """Upsert cleaned rows, which must lie within ``span``, into the stored facts.

    A correction may change a fact's period but not its start, so only start months present on both
    sides are joined. For other months, stored files are skipped using Parquet statistics and
    incoming rows are plain inserts. Only periods that gain, lose or change a fact are rewritten,
    all in one table version. If no stored facts overlap ``span``, ``numbering_step`` is passed to
    :meth:`~darkhours.sources.store.Store.write_facts` so that the rows are shuffled only once.
    """
    stored_df = store.facts.read()
    periods = span.period_rows().keys()
    period_filter = in_periods("period", periods)
    start_filter = in_periods("start_month", span.start_months)
    # Use two scans, because an OR of the filters would prevent partition pruning and file skipping.
    stored_span = _compute_span(
        stored_df.filter(period_filter).union(
            stored_df.filter(~period_filter & start_filter)
        )
    )
    shared_months = stored_span.start_months & span.start_months
    new_df = cleaned.filter(
        in_periods("start_month", span.start_months - shared_months)
    )
    changes_df = merge.mark_as_inserts(new_df)
    row_deltas = span.period_rows(except_started_in=shared_months)
    action_counts = Counter()
    if shared_months:
        incoming_df = cleaned.filter(in_periods("start_month", shared_months))
        candidates_df = merge.find_candidate_matches(
            cleaned, stored_df, span.start_month_rows(), stored_span.start_month_rows()
        )
        overlap_changes_df = materialize(
            merge.change_log(incoming_df, candidates_df), "log"
        )
        changes_df = changes_df.unionByName(overlap_changes_df)
        action_counts, overlap_deltas = _count_changes(overlap_changes_df)
        row_deltas.update(overlap_deltas)

    if row_deltas and not stored_span.total:
        store.write_facts(new_df, row_deltas, unit_sizes, numbering_step)
    elif row_deltas:
        stored_counts = stored_span.period_rows()
        # Periods that only lose facts to other periods have been only partially counted so far.
        if other_periods := row_deltas.keys() - periods:
            stored_counts |= _compute_span(
                stored_df.filter(in_periods("period", other_periods))
            ).period_rows()
        merged_counts = {
            period: stored_counts[period] + row_deltas[period] for period in row_deltas
        }
        target_df = stored_df.filter(in_periods("period", row_deltas))
        merged_df = merge.apply_changes(target_df, changes_df, action_counts["updated"])
        store.write_facts(merged_df, merged_counts, unit_sizes)
    log.info("Merged facts into %d periods", len(row_deltas))
    return MergeResult(changes_df, action_counts["updated"], action_counts["unchanged"])


def _compute_span(facts_df: DataFrame) -> Span:
    counts = facts_df.groupBy("start_month", "period").count().collect()
    return Span(
        {(start_month, period): row_count for start_month, period, row_count in counts}
    )


def _count_changes(changes_df: DataFrame) -> tuple[Counter[str], Counter[int]]:
    """Return a change log's fact counts by action and the net row delta per affected period."""
    action_counts, row_deltas = Counter(), Counter()
    replaced_df = changes_df.filter("action = 'updated'").select(
        F.lit("replaced"), "previous_period"
    )
    actions_df = changes_df.select("action", "period").union(replaced_df)
    for action, period, row_count in (
        actions_df.groupBy("action", "period").count().collect()
    ):
        action_counts[action] += row_count
        if action != "unchanged":
            row_deltas[period] += -row_count if action == "replaced" else row_count
    return action_counts, row_deltas


def upsert_units(store: Store, names_df: DataFrame) -> None:
    """Upsert the owner and name of each unit reported in a release."""
    store.units.write(dimensions.units(_union_with_stored(store.units, names_df)))


def upsert_utilities(store: Store, names_df: DataFrame) -> None:
    """Upsert the code and name of each utility reported in a release."""
    store.utilities.write(
        dimensions.utilities(_union_with_stored(store.utilities, names_df))
    )


def upsert_customers(store: Store, customers_df: DataFrame) -> None:
    """Upsert a release's monthly customer counts."""
    _upsert(store.customers, customers_df, UNIT_MONTH_KEY)


def upsert_municipalities(store: Store, municipalities_df: DataFrame) -> None:
    """Upsert municipalities.

    Raises :class:`~darkhours.errors.UnknownState` before writing if any state prefix is unknown.
    """
    unknown_df = (
        municipalities_df.filter("NOT known")
        .selectExpr("municipality div 100000")
        .distinct()
    )
    if prefixes := sorted(prefix for (prefix,) in unknown_df.collect()):
        raise UnknownState(f"No state has the municipality prefixes {prefixes}")
    _upsert(store.municipalities, municipalities_df, ["municipality"])


@scratch_scope()
def register_reconfigurations(
    store: Store, release_name: str, rules: Rules = DEFAULT_RULES
) -> int:
    """Insert new reconfigurations found in the stored customer counts and return the number added.

    Existing records are never modified, even if later data would change or invalidate them.
    """
    stored_df = store.reconfigurations.read()
    detected_df = customers.reconfigurations(store.customers.read(), rules)
    new_df = merge.find_unmatched_rows(stored_df, detected_df, UNIT_MONTH_KEY)
    inserts_df = materialize(
        new_df.withColumn("release_name", F.lit(release_name)), "reconfigurations"
    )
    count = count_stored_rows(inserts_df)
    if count:
        store.reconfigurations.write(stored_df.unionByName(inserts_df))
    log.info("%s added %d reconfigurations", release_name, count)
    return count


def _union_with_stored(table: VersionedTable, names_df: DataFrame) -> DataFrame:
    """Union in the stored rows as an earlier load, so one shuffle both deduplicates and merges."""
    stored_df = table.read().selectExpr("*", "-1 AS load_order")
    return stored_df.unionByName(names_df.select(*stored_df.columns))


def _upsert(table: VersionedTable, incoming_df: DataFrame, key: list[str]) -> None:
    table.write(merge.upsert(table.read(), incoming_df, key))
