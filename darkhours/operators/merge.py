"""Merge a new release into the stored data. Rows are inserted or updated, never deleted."""

from collections.abc import Mapping, Sequence, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.functions.periods import in_periods
from darkhours.operators.skew import MAX_BROADCAST_ROWS
from darkhours.schemas import CORRECTABLE_COLUMNS, FACT_KEY, FACTS_SCHEMA, column_names
from darkhours.sources.frames import union_all

MERGE_ACTIONS = ("inserted", "updated", "unchanged")

# Minimum ratio of stored to incoming rows for a month's facts to be prefiltered before a join.
_PREFILTER_RATIO = 4


def upsert(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all incoming rows plus the stored rows with no matching key, in one shuffle."""
    value_struct = (
        f"struct({', '.join(column for column in stored.columns if column not in key)})"
    )
    target = stored.selectExpr(*key, f"{value_struct} AS given", "0 AS recency")
    source = incoming.selectExpr(*key, f"{value_struct} AS given", "1 AS recency")
    latest = (
        target.union(source).groupBy(*key).agg(F.expr("max_by(given, recency) AS kept"))
    )
    return latest.selectExpr(*key, "kept.*")


def find_unmatched_rows(
    reference: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in ``reference`` (left anti join)."""
    return rows.join(reference, list(key), "left_anti")


def find_candidate_matches(
    incoming: DataFrame,
    stored: DataFrame,
    incoming_counts: Mapping[int, int],
    stored_counts: Mapping[int, int],
) -> DataFrame:
    """Return the stored facts that may match incoming ones, given row counts by start month.

    A release includes a few late-arriving records for earlier months. Those months are prefiltered
    with a broadcast semi join on start time, to avoid shuffling them in full.
    """
    shared_months = incoming_counts.keys() & stored_counts.keys()
    prefilter_months = set()
    broadcast_budget = MAX_BROADCAST_ROWS
    for row_count, month in sorted(
        (incoming_counts[month], month) for month in shared_months
    ):
        if row_count <= min(broadcast_budget, stored_counts[month] // _PREFILTER_RATIO):
            prefilter_months.add(month)
            broadcast_budget -= row_count
    full_month_facts = stored.filter(
        in_periods("start_month", shared_months - prefilter_months)
    )
    if not prefilter_months:
        return full_month_facts
    should_prefilter = in_periods("start_month", prefilter_months)
    start_times = F.broadcast(incoming.filter(should_prefilter).select("started_at"))
    return full_month_facts.unionByName(
        stored.filter(should_prefilter).join(start_times, "started_at", "left_semi")
    )


def change_log(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each incoming fact with its merge ``action`` and ``previous_period``.

    An unchanged fact keeps only its key, so the log of a typical republication is small. The unit,
    feeder and start time are part of the key, so correcting one of them inserts a second fact. Fact
    keys are unique, so this join has no hot keys.
    """
    value_struct = f"struct({', '.join(CORRECTABLE_COLUMNS)})"
    joined = incoming.join(
        stored.selectExpr(*FACT_KEY, f"{value_struct} AS before"), FACT_KEY, "left"
    )
    action_expr = f"""
        CASE WHEN before IS NULL THEN 'inserted'
             WHEN before <=> {value_struct} THEN 'unchanged'
             ELSE 'updated' END"""
    value_columns = (column for column in stored.columns if column not in FACT_KEY)
    return joined.withColumn("action", F.expr(action_expr)).selectExpr(
        *FACT_KEY,
        *(
            f"IF(action = 'unchanged', NULL, {column}) AS {column}"
            for column in value_columns
        ),
        "action",
        "before.period AS previous_period",
    )


def mark_as_inserts(incoming: DataFrame) -> DataFrame:
    """Build the :func:`change_log` for facts that are known to be new."""
    return incoming.selectExpr(
        *column_names(FACTS_SCHEMA),
        "'inserted' AS action",
        "int(NULL) AS previous_period",
    )


def apply_changes(
    stored: DataFrame, changes: DataFrame, update_count: int | None = None
) -> DataFrame:
    """Apply the inserts and updates of a :func:`change_log` computed against ``stored``.

    Passing the log's ``update_count`` can avoid shuffling the stored facts.
    """
    retained = _exclude_updated_facts(
        stored, changes.filter("action = 'updated'"), update_count
    )
    return retained.unionByName(
        changes.filter("action != 'unchanged'").selectExpr(*stored.columns)
    )


def _exclude_updated_facts(
    stored: DataFrame, updated: DataFrame, update_count: int | None
) -> DataFrame:
    """Return the stored facts that are not replaced by an update.

    Each update replaces exactly one fact, so if the key hashes match ``update_count`` stored rows,
    none of the matches is a false positive from a hash collision.
    """
    if update_count == 0:
        return stored
    # Full keys are much wider than hashes, but broadcasting a few avoids the collision check.
    if update_count is not None and update_count <= MAX_BROADCAST_ROWS // 20:
        return find_unmatched_rows(F.broadcast(updated), stored, FACT_KEY)
    if update_count is not None and update_count <= MAX_BROADCAST_ROWS:
        hashes = F.broadcast(updated.select(_key_hash().alias("_replaced")))
        is_replaced = _key_hash() == F.col("_replaced")
        if stored.join(hashes, is_replaced, "left_semi").count() == update_count:
            return stored.join(hashes, is_replaced, "left_anti")
    return find_unmatched_rows(updated, stored, FACT_KEY)


def _key_hash() -> Column:
    return F.xxhash64(*FACT_KEY)


def with_merge_action(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the merge ``action`` to each merged fact; ``retained`` if it is not in the change log."""
    actions = changes.selectExpr(*FACT_KEY, "action", "previous_period")
    return facts.join(actions, FACT_KEY, "left").selectExpr(
        *facts.columns,
        "coalesce(action, 'retained') AS action",
        "IF(action IS NULL, period, previous_period) AS previous_period",
    )


def union_with_load_order(loads: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Union the cleaned rows of named releases, adding ``release_name`` and ``load_order``."""
    return union_all(
        df.withColumns({"release_name": F.lit(name), "load_order": F.lit(load_order)})
        for load_order, (name, df) in enumerate(loads)
    )


def get_latest_facts(loads: Sequence[tuple[DataFrame, Set[int]]]) -> DataFrame:
    """Deduplicate cleaned releases by fact key, keeping the row from the latest release.

    Each load is paired with its outages' start months. The start time is part of the key, so only
    months that overlap a later load need a join; all other rows pass through without a shuffle.
    """
    parts = []
    for position, (df, months) in enumerate(loads, start=1):
        overlaps = [
            (later_df, months & later_months)
            for later_df, later_months in loads[position:]
            if months & later_months
        ]
        if not overlaps:
            parts.append(df)
            continue
        in_overlap = in_periods(
            "start_month",
            {month for _, shared_months in overlaps for month in shared_months},
        )
        later_keys = union_all(
            later_df.filter(in_overlap).selectExpr(*FACT_KEY)
            for later_df, _ in overlaps
        )
        parts += [
            df.filter(~in_overlap),
            find_unmatched_rows(later_keys, df.filter(in_overlap), FACT_KEY),
        ]
    return union_all(parts)
