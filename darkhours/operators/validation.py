"""Validation rules that a release must pass before it can modify any table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.errors import RejectedRelease
from darkhours.functions.domain import is_valid_municipality
from darkhours.functions.periods import period_from_timestamp
from darkhours.functions.times import has_start_and_end
from darkhours.operators.dimensions import with_state
from darkhours.sources.layouts import LEGACY
from darkhours.sources.releases import Release, Span

ROW_RULES = (
    "bad_time",
    "null_utility",
    "null_unit",
    "null_code",
    "null_affected",
    "bad_period",
    "unknown_state",
)
RULES = (*ROW_RULES, "shared_unit")


class ValidationStats(NamedTuple):
    """Statistics collected during the successful validation of a release."""

    rows_read: int
    span: Span


def count_release_violations(release: Release, state_prefixes: DataFrame) -> DataFrame:
    """Return one row per ``rule`` with its ``violations`` and whether the release is ``loadable``.

    ``bad_time`` counts rows with an unparseable timestamp; the other rules apply only to rows with
    both timestamps. ``shared_unit`` counts units assigned to multiple utilities; the rest count
    rows. Row counts are pre-aggregated per unit, so a single scan covers all rules.
    """
    count_exprs = [F.count_if(rule).alias(rule) for rule in ROW_RULES]
    unit_counts = (
        flag_row_violations(release, state_prefixes)
        .groupBy("unit_id")
        .agg(*count_exprs, _is_shared_unit())
    )
    totals = unit_counts.agg(*map(_sum_counter, RULES))
    summary = totals.withColumn("loadable", F.expr(f"{' + '.join(RULES)} = 0"))
    unpivoted = summary.unpivot("loadable", RULES, "rule", "violations")
    return unpivoted.select("rule", "violations", "loadable")


def require_loadable(release: Release, state_prefixes: DataFrame) -> ValidationStats:
    """Raise :class:`~darkhours.errors.RejectedRelease` if the release fails validation.

    It must pass the rules of :func:`count_release_violations`, and each of its files must have every
    required column in a type that can be cast losslessly. All checks run in a single scan.
    """
    release.require_uniform_files()
    check_names = [*ROW_RULES, *release.layout.misfits(release.as_published)]
    start_month = F.when(has_start_and_end(), period_from_timestamp("started_at"))
    flagged_rows = flag_row_violations(release, state_prefixes)
    month_cols = ["start_month", "period"]
    groups = flagged_rows.withColumn("start_month", start_month).groupingSets(
        [["unit_id"], month_cols], "unit_id", *month_cols
    )
    count_exprs = [F.count_if(name).alias(name) for name in check_names]
    group_counts = groups.agg(
        F.grouping("unit_id").alias("by_month"),
        F.count("*").alias("size"),
        *count_exprs,
        _is_shared_unit(),
    )
    counter_cols = [*check_names, "shared_unit", "size"]
    subtotals = group_counts.groupBy("by_month", *month_cols).agg(
        *map(_sum_counter, counter_cols)
    )
    subtotals = release.collect_month_pairs(subtotals)

    totals = {
        name: sum(row[name] for row in subtotals if not row.by_month)
        for name in counter_cols
    }
    violations = {rule: totals[rule] for rule in RULES if totals[rule]}
    schema_errors = release.layout.damage(release.as_published, totals)
    if violations or schema_errors:
        raise RejectedRelease(release.name, violations, schema_errors)
    month_counts = [row for row in subtotals if row.start_month is not None]
    return ValidationStats(
        totals["size"], Span({(r.start_month, r.period): r.size for r in month_counts})
    )


def require_valid_columns(release: Release) -> None:
    """Run the schema checks of :func:`require_loadable`, scanning only columns whose type changed."""
    release.require_uniform_files()
    source_df = release.as_published
    layout = release.layout
    count_exprs = [
        F.count_if(condition).alias(name)
        for name, condition in layout.misfits(source_df).items()
    ]
    lossy_cast_counts = (
        source_df.agg(*count_exprs).first().asDict() if count_exprs else {}
    )
    if schema_errors := layout.damage(source_df, lossy_cast_counts):
        raise RejectedRelease(release.name, {}, schema_errors)


def _build_violation_conditions() -> dict[str, Column]:
    has_timestamps = has_start_and_end()
    return {
        "bad_time": F.expr(
            "(has_start AND started_at IS NULL) OR (has_end AND ended_at IS NULL)"
        ),
        "null_utility": has_timestamps & F.isnull("utility_id"),
        "null_unit": has_timestamps & F.isnull("unit_id"),
        "null_code": has_timestamps & F.isnull("outage_code"),
        "null_affected": has_timestamps & F.isnull("affected"),
        "bad_period": has_timestamps & F.isnull("period"),
        "unknown_state": has_timestamps & is_valid_municipality() & F.isnull("state"),
    }


def _is_shared_unit() -> Column:
    return F.expr("bigint(min(owner) != max(owner)) AS shared_unit")


def _sum_counter(counter: str) -> Column:
    return F.expr(f"coalesce(sum({counter}), 0) AS {counter}")


def flag_row_violations(
    release: Release, state_prefixes: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Return typed rows with their claimed ``owner`` and a flag per row rule and lossy cast."""
    source_df = release.as_published
    timestamp_flags = {
        flag: (
            F.isnotnull(field)
            if (field, "string") in source_df.dtypes
            else F.lit(False)
        )
        for flag, field in (("has_start", "started_at"), ("has_end", "ended_at"))
    }
    flagged_df = source_df.withColumns(
        timestamp_flags | release.layout.misfits(source_df) | extra_cols
    )
    owner = F.when(has_start_and_end() & F.isnotnull("unit_id"), F.col("utility_id"))
    conformed_df = release.layout.conform(flagged_df).withColumn("owner", owner)
    if release.layout is LEGACY:
        enriched_df = conformed_df.selectExpr(
            "*", "bigint(NULL) AS municipality", "string(NULL) AS state"
        )
    else:
        enriched_df = with_state(conformed_df, state_prefixes)
    return enriched_df.withColumns(_build_violation_conditions())


def count_ownership_claims(df: DataFrame) -> DataFrame:
    """Count the rows with both timestamps for each non-null (unit, utility) pair."""
    claims = df.filter(
        has_start_and_end() & F.expr("unit_id IS NOT NULL AND utility_id IS NOT NULL")
    )
    return claims.groupBy("unit_id", "utility_id").agg(F.expr("count(*) AS row_count"))


def find_ownership_conflicts(claims: DataFrame, *group_cols: str) -> DataFrame:
    """Return the units in :func:`count_ownership_claims` with multiple utilities within a group."""
    owners = claims.groupBy(*group_cols, "unit_id").agg(
        F.expr("sort_array(collect_set(utility_id)) AS utility_ids"),
        F.expr("sum(row_count) AS row_count"),
    )
    return owners.filter("size(utility_ids) > 1")
