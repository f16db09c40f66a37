"""Clean a release's rows into uniquely keyed facts, and count the rows affected by each rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darkhours.functions.domain import is_excluded, is_valid_municipality
from darkhours.functions.periods import period_from_timestamp
from darkhours.functions.times import clock_minutes, elapsed_minutes, has_start_and_end
from darkhours.operators.numbering import deduplicate_by_key, number_rows
from darkhours.operators.skew import GroupSizes
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.schemas import (
    FACTS_SCHEMA,
    OUTAGE_KEY,
    STAGE_KEY,
    UNIT_MONTH_KEY,
    column_names,
)
from darkhours.sources.clustering import FILE_NUMBER_COLUMN
from darkhours.sources.layouts import CAUSE_LEVELS, LEGACY, NEW
from darkhours.sources.releases import Release

FACT_COLUMNS = column_names(FACTS_SCHEMA)

# The fact columns, plus those needed to build the dimensions and data quality counters.
CLEANED_COLUMNS = [
    *FACT_COLUMNS,
    "active",
    "unit_name",
    "utility_code",
    "utility_name",
    "null_feeder",
    "bad_municipality",
]

KEPT_ROW_COUNTERS = ("kept", "null_feeder", "bad_municipality", "long_duration")

_STAGE_ORDER = ("ended_at", "affected", "active", "outage_type", "cause")


def clean(
    release: Release, cutoff: int | None = None, sizes: GroupSizes | None = None
) -> DataFrame:
    """Return the release's dated rows up to the ``cutoff`` period, one per fact key.

    Zero, negative and very long durations are kept, and text is never trimmed or normalized. For a
    legacy release, pass the result of :func:`stage_sizes` as ``sizes`` if already computed.
    """
    if release.layout is NEW:
        return build_new_layout_facts(
            deduplicate_outages(release.rows.filter(is_loadable(cutoff)))
        )
    # A dated legacy row always has a period, so without a cutoff there is no need to compute it.
    loadable = release.rows.filter(
        has_start_and_end() if cutoff is None else is_loadable(cutoff)
    )
    return build_legacy_facts(loadable, sizes)


def is_loadable(cutoff: int | None = None) -> Column:
    """Check that a row has start and end times and a valid period no later than the cutoff."""
    period_filter = (
        "period IS NOT NULL" if cutoff is None else f"period <= {int(cutoff)}"
    )
    return has_start_and_end() & F.expr(period_filter)


def stage_sizes(df: DataFrame) -> GroupSizes:
    """Compute bounds on the number of stages per outage in legacy rows."""
    # A hot key implies a hot start time, and one column is much cheaper to scan than five.
    return GroupSizes.of(df.filter("started_at IS NOT NULL"), ["started_at"])


def build_legacy_facts(df: DataFrame, sizes: GroupSizes | None = None) -> DataFrame:
    """Build legacy facts. Rows sharing a key are outage stages, kept and numbered by ``seq``."""
    order = list(map(F.asc_nulls_last, _STAGE_ORDER))
    sizes = sizes or stage_sizes(df)
    return _conform_legacy_stages(
        number_rows(_with_default_feeder(df), STAGE_KEY, order, "seq", sizes)
    )


def number_within_files(dealt: DataFrame) -> DataFrame:
    """Recompute ``seq`` for :func:`build_legacy_facts` output partitioned into files by stage key.

    The values are identical, but Spark can prune the original numbering and its shuffle. This
    window needs no shuffle, and uses the sort already required to write the files.
    """
    partition_columns = dict.fromkeys(
        ["period", "unit_id", *STAGE_KEY, FILE_NUMBER_COLUMN]
    )
    window = Window.partitionBy(*partition_columns).orderBy(
        *map(F.asc_nulls_last, _STAGE_ORDER)
    )
    return _conform_legacy_stages(dealt.withColumn("seq", F.row_number().over(window)))


def _conform_legacy_stages(stages: DataFrame) -> DataFrame:
    null_string = F.expr("string(NULL)")
    return _to_cleaned_schema(
        stages,
        layout=F.lit(LEGACY.name),
        seq=F.expr("int(seq)"),
        municipality=F.expr("bigint(NULL)"),
        exclusion_reason=null_string,
        event_code=null_string,
        occurrence_code=null_string,
    )


def deduplicate_outages(df: DataFrame) -> DataFrame:
    """Deduplicate resubmitted new-layout outages by outage key."""
    return deduplicate_by_key(df, OUTAGE_KEY, deduplication_order(df.columns))


def deduplication_order(columns: Sequence[str]) -> list[Column]:
    """Return the sort order for an outage's duplicates, preferred record first.

    End times with seconds rank above those truncated to the minute, then the latest end ranks first.
    All other ``columns`` act as tiebreakers, so the result is independent of input order.
    """
    end_time_order = [F.expr("second(ended_at) = 0"), F.desc("ended_at")]
    used_columns = {*OUTAGE_KEY, "ended_at"}
    return [
        *end_time_order,
        *(F.asc_nulls_last(name) for name in columns if name not in used_columns),
    ]


def build_new_layout_facts(deduplicated: DataFrame, *extra_columns: str) -> DataFrame:
    """Build facts from :func:`deduplicate_outages` output, passing ``extra_columns`` through."""
    return _to_cleaned_schema(
        _with_default_feeder(deduplicated),
        *extra_columns,
        layout=F.lit(NEW.name),
        seq=F.lit(1),
        cause=F.concat_ws(" - ", *CAUSE_LEVELS),
    )


def _with_default_feeder(df: DataFrame) -> DataFrame:
    """Flag null feeders and replace them with an empty string so they can be part of a key."""
    return df.withColumns(
        {"feeder": F.expr("coalesce(feeder, '')"), "null_feeder": F.isnull("feeder")}
    )


def _to_cleaned_schema(
    df: DataFrame, *extra_columns: str, **layout_columns: Column
) -> DataFrame:
    is_valid = is_valid_municipality()
    derived_columns = {
        "minutes": elapsed_minutes(),
        "excluded": is_excluded(),
        "start_month": period_from_timestamp("started_at"),
        "municipality": F.when(is_valid, F.col("municipality")),
        "bad_municipality": ~is_valid,
    }
    return (
        df.withColumns(layout_columns)
        .withColumns(derived_columns)
        .selectExpr(*CLEANED_COLUMNS, *extra_columns)
    )


def _kept_row_aggregates(rules: Rules) -> list[Column]:
    return [
        F.expr("count(*) AS kept"),
        F.expr("count_if(null_feeder) AS null_feeder"),
        F.expr("count_if(bad_municipality) AS bad_municipality"),
        F.count_if(clock_minutes() > rules.long_outage_minutes).alias("long_duration"),
    ]


def digest(cleaned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate :data:`KEPT_ROW_COUNTERS` by period and unit, utility and municipality attributes.

    These values repeat across outages, so the result is about as small as the unit-month table, and
    all dimensions can be built from it without rescanning the release.
    """
    name_columns = ("unit_name", "utility_code", "utility_name")
    grouped = cleaned.groupBy(
        *UNIT_MONTH_KEY, "utility_id", *name_columns, "active", "municipality"
    )
    return grouped.agg(*_kept_row_aggregates(rules))


def cleaning_counters(
    raw: DataFrame,
    cleaned: DataFrame,
    cutoff: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row of counts reconciling a release's ``raw`` rows with its :func:`clean` output.

    ``rows_read = undated + past_cutoff + duplicates + kept``. The other counters describe kept
    rows that were repaired or look suspicious.
    """
    input_counts = raw.agg(
        F.expr("count(*) AS rows_read"),
        F.count_if(has_start_and_end()).alias("dated"),
        F.count_if(is_loadable(cutoff)).alias("loadable"),
    )
    output_counts = cleaned.agg(*_kept_row_aggregates(rules))
    return input_counts.unionByName(output_counts, allowMissingColumns=True).selectExpr(
        "max(rows_read) AS rows_read",
        "max(rows_read) - max(dated) AS undated",
        "max(dated) - max(loadable) AS past_cutoff",
        "max(loadable) - max(kept) AS duplicates",
        *(f"max({counter}) AS {counter}" for counter in output_counts.columns),
    )
