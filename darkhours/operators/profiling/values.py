"""Profile categorical columns: value frequencies, exclusions, causes and municipality codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.domain import (
    is_excluded,
    is_valid_municipality,
    municipality_prefix,
)
from darkhours.functions.text import normalize_cause
from darkhours.operators.numbering import number_rows
from darkhours.operators.skew import join_lookup
from darkhours.operators.statistics import aggregate_with_quantiles
from darkhours.sources.scratch import materialize


def compute_value_frequencies(rows: DataFrame, *columns: str) -> DataFrame:
    """Compute the row count, percentage and rank of each value in ``columns`` in one scan.

    Values are cast to strings, and null counts as a value.
    """
    strings_df = rows.selectExpr(
        *(f"string({column}) AS {column}" for column in columns)
    )
    grouped = strings_df.unpivot([], list(columns), "field", "field_value").groupBy(
        "field", "field_value"
    )
    counts_df = materialize(
        grouped.agg(F.expr("count(*) AS row_count")), "value-counts"
    )
    totals_df = counts_df.groupBy("field").agg(F.expr("sum(row_count) AS total"))
    ranked_df = number_rows(
        counts_df, ["field"], [F.desc("row_count"), F.asc_nulls_last("field_value")]
    )
    return join_lookup(ranked_df, totals_df, ["field"]).selectExpr(
        "field", "place", "field_value", "row_count", "100 * row_count / total AS pct"
    )


def count_distinct_values(rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row per column, with its name as ``field`` and its distinct non-null count."""
    distinct_df = rows.select(*columns).distinct()
    counts_df = distinct_df.agg(
        *(F.count_distinct(column).alias(column) for column in columns)
    )
    return counts_df.unpivot([], list(columns), "field", "distinct_values")


def count_cause_spellings(rows: DataFrame) -> DataFrame:
    """Count rows per distinct cause and add its ``normalized`` form, computed once per spelling."""
    counts_df = (
        rows.filter("cause IS NOT NULL")
        .groupBy("cause")
        .agg(F.expr("count(*) AS row_count"))
    )
    return materialize(
        counts_df.withColumn("normalized", normalize_cause("cause")), "spellings"
    )


def profile_cause_normalization(rows: DataFrame) -> DataFrame:
    """Extend :func:`count_cause_spellings` with the number of ``spellings`` per normalized form."""
    causes_df = count_cause_spellings(rows)
    spelling_counts_df = causes_df.groupBy("normalized").agg(
        F.expr("count(*) AS spellings")
    )
    joined_df = join_lookup(causes_df, spelling_counts_df, ["normalized"])
    return joined_df.select("cause", "normalized", "row_count", "spellings")


def exclusion_profile(rows: DataFrame) -> DataFrame:
    """Return one row with excluded outage counts and quantiles of the per-unit exclusion rate."""
    unit_counts_df = rows.groupBy("unit_id").agg(
        F.expr("count(*) AS outages"),
        F.expr("count_if(exclusion_reason IS NULL) AS unrecorded"),
        F.count_if(is_excluded()).alias("excluded"),
    )
    return aggregate_with_quantiles(
        materialize(
            unit_counts_df.selectExpr("*", "excluded / outages AS rate"),
            "exclusion-rates",
        ),
        [],
        {
            "p50_rate": ("rate", 0.5),
            "p90_rate": ("rate", 0.9),
            "p99_rate": ("rate", 0.99),
        },
        F.expr("coalesce(sum(outages), 0) AS row_count"),
        F.expr("coalesce(sum(unrecorded), 0) AS null_reasons"),
        F.expr("coalesce(sum(excluded), 0) AS excluded_rows"),
        F.expr("100 * sum(excluded) / sum(outages) AS excluded_pct"),
    )


def municipality_profile(rows: DataFrame, worst: int = 10) -> DataFrame:
    """Summarize municipality codes in one row, listing utilities with the most malformed rows."""
    code_stats_df = (
        rows.groupBy("municipality")
        .count()
        .withColumns(
            {"valid": is_valid_municipality(), "prefix": municipality_prefix()}
        )
        .selectExpr(
            "count(municipality) AS codes",
            "count(DISTINCT prefix) AS prefixes",
            "count_if(valid) AS valid_codes",
            "count(DISTINCT IF(valid, prefix, NULL)) AS valid_prefixes",
            "coalesce(sum(count) FILTER (WHERE NOT valid), 0) AS malformed_rows",
            "coalesce(sum(count) FILTER (WHERE valid IS NULL), 0) AS null_rows",
        )
    )
    worst_utilities_df = (
        rows.filter(~is_valid_municipality())
        .groupBy("utility_id")
        .count()
        .orderBy(F.desc("count"), "utility_id")
        .limit(worst)
        .selectExpr(
            "sort_array(collect_list(struct(-count AS rank, utility_id, count)))"
        )
    )
    return code_stats_df.withColumn("worst", worst_utilities_df.scalar()).selectExpr(
        "* EXCEPT (worst)",
        "worst.utility_id AS worst_utility_ids",
        "worst.count AS worst_counts",
    )


def code_lengths(rows: DataFrame, code_col: str) -> DataFrame:
    """Compute the row count, minimum and maximum per numeric code length; nulls have length 0."""
    return rows.groupBy(
        F.expr(f"coalesce(length(string({code_col})), 0) AS digits")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.min(code_col).alias("min_code"),
        F.max(code_col).alias("max_code"),
    )
