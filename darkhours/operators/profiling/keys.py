"""Profile candidate keys, duplicate rows and key overlap between releases.

All key comparisons are null-safe: keys containing nulls are included, and null equals only null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.operators.skew import join_lookup
from darkhours.sources.frames import create_local_df, union_all

NamedKeys = Mapping[str, Sequence[str]]


def _get_key_columns(keys: NamedKeys) -> list[str]:
    return list(dict.fromkeys(column for key in keys.values() for column in key))


def _aggregate_per_key(
    rows: DataFrame, keys: NamedKeys, *aggregates: Column
) -> DataFrame:
    """Aggregate by several keys in one scan; ``key_name`` identifies each row's grouping set."""
    columns = _get_key_columns(keys)
    names_by_id = {}
    for name, key in keys.items():
        grouping_bits = "".join("0" if column in key else "1" for column in columns)
        names_by_id[int(grouping_bits, 2)] = name
    cases = " ".join(
        f"WHEN {grouping_id} THEN '{name}'" for grouping_id, name in names_by_id.items()
    )
    grouped = rows.groupingSets([list(key) for key in keys.values()], *columns)
    return grouped.agg(
        F.expr(f"CASE grouping_id() {cases} END AS key_name"), *aggregates
    )


def profile_candidate_keys(rows: DataFrame, candidates: NamedKeys) -> DataFrame:
    """Compute the cardinality and rows-per-value statistics of each candidate key.

    For an empty table, every key is reported as unique, with a null mean and maximum.
    """
    key_counts_df = _aggregate_per_key(rows, candidates, F.expr("count(*) AS size"))
    records = [{"key_name": name} for name in candidates]
    candidates_df = create_local_df(rows.sparkSession, records, "key_name string")
    combined_df = key_counts_df.unionByName(candidates_df, allowMissingColumns=True)
    return combined_df.groupBy(F.expr("key_name AS candidate")).agg(
        F.expr("coalesce(sum(size), 0) AS row_count"),
        F.expr("count(size) AS distinct_keys"),
        F.expr("count_if(size = 1) AS single_row_keys"),
        F.expr("try_divide(sum(size), count(size)) AS mean_rows"),
        F.expr("max(size) AS max_rows"),
        F.expr("count_if(size > 1) = 0 AS is_unique"),
    )


def compute_key_overlap(
    releases: Mapping[str, DataFrame],
    pairs: Sequence[tuple[str, str]],
    entity_keys: NamedKeys,
) -> DataFrame:
    """Count the keys in both releases and in only one, for each release pair and entity.

    Each release is scanned once, however many pairs include it. Each key is reduced to a bitmask
    of the releases that contain it, and the overlaps are derived from the counts per bitmask.
    """
    bit_index = {name: position for position, name in enumerate(releases)}
    tagged_df = union_all(
        rows.selectExpr(
            *_get_key_columns(entity_keys),
            f"shiftleft(1L, {bit_index[name]}) AS holders",
        )
        for name, rows in releases.items()
    )
    bitmasks_df = _aggregate_per_key(
        tagged_df, entity_keys, F.expr("bit_or(holders) AS holders")
    )
    comparisons = [
        F.struct(
            F.lit(old).alias("old_release"),
            F.lit(new).alias("new_release"),
            F.expr(f"bit_get(holders, {bit_index[old]}) AS in_old"),
            F.expr(f"bit_get(holders, {bit_index[new]}) AS in_new"),
        )
        for old, new in pairs
    ]
    return (
        bitmasks_df.groupBy(F.expr("key_name AS entity"), "holders")
        .count()
        .select("entity", "count", F.inline(F.array(*comparisons)))
        .groupBy("old_release", "new_release", "entity")
        .agg(
            F.expr("sum(count * in_old) AS old_keys"),
            F.expr("sum(count * in_new) AS new_keys"),
            F.expr("sum(count * in_old * in_new) AS in_both"),
        )
        .selectExpr(
            "*", "old_keys - in_both AS only_old", "new_keys - in_both AS only_new"
        )
    )


def find_duplicate_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, with the key's row count as ``copies``.

    Aggregating and joining back, unlike a window function, lets Spark split a skewed key.
    """
    dup_keys_df = (
        rows.groupBy(*key).agg(F.expr("count(*) AS copies")).filter("copies > 1")
    )
    join_key = F.struct(*key).alias("_key")
    duplicates_df = join_lookup(
        rows.select("*", join_key), dup_keys_df.select(join_key, "copies"), ["_key"]
    )
    return duplicates_df.drop("_key")


def duplicate_profile(rows: DataFrame, key: Sequence[str], by: str) -> DataFrame:
    """Summarize duplicate keys and their end-time precision per value of the key column ``by``."""
    key_counts_df = rows.groupBy(*key).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(second(ended_at) = 0) AS whole_minute_ends"),
        F.expr("count_if(second(ended_at) != 0) AS precise_ends"),
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("row_count", "whole_minute_ends", "precise_ends")
    )
    return (
        key_counts_df.filter("row_count > 1")
        .groupBy(by)
        .agg(F.expr("count(*) AS repeated_keys"), *sums)
    )
