"""Skew-aware row numbering per group that never sorts a hot group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darkhours.functions.arrays import with_count_below
from darkhours.operators.skew import MAX_BROADCAST_ROWS, GroupSizes
from darkhours.sources.files import count_stored_rows
from darkhours.sources.scratch import materialize

Ordering = Sequence[Column | str]

WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# The target range bucket size is the large-group threshold divided by this value.
_PARTITIONS_PER_LARGE_GROUP = 4


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    output_col: str = "place",
    group_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group, by ``order``, as bigint ``output_col``.

    Regular groups use a window function. Hot groups, if any, are sorted across multiple tasks.
    Pass ``group_sizes`` to reuse sizes already computed for this grouping or a coarser one.
    """
    regular_df, hot_df = (group_sizes or GroupSizes.of(df, keys)).split(df)
    numbered_df = regular_df.withColumn(
        output_col, _row_number(keys, order).cast("bigint")
    )
    if hot_df is None:
        return numbered_df
    return numbered_df.unionByName(
        _number_rows_by_range_partition(hot_df, keys, order, output_col)
    )


def rank_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str = "place"
) -> DataFrame:
    """Number rows like :func:`number_rows`, for read-only callers.

    ``order`` must be ascending and have no ties. If there are large groups, rows are split into
    range buckets whose boundaries are sampled by hashing the sort key. The sample is deterministic
    across task runs, so nothing needs to be materialized.
    """
    sizes = GroupSizes.of(df, keys)
    if sizes.is_large() is None:
        return df.withColumn(
            output_col, _row_number(keys, list(map(F.expr, order))).cast("bigint")
        )

    keyed_df = df.withColumn("_order", F.expr(f"struct({', '.join([*keys, *order])})"))
    bucket_size = max(
        sizes.limit // _PARTITIONS_PER_LARGE_GROUP, sizes.total // MAX_BROADCAST_ROWS, 1
    )
    sample_df = keyed_df.filter(F.pmod(F.xxhash64("_order"), bucket_size) == 0).select(
        "_order"
    )
    bounds = sample_df.agg(F.sort_array(F.collect_list("_order"))).scalar()
    bucketed_df = with_count_below(
        keyed_df, "_slice", bounds, F.col("_order"), sample_df.count()
    )
    bucketed_df = bucketed_df.withColumn("_piece", F.struct(*keys, "_slice"))

    window = Window.partitionBy(*(f"_piece.{key}" for key in keys)).orderBy(
        "_piece._slice"
    )
    offset = F.sum("count").over(window) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("_piece").count().select("_piece", offset.alias("_shift"))
    )
    row_number = _row_number(["_piece"], ["_order"]) + F.col("_shift")
    return bucketed_df.join(offsets_df, "_piece").select(
        *df.columns, row_number.alias(output_col)
    )


def can_use_window_group_limit(df: DataFrame, n: int) -> bool:
    """Return whether Spark can limit each group to ``n`` rows per task before the shuffle."""
    return n <= int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_SETTING))


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the int column ``output_col``.

    For small ``n``, Spark limits each group within each task before the shuffle, so hot groups
    need no skew handling.
    """
    if can_use_window_group_limit(df, n):
        return df.withColumn(output_col, _row_number(keys, order)).filter(
            f"{output_col} <= {n}"
        )
    top_df = number_rows(df, keys, order, output_col).filter(f"{output_col} <= {n}")
    return top_df.withColumn(output_col, F.col(output_col).cast("int"))


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order: Ordering
) -> DataFrame:
    """Return the first row of each group."""
    return get_top_n_per_group(df, keys, order, 1, "_place").drop("_place")


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    max_keys: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Deduplicate like :func:`get_first_per_group`, optimized for wide rows with few duplicates.

    Only key hashes are shuffled to find duplicates. Up to ``max_keys`` duplicate hashes are
    broadcast, so the remaining rows are not shuffled and their ``order`` columns need not be read.
    Above that limit, all rows are ranked once and materialized. Either way, the result is cheap to
    reread. A hash collision only causes unnecessary ranking.
    """
    hashed_df = df.withColumn("_key", F.xxhash64(*keys))
    dup_keys_df = materialize(
        hashed_df.groupBy("_key").count().filter("count > 1"), "repeated-keys"
    )
    if count_stored_rows(dup_keys_df) > max_keys:
        return materialize(get_first_per_group(df, keys, order), "first-rows")
    unique_df = hashed_df.join(F.broadcast(dup_keys_df), "_key", "left_anti")
    duplicates_df = hashed_df.join(F.broadcast(dup_keys_df), "_key", "left_semi")
    deduplicated_df = materialize(
        get_first_per_group(duplicates_df, keys, order), "best-repeats"
    )
    return unique_df.unionByName(deduplicated_df).drop("_key")


def _row_number(keys: Sequence[str], order: Ordering) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def _number_rows_by_range_partition(
    df: DataFrame, keys: Sequence[str], order: Ordering, output_col: str
) -> DataFrame:
    """Number rows within each range partition, offset by the group's rows in earlier partitions.

    Ties are broken by source partition, so even large numbers of identical rows are distributed.
    Range bounds come from a sample, so the sorted rows are materialized before they are counted.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *keys, *order, "_origin"
    )
    indexed_df = sorted_df.withColumns(
        {"_slice": F.spark_partition_id(), "_position": F.monotonically_increasing_id()}
    )
    bucketed_df = materialize(indexed_df, "hot-groups").withColumn(
        "_piece", F.struct(*keys, "_slice")
    )

    bucket_stats_df = bucketed_df.groupBy("_piece").agg(
        F.expr("count(*) AS size"), F.expr("max(_position) AS last_position")
    )
    window = Window.partitionBy(*(f"_piece.{key}" for key in keys)).orderBy(
        "_piece._slice"
    )
    offset = F.sum("size").over(window) - F.col("last_position")
    joined_df = bucketed_df.join(
        bucket_stats_df.select("_piece", offset.alias("_shift")), "_piece"
    )
    return joined_df.select(*df.columns, F.expr("_position + _shift").alias(output_col))
