"""Detect groups that are too large for a single task, and join on skewed keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.sources.scratch import materialize

LARGE_GROUP_SETTING = "spark.darkhours.largeGroupRows"
DEFAULT_LARGE_GROUP_ROWS = 100_000

# Library-wide broadcast limit. Assumes narrow rows, about 100 MB in total as a hash table.
MAX_BROADCAST_ROWS = 2_000_000

_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class GroupSizes:
    """Row counts per hash bucket of a key, each an upper bound on that bucket's group sizes."""

    measured: DataFrame
    key_hash: str
    counts: Mapping[int, int]
    limit: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], at_most: int | None = None
    ) -> "GroupSizes":
        """Count rows per hash bucket in one pass.

        Each task emits at most 4,096 counts, regardless of key cardinality. The pass is skipped if
        ``at_most``, a known upper bound on group size, is within the large-group limit.
        """
        setting = df.sparkSession.conf.get(
            LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS)
        )
        limit = max(int(setting), 1)
        key_hash = f"xxhash64({', '.join(keys) or 'NULL'})"
        if at_most is not None and at_most <= limit:
            return cls(df, key_hash, {}, limit)
        counts = df.groupBy(F.expr(f"pmod({key_hash}, {_NUM_BUCKETS})")).count()
        return cls(df, key_hash, dict(counts.collect()), limit)

    @property
    def total(self) -> int:
        """Total number of rows counted."""
        return sum(self.counts.values())

    def is_large(self) -> Column | None:
        """Return a predicate matching buckets with more than ``limit`` rows, or None if none exist.

        It matches every large group, but also any small group that shares such a bucket.
        """
        large_buckets = [
            str(bucket) for bucket, count in self.counts.items() if count > self.limit
        ]
        predicate = (
            f"pmod({self.key_hash}, {_NUM_BUCKETS}) IN ({', '.join(large_buckets)})"
        )
        return F.expr(predicate) if large_buckets else None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into regular groups and groups above ``limit`` rows (None if none exist).

        Keys in oversized buckets are counted exactly, so the limit holds at any table size and no
        small group is classified as large.
        """
        if (is_candidate := self.is_large()) is None:
            return df, None
        grouped = self.measured.filter(is_candidate).groupBy(
            F.expr(f"{self.key_hash} AS _hot")
        )
        hot_keys = materialize(
            grouped.count().filter(f"count > {self.limit}").drop("count"), "hot-keys"
        )
        if hot_keys.isEmpty():
            return df, None
        is_hot = F.expr(f"{self.key_hash} = _hot")
        return df.join(hot_keys, is_hot, "left_anti"), df.join(
            hot_keys, is_hot, "left_semi"
        )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table with one row per key.

    One key may account for a third of ``df``. Spark broadcasts the lookup if it is small at
    runtime, and otherwise splits hot keys across tasks. That skew join optimization applies only
    when both sides come directly from a shuffle and nothing else relies on their partitioning,
    which excludes the common case of an aggregate joined back to its input. Adding a hash to the
    join keys forces dedicated shuffles for the join. Key types must match on both sides.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
