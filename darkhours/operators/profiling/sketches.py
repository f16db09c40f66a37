"""Single-pass approximate statistics for releases too large to sort or deduplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.times import clock_minutes, has_start_and_end
from darkhours.operators.profiling.keys import NamedKeys

KEY_SKETCHES_SCHEMA = (
    "release_name string, entity string, row_count bigint, sketch binary"
)

# 2^14 registers: 8 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def duration_quantiles(rows: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate outage duration quantiles per utility and overall (``all``).

    Each estimate is an observed duration with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles_df = (
        rows.filter(has_start_and_end())
        .rollup("utility_id")
        .agg(
            F.expr("IF(grouping(utility_id) = 1, 'all', string(utility_id)) AS scope"),
            F.expr("count(*) AS row_count"),
            F.percentile_approx(clock_minutes(), [0.5, 0.95, 0.99], accuracy).alias(
                "minutes"
            ),
        )
    )
    return quantiles_df.selectExpr(
        "scope",
        "row_count",
        "double(minutes[0]) AS p50_minutes",
        "double(minutes[1]) AS p95_minutes",
        "double(minutes[2]) AS p99_minutes",
    )


def key_sketches(rows: DataFrame, entity_keys: NamedKeys) -> DataFrame:
    """Build a HyperLogLog sketch of each entity's keys, including keys that contain nulls."""
    sketch_exprs = []
    for entity, key in entity_keys.items():
        # Spark's hash skips nulls, so also hash a null indicator for each column.
        hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in key)
        sketch_exprs.append(
            f"hll_sketch_agg(xxhash64({hash_inputs}), {_REGISTER_BITS}) AS {entity}"
        )
    summary_df = rows.selectExpr("count(*) AS row_count", *sketch_exprs)
    return summary_df.unpivot("row_count", list(entity_keys), "entity", "sketch")


def estimate_key_cardinality(sketches_df: DataFrame) -> DataFrame:
    """Estimate each entity's distinct keys from sketches, per release and overall (``all``)."""
    scoped_df = sketches_df.withColumn(
        "scope", F.expr("explode(array(release_name, 'all'))")
    )
    return scoped_df.groupBy("scope", "entity").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_keys"),
    )
