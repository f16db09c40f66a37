"""Helpers for sorted arrays, such as a unit's monthly time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_quantile(array_col: str, quantile: float) -> Column:
    """Return the exact, linearly interpolated quantile of an ascending array, or null if empty."""
    position = f"(double({quantile}) * (size({array_col}) - 1))"
    lower = f"get({array_col}, int(floor({position})))"
    upper = f"get({array_col}, int(ceil({position})))"
    return F.expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")


def with_count_below(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, max_size: int
) -> DataFrame:
    """Add the int column ``output_col``, counting elements of an ascending array below ``value``.

    Uses a binary search unrolled into one projection per step, so it stays in whole-stage codegen.
    """
    count = F.col(output_col)
    df = df.withColumns({output_col: F.lit(0), "_sought": value})
    for power in reversed(range(max_size.bit_length())):
        is_below = F.get(sorted_array, count + (2**power - 1)) < F.col("_sought")
        df = df.withColumn(
            output_col, F.when(is_below, count + 2**power).otherwise(count)
        )
    return df.drop("_sought")


def collect_ordered_list(entry: Column, by: str) -> Column:
    """Aggregate a group's non-null entries into an array ordered by the unique column ``by``."""
    keyed_entry = F.when(entry.isNotNull(), F.struct(by, entry.alias("entry")))
    return F.sort_array(F.collect_list(keyed_entry))["entry"]
