"""Column expressions for per-row array operations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every reference inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def record(**fields: Column) -> Column:
    """Build a struct from named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def characters(text: Column) -> Column:
    """Split text into an array of strings, one per code point."""
    return F.when(text != "", F.split(text, "")).otherwise(F.array())


def running_totals(values: Column) -> Column:
    """Return the prefix sums ``[0, v0, v0 + v1, ...]`` of an int array.

    Appending copies an array, so the sums are built in blocks to keep long arrays cheap.
    """

    def append_sum(sums: Column, value: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + value))

    def compute_prefix_sums(array: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            carry = F.slice(F.element_at(blocks, -1), -1, 1)
            sums = F.aggregate(F.slice(array, start, _BLOCK_SIZE), carry, append_sum)
            return F.concat(blocks, F.array(F.slice(sums, 2, _BLOCK_SIZE)))

        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        initial_blocks = F.array(F.array(F.lit(0))).cast("array<array<int>>")
        return F.flatten(F.aggregate(block_starts, initial_blocks, append_block))

    return let(values, compute_prefix_sums)
