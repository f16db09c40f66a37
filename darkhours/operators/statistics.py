"""Exact quantiles and modes for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.functions.arrays import sorted_quantile
from darkhours.operators.skew import MAX_BROADCAST_ROWS, GroupSizes, join_lookup
from darkhours.sources.scratch import materialize

Quantiles = Mapping[str, tuple[str, float]]

# The sketch that brackets a quantile has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000

# Each refinement pass splits a bracket into this many equal-frequency bins and keeps at most five.
_BRACKET_BINS = 1000

# Brackets for up to this many large groups are inlined in the query plan instead of materialized.
_MAX_INLINE_BRACKETS = 50_000


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Quantiles,
    *aggregates: Column,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` and exact, linearly interpolated quantiles.

    ``quantiles`` maps each output name to an input column and a fraction; nulls are ignored.
    Pass ``sizes`` to reuse previously computed group sizes.

    Small groups are sorted in full. For a large group, a sketch first finds a bracket: lower and
    upper bounds guaranteed to enclose the quantile, covering about 1 in 2,500 values. Further
    passes narrow the bracket to the size of a small group. Only values inside the bracket are then
    shuffled and sorted; the rest are counted map-side.
    """
    sizes = sizes or GroupSizes.of(df, keys)
    if sizes.is_large() is not None:
        df = _with_brackets(df, keys, quantiles, sizes)
        quantile_exprs = [
            _bracketed_quantile(name, *spec) for name, spec in quantiles.items()
        ]
    else:
        # Every value must be shuffled anyway, so map-side aggregation would only add overhead.
        df = df.repartition(*keys) if keys else df
        quantile_exprs = [
            sorted_quantile(f"sort_array(collect_list({column}))", fraction).alias(name)
            for name, (column, fraction) in quantiles.items()
        ]
    return df.groupBy(*keys).agg(*aggregates, *quantile_exprs)


def _with_brackets(
    df: DataFrame, keys: Sequence[str], quantiles: Quantiles, sizes: GroupSizes
) -> DataFrame:
    """Add a ``_brackets`` struct of lower and upper bounds per quantile; null for small groups."""
    # The margin covers the sketch error and both neighbours of an interpolated rank.
    margin = 2 / _SKETCH_ACCURACY + 2 / sizes.limit
    bounds = []
    for name, (column, fraction) in quantiles.items():
        fractions = [max(fraction - margin, 0.0), min(fraction + margin, 1.0)]
        approx_bounds = F.percentile_approx(column, fractions, _SKETCH_ACCURACY)
        bounds.append(F.when(F.count(column) > sizes.limit, approx_bounds).alias(name))
    large_groups = df.filter(sizes.is_large())
    brackets = _build_bracket_table(large_groups, keys, bounds, sizes)

    max_bracket_rows = 3 * margin * max(sizes.counts.values())
    while max_bracket_rows > sizes.limit:
        bounds = [_refine_bounds(name, *spec) for name, spec in quantiles.items()]
        brackets = _build_bracket_table(
            _attach_brackets(large_groups, keys, brackets, sizes), keys, bounds, sizes
        )
        max_bracket_rows *= 5 / _BRACKET_BINS
    return _attach_brackets(df, keys, brackets, sizes)


def _build_bracket_table(
    df: DataFrame, keys: Sequence[str], bounds: Sequence[Column], sizes: GroupSizes
) -> DataFrame:
    """Evaluate each large group's ``_brackets`` only once, since sketches depend on row order."""
    groups = df.groupBy(*keys).agg(
        F.struct(*bounds).alias("_brackets"), F.expr("count(*) AS _size")
    )
    brackets = groups.filter(f"_size > {sizes.limit}").drop("_size")
    if sizes.total // sizes.limit > _MAX_INLINE_BRACKETS:
        return materialize(brackets, "brackets")
    return df.sparkSession.createDataFrame(brackets.toArrow(), brackets.schema)


def _attach_brackets(
    df: DataFrame, keys: Sequence[str], brackets: DataFrame, sizes: GroupSizes
) -> DataFrame:
    if not keys:
        return df.withColumn("_brackets", brackets.scalar())
    # Struct equality is null-safe, so a large group with a null key still joins to its bracket.
    join_key = F.struct(*keys).alias("_group")
    df = df.select("*", join_key)
    brackets = brackets.select(join_key, "_brackets")
    if sizes.total // sizes.limit <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(brackets), "_group", "left")
    return join_lookup(df, brackets, ["_group"], "left")


class _QuantileBracket:
    """SQL fragments for one quantile's bracket. A null bound leaves that side unbounded."""

    def __init__(self, name: str, value: str, fraction: float):
        low = f"_brackets.{name}[0]"
        high = f"_brackets.{name}[1]"
        self.inside = f"IF({value} <= {low} OR {value} >= {high}, NULL, {value})"
        self.low = f"max({low})"
        self.high = f"max({high})"
        self.below = f"count_if({value} <= {low})"
        self.position = f"(double({fraction}) * (count({value}) - 1))"


def _refine_bounds(name: str, value: str, fraction: float) -> Column:
    """Build an aggregate that narrows a bracket to the quantile's bins plus one on each side."""
    bracket = _QuantileBracket(name, value, fraction)
    fractions = ", ".join(
        f"{step / _BRACKET_BINS}D" for step in range(_BRACKET_BINS + 1)
    )
    bin_edges = (
        f"percentile_approx({bracket.inside}, array({fractions}), {_SKETCH_ACCURACY})"
    )
    first_bin, last_bin = (
        f"try_divide({rank} - {bracket.below}, count({bracket.inside})) * {_BRACKET_BINS}"
        for rank in (f"floor({bracket.position})", f"ceil({bracket.position}) + 1")
    )
    low = f"get({bin_edges}, try_cast(least(floor({first_bin}) - 1, {_BRACKET_BINS}) AS int))"
    high = f"get({bin_edges}, try_cast(greatest(ceil({last_bin}) + 1, 0) AS int))"
    return F.expr(
        f"array(coalesce({low}, {bracket.low}), coalesce({high}, {bracket.high})) AS {name}"
    )


def _bracketed_quantile(name: str, value: str, fraction: float) -> Column:
    """Build an exact quantile aggregate over the output of :func:`_with_brackets`.

    Values equal to a bound are counted rather than collected, so any number of ties is safe.
    """
    bracket = _QuantileBracket(name, value, fraction)
    count_below = bracket.below
    position = bracket.position
    sorted_values = f"sort_array(collect_list({bracket.inside}))"
    lower, upper = (
        f"""IF({rank} < {count_below}, {bracket.low},
               coalesce(get({sorted_values}, try_cast({rank} - {count_below} AS int)), {bracket.high}))"""
        for rank in (f"floor({position})", f"ceil({position})")
    )
    return F.expr(
        f"{lower} + ({position} - floor({position})) * ({upper} - {lower}) AS {name}"
    )


def most_frequent(value: str, frequency: str) -> Column:
    """Build a mode aggregate over value counts. Nulls are ignored; ties go to the larger value."""
    return F.expr(
        f"max(IF({value} IS NULL, NULL, struct({frequency}, {value}))).{value}"
    )
