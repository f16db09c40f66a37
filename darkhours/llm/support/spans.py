"""Find regex match offsets using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from darkhours.llm.support.expressions import let, record, running_totals


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. The pattern must not match the empty string.

    Each match is a struct of ``start`` and ``end`` (zero-based code point offsets, end exclusive),
    its ``value``, and the text ``before`` and ``after`` it up to the adjacent matches. Spark does
    not expose match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )

        def build_match(ends: Column, value: Column, i: Column) -> Column:
            end = ends[i + 1]
            return record(
                start=end - F.length(value),
                end=end,
                value=value,
                before=gaps[i],
                after=gaps[i + 1],
            )

        return let(
            running_totals(lengths),
            lambda ends: F.transform(
                values, lambda value, i: build_match(ends, value, i)
            ),
        )

    def locate_matches(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span(kind: str, match: Column, **extra_fields: Column) -> Column:
    """Build a span struct from ``kind``, a match's ``start`` and ``end``, and any extra fields."""
    return record(
        kind=F.lit(kind), start=match["start"], end=match["end"], **extra_fields
    )
