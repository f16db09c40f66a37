"""Small edit distances between two strings, as expressions of built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from darkhours.llm.support.expressions import characters, let, record


def _word(bits: int) -> Column:
    return F.lit(bits).cast("bigint")


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """The Levenshtein distance in code points, or ``max_edits + 1`` if it is larger.

    This is Myers' bit-vector algorithm on a diagonal band, after Hyyrö (2003). One word holds the
    rises and falls down the ``2 * max_edits + 1`` cells of a column that lie near the diagonal, so
    a character costs a few bit operations. The distance is summed along the diagonal that ends in
    the last cell. ``max_edits`` may be 30 at most.
    """
    width = 2 * max_edits + 1
    band = _word((1 << width) - 1)

    def neither(first: Column, second: Column) -> Column:
        return first.bitwiseOR(second).bitwiseXOR(band)

    def measure(rows: Column, columns: Column) -> Column:
        surplus = F.size(rows) - F.size(columns)

        def equal_bits(character: Column, column: Column) -> Column:
            equal = [
                F.get(rows, column + (bit - max_edits)) == character
                for bit in range(width)
            ]
            return sum(
                F.when(same, _word(1 << bit)).otherwise(0)
                for bit, same in enumerate(equal)
            )

        def advance(state: Column, equal: Column) -> Column:
            rises, falls = state["rises"], state["falls"]

            def shift_band(level: Column) -> Column:
                grows = falls.bitwiseOR(neither(level, rises))
                below = F.shiftright(level, 1)
                return record(
                    rises=level.bitwiseAND(rises).bitwiseOR(neither(below, grows)),
                    falls=below.bitwiseAND(grows),
                    edits=state["edits"] + 1 - F.getbit(level, surplus + max_edits),
                )

            carried = (equal.bitwiseAND(rises) + rises).bitwiseXOR(rises)
            return let(
                carried.bitwiseOR(equal).bitwiseOR(falls).bitwiseAND(band), shift_band
            )

        first = record(
            rises=_word((1 << width) - (1 << max_edits)),
            falls=_word(0),
            edits=F.greatest(surplus, F.lit(0)),
        )
        edits = F.aggregate(F.transform(columns, equal_bits), first, advance)["edits"]
        return F.least(F.when(F.abs(surplus) <= max_edits, edits), F.lit(max_edits + 1))

    return let(
        characters(left),
        lambda rows: let(characters(right), lambda cols: measure(rows, cols)),
    )


def bigram_sketch(text: Column) -> Column:
    """64 bits, each the parity of the character pairs that hash to it."""

    def fold(letters: Column) -> Column:
        def bit(letter: Column, i: Column) -> Column:
            return F.call_function("shiftleft", _word(1), F.hash(letters[i], letter))

        bits = F.transform(F.slice(letters, 2, F.size(letters)), bit)
        return F.aggregate(bits, _word(0), lambda sketch, one: sketch.bitwiseXOR(one))

    return let(characters(text), fold)


def may_be_within_distance(
    left_sketch: Column, right_sketch: Column, max_edits: int
) -> Column:
    """False only if two texts are further apart: an edit removes two pairs and adds two at most."""
    return F.bit_count(left_sketch.bitwiseXOR(right_sketch)) <= 4 * max_edits
