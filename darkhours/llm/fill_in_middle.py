"""Rearranging texts so that a left-to-right model learns to fill in their middle.

The two forms are from Bavarian et al., "Efficient Training of Language Models to Fill in the
Middle" (2022). Python only finds the byte offsets of the cuts; built-in functions move the bytes.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.errors import InvalidRequest
from darkhours.llm.code_points import CodePointIndex
from darkhours.llm.support.batches import to_byte_buffer, iter_text_slices
from darkhours.llm.support.expressions import record

_CUT_FIELDS = ("n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")


@dataclass(frozen=True)
class Sentinels:
    """The marks ahead of the three parts. They must not overlap, or a text could not be rebuilt."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        nested = any(one in other for one, other in permutations(marks, 2))
        chained = any(
            other.startswith(one[at:])
            for one, other in product(marks, repeat=2)
            for at in range(1, len(one))
        )
        if nested or chained:
            raise InvalidRequest(f"The sentinels {marks} overlap")

    def occur_in(self, text: Column) -> Column:
        """Whether a text holds any of the marks."""
        return (
            text.contains(self.prefix)
            | text.contains(self.suffix)
            | text.contains(self.middle)
        )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add ``infill``: a struct of ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    A text of ``n`` code points is cut at two places, drawn from the SHA-256 of ``seed:doc_id``, so
    every run and every retry cuts alike. About ``percent`` of the texts are rearranged. Of those,
    ``suffix_first_percent`` take the form ``spm`` (suffix, prefix, middle) and the others ``psm``.
    The rest are ``plain``: their output is the text, and their two lengths are null.

    A null text is empty. Empty texts and those that hold a sentinel are always plain. Equal cuts
    give an empty middle, and a very long text is cut over its whole length. Rows with one id get
    the same draws, and a null id draws as the empty one. Every row stays, so an empty table stays
    empty, and nothing is shuffled; a column named ``infill`` is replaced.
    """
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise InvalidRequest("Percentages must be from 0 to 100")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    one_cut, other_cut, whether, which = (
        F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("bigint")
        for group in range(4)
    )
    locate = F.arrow_udf(
        _locate_cuts, ", ".join(f"{name} long" for name in _CUT_FIELDS)
    )
    data = text.cast("binary")
    cuts = locate(data, one_cut, other_cut)

    def part(mark: str, skipped: Column, size: Column) -> Column:
        piece = F.substring(data, (skipped + 1).cast("int"), size.cast("int"))
        return F.concat(F.lit(mark), piece.cast("string"))

    first = cuts["prefix_bytes"]
    second = cuts["middle_bytes"]
    prefix = part(sentinels.prefix, F.lit(0), first)
    middle = part(sentinels.middle, first, second)
    suffix = part(sentinels.suffix, first + second, F.octet_length(text))

    moves = (text != "") & (whether % 100 < percent) & ~sentinels.occur_in(text)
    suffix_first = which % 100 < suffix_first_percent

    def by_form(plain: Column, spm: Column, psm: Column) -> Column:
        return F.when(~moves, plain).when(suffix_first, spm).otherwise(psm)

    infill = record(
        n=cuts["n"],
        form=by_form(F.lit("plain"), F.lit("spm"), F.lit("psm")),
        prefix_chars=F.when(moves, cuts["prefix_chars"]),
        middle_chars=F.when(moves, cuts["middle_chars"]),
        output=by_form(
            text, F.concat(suffix, prefix, middle), F.concat(prefix, suffix, middle)
        ),
    )
    return docs.withColumn("infill", infill)


def restore_original_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""

    def parts(first_mark: str, second_mark: str) -> tuple[Column, Column, Column]:
        ends, middle = (
            F.substring_index(output, sentinels.middle, side) for side in (1, -1)
        )
        first, second = (F.substring_index(ends, second_mark, side) for side in (1, -1))
        return F.substring_index(first, first_mark, -1), middle, second

    return (
        F.when(form == "psm", F.concat(*parts(sentinels.prefix, sentinels.suffix)))
        .when(
            form == "spm",
            F.concat(*reversed(parts(sentinels.suffix, sentinels.prefix))),
        )
        .otherwise(output)
    )


def _locate_cuts(texts: pa.Array, one_draw: pa.Array, other_draw: pa.Array) -> pa.Array:
    draws = np.stack([one_draw.to_numpy(), other_draw.to_numpy()])
    found = []
    done = 0
    for part in iter_text_slices(texts):
        data, bounds = to_byte_buffer(part)
        index = CodePointIndex(data, bounds)
        ranks = index.rank(bounds)
        n = np.diff(ranks)
        low, high = np.sort(draws[:, done : done + len(part)] % (n + 1), axis=0)
        start = index.select(ranks[:-1] + low)
        stop = index.select(ranks[:-1] + high)
        found.append(np.stack([n, low, high - low, start - bounds[:-1], stop - start]))
        done += len(part)
    return pa.StructArray.from_arrays(list(np.concatenate(found, axis=1)), _CUT_FIELDS)
