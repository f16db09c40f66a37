"""String normalization for names, causes and identifiers."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from darkhours.rules import TAX_ID_DIGITS


def trim_spaces(text_col: str) -> Column:
    """Trim leading and trailing Unicode space separators, including no-break spaces but not tabs."""
    return F.expr(rf"regexp_replace({text_col}, r'^\p{{Zs}}+|\p{{Zs}}+\z', '')")


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the characters that decompose into a base plus combining marks, and their bases."""
    base_by_char = {}
    for char in map(chr, range(0xC0, 0x10000)):
        base, *marks = unicodedata.normalize("NFD", char)
        if marks and all(unicodedata.category(mark).startswith("M") for mark in marks):
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def strip_accents(text_col: str) -> Column:
    """Remove accents, whether they are precomposed or combining."""
    return F.regexp_replace(F.translate(text_col, *_build_accent_table()), r"\p{M}", "")


def normalize_cause(cause_col: str) -> Column:
    """Uppercase a cause, strip accents and replace the level separators ``;`` and ``-`` with ``|``."""
    return F.regexp_replace(F.upper(strip_accents(cause_col)), r"\s*[;-]\s*", "|")


def tax_id(utility_id_col: str) -> Column:
    """Left-pad a utility id to restore its leading zeros. Longer ids are never truncated."""
    digits = f"string({utility_id_col})"
    return F.expr(f"lpad({digits}, greatest(length({digits}), {TAX_ID_DIGITS}), '0')")
