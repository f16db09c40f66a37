"""Normalize obfuscated spellings (homoglyphs and leetspeak) for word list matching."""

import re
import string
import unicodedata

# Latin letters mapped to their Cyrillic and Greek homoglyphs.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "нНһΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# The digit 1 can represent either i or l, so it folds to this placeholder, which matches both.
AMBIGUOUS_STROKE = "\N{LATIN LETTER DENTAL CLICK}"

# Digits and symbols used as substitutes for letters.
LEETSPEAK_TABLE = str.maketrans("01345789@$!", f"o{AMBIGUOUS_STROKE}eastbgasi")

_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")


class _LazyFoldingTable(dict):
    """A translation table that computes and caches each character's folded form on first lookup."""

    def __missing__(self, code: int) -> str:
        category = unicodedata.category(chr(code))
        if category == "Cf":
            self[code] = ""
        else:
            self[code] = chr(code).lower() if category[0] in "LMN" else " "
        return self[code]


_FOLDING_TABLE = _LazyFoldingTable(
    {ord(glyph): latin for latin, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
)


def fold_words(text: str) -> list[str]:
    """Split text into lowercase words, mapping homoglyphs and leetspeak to Latin letters.

    Applies NFKC normalization and removes invisible characters. Accents are preserved because they
    distinguish words. Numbers that are not adjacent to a letter are also preserved.
    """
    text = _LEETSPEAK_PATTERN.sub(
        _decode_leetspeak, unicodedata.normalize("NFKC", text)
    )
    return text.translate(_FOLDING_TABLE).split()


def confusable_key(folded: str) -> str:
    """Return a key shared by all folded texts that could match under :func:`are_confusable`."""
    return folded.replace("l", "i").replace(AMBIGUOUS_STROKE, "i")


def are_confusable(left: str, right: str) -> bool:
    """Return whether two texts differ only where one has an :data:`AMBIGUOUS_STROKE`.

    Both texts must have the same :func:`confusable_key`.
    """
    return all(
        pair[0] == pair[1] or AMBIGUOUS_STROKE in pair
        for pair in zip(left, right, strict=True)
    )


def _decode_leetspeak(match: re.Match) -> str:
    text, (start, end), matched_text = match.string, match.span(), match[0]
    if text[end : end + 1].isalpha():
        return matched_text.translate(LEETSPEAK_TABLE)
    if start and text[start - 1].isalpha():
        # At the end of a word, treat symbols as punctuation and decode only the leading digits.
        punctuation = matched_text.lstrip(string.digits)
        return (
            matched_text.removesuffix(punctuation).translate(LEETSPEAK_TABLE)
            + punctuation
        )
    return matched_text
