"""Credential detection using known patterns and randomness tests for machine-generated tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.llm.randomness import (
    randomness_statistics,
    benjamini_hochberg_filter,
    infer_encoding,
    ordinary_text_p_value,
)
from darkhours.llm.support.expressions import let, record
from darkhours.llm.support.spans import find_matches, span

# Patterns for credential assignments, cloud access key ids and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": ASSIGNMENT_PATTERN,
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"[0-9a-f]{16,}+",
}
MIN_ASSIGNED_LENGTH = 12

SECRET_KINDS = (*SECRET_PATTERNS, "random")

# Words, phrases joined by slashes or dashes, and plain numbers are not encoded data.
_WORDS_OR_NUMBER_PATTERN = r"^(?:[A-Z]?[a-z+/_-]*+|[A-Z+/_-]*+|[0-9+/_-]*+)$"


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add a ``secrets`` array of spans in the full text, sorted by start, then :data:`SECRET_KINDS`.

    Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive). Matches of
    :data:`SECRET_PATTERNS` are always reported, leftmost first and non-overlapping within a kind.
    Tokens of at least ``min_length`` characters are also tested for randomness under their inferred
    encoding. Those significant at the per-document ``false_discovery_rate`` are reported as
    ``random``, with their ``encoding`` and ``p_value``. Spans of different kinds may overlap.

    Runs as a single projection of built-in functions, with no shuffle. Null and empty texts have no
    spans. All rows are preserved regardless of id, and empty input produces empty output. An
    existing ``secrets`` column is overwritten.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = F.concat(
        *(_find_pattern_spans(text, kind) for kind in SECRET_PATTERNS),
        benjamini_hochberg_filter(
            _score_token_randomness(text, min_length), false_discovery_rate
        ),
    )
    sortable_spans = F.transform(
        spans, lambda s, i: record(start=s["start"], place=i, span=s)
    )
    return docs.withColumn("secrets", F.sort_array(sortable_spans)["span"])


def _find_pattern_spans(text: Column, kind: str) -> Column:
    matches = find_matches(text, SECRET_PATTERNS[kind])
    if kind == "assign":
        matches = F.filter(matches, _assigns_long_value)
    null_fields = {
        "encoding": F.lit(None).cast("string"),
        "p_value": F.lit(None).cast("double"),
    }
    return F.transform(matches, lambda match: span(kind, match, **null_fields))


def _assigns_long_value(match: Column) -> Column:
    return (
        F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_LENGTH
    )


def _score_token_randomness(text: Column, min_length: int) -> Column:
    """Return a span with a p-value for each candidate token that matches a known encoding."""

    def score_match(match: Column) -> Column:
        token = match["value"]

        def score_with_encoding(encoding: Column) -> Column:
            statistics = randomness_statistics(token, encoding["classes"])
            p_value = let(
                statistics, lambda stats: ordinary_text_p_value(stats, F.length(token))
            )
            scored_span = span(
                "random", match, encoding=encoding["name"], p_value=p_value
            )
            return F.when(encoding.isNotNull(), scored_span)

        return F.when(
            ~token.rlike(_WORDS_OR_NUMBER_PATTERN),
            let(infer_encoding(token), score_with_encoding),
        )

    char_class = "[A-Za-z0-9+/_-]"
    tokens = find_matches(
        text, f"(?<!{char_class}){char_class}{{{max(min_length, 2)},}}+"
    )
    return F.filter(
        F.transform(tokens, score_match), lambda scored_span: scored_span.isNotNull()
    )
