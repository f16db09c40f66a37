"""Personal data (PII) detection using regex matching, checksum validation and context scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.llm.support.expressions import array_sum, characters, let
from darkhours.llm.support.spans import find_matches, span

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.35

# Words suggesting that a nearby number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
)

# Countries whose IBANs end in a full four-character group, keyed by IBAN length. Only for these
# could the next word be mistaken for another group.
WHOLE_GROUP_IBANS = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    32: "LC",
}


def _build_iban_pattern() -> str:
    group = "(?: [A-Z0-9]{4})"
    country_patterns = (
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}{group}{{{length // 4 - 1}}}"
        for length, countries in WHOLE_GROUP_IBANS.items()
    )
    fallback = (
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|" + group + "{2,7}(?: [A-Z0-9]{1,3})?)"
    )
    return rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join([*country_patterns, fallback])})\b"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _weighted_digit_sum(
    digits: Column, term: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``term(digit, index)`` over the digits, indexed from 0 at the right."""
    reversed_digits = characters(F.reverse(digits))
    return array_sum(
        F.transform(
            reversed_digits, lambda digit, index: term(digit.cast("int"), index)
        )
    )


def is_card_number(value: Column) -> Column:
    """Check for 13 to 19 digits with a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(value)
    return F.length(digits).between(13, 19) & (
        _weighted_digit_sum(digits, luhn_term) % 10 == 0
    )


def is_iban(value: Column) -> Column:
    """Check an IBAN's length and that it is 1 mod 97 with its first four characters moved last."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = F.aggregate(characters(rotated), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def is_cpf(value: Column) -> Column:
    """Validate a Brazilian taxpayer number (CPF) using its two trailing mod-11 check digits."""
    digits = _extract_digits(value)

    def has_valid_check_digit(prefix_length: int) -> Column:
        prefix = F.substring(digits, 1, prefix_length)
        total = _weighted_digit_sum(prefix, lambda digit, index: digit * (index + 2))
        return total * 10 % 11 % 10 == F.substring(digits, prefix_length + 1, 1).cast(
            "int"
        )

    return (
        ~digits.rlike(r"^(.)\1*$")
        & has_valid_check_digit(9)
        & has_valid_check_digit(10)
    )


def is_ip_address(value: Column) -> Column:
    """Check that every dot-separated octet is an integer no greater than 255."""
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def is_phone_number(value: Column) -> Column:
    """Check that the value contains 9 to 15 digits."""
    return F.length(_extract_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``score`` is a valid match's base confidence."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] | None
    score: float
    context: tuple[str, ...]
    always_reported: bool = False


# The lookbehinds and possessive quantifiers in the first three patterns do not affect the matches.
# They keep matching linear and avoid stack overflows on very long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        0.85,
        ("email", "mail", "contact", "write"),
        always_reported=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_ip_address,
        0.6,
        ("ip", "address", "host", "client", "login"),
        always_reported=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        is_card_number,
        0.65,
        ("card", "credit", "debit", "visa", "mastercard", "amex", "cvv"),
        always_reported=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        is_phone_number,
        0.65,
        ("phone", "tel", "mobile", "cell", "call", "fax"),
        always_reported=True,
    ),
    Recognizer(
        "iban",
        _build_iban_pattern(),
        is_iban,
        0.9,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "cpf",
        r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        is_cpf,
        0.8,
        ("cpf", "taxpayer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_social_security_number,
        0.4,
        ("ssn", "social security"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        is_phone_number,
        0.3,
        ("phone", "tel", "mobile", "cell", "call", "fax"),
    ),
)


def scan_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``personal_data``: the PII spans in the full text, ordered by recognizer, then by start.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and a ``score`` from 0 to
    1. Each pattern's leftmost non-overlapping matches are validated, and invalid ones are dropped
    without retrying a shorter match. The recognizer's context words raise the score, and
    :data:`NEGATIVE_CONTEXT_WORDS` lower it, if they occur within 40 characters and not beyond an
    adjacent match. Spans below ``min_score`` are dropped unless the recognizer sets
    ``always_reported``. Spans of different kinds may overlap. Every pattern must require a digit
    or an ``@``, because texts with neither are skipped.

    Runs as a single projection of built-in functions, with no shuffle. Null and empty texts have
    no spans. All rows are preserved regardless of id, and empty input gives empty output. An
    existing ``personal_data`` column is overwritten.
    """

    def find_spans(text: Column) -> Column:
        return F.concat(
            *(_spans(text, recognizer, min_score) for recognizer in recognizers)
        )

    text_to_scan = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).otherwise("")
    return docs.withColumn("personal_data", let(text_to_scan, find_spans))


def _spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    def score_match(match: Column) -> Column:
        context_signal = _has_context_word(
            match, recognizer.context
        ) - _has_context_word(match, NEGATIVE_CONTEXT_WORDS)
        score = F.round(recognizer.score + CONTEXT_WEIGHT * context_signal, 6)
        clamped_score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), score))
        return span(recognizer.kind, match, score=clamped_score)

    matches = find_matches(text, recognizer.pattern)
    if recognizer.is_valid is not None:
        matches = F.filter(matches, lambda match: recognizer.is_valid(match["value"]))
    threshold = 0.0 if recognizer.always_reported else min_score
    return F.filter(
        F.transform(matches, score_match), lambda x: x["score"] >= threshold
    )


def _has_context_word(match: Column, words: Sequence[str]) -> Column:
    """Return 1 if any of the words occurs in the match's context window, otherwise 0."""
    if not words:
        return F.lit(0)
    window = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.right(match["before"], window), F.left(match["after"], window)
    )
    word_pattern = "|".join(rf"\Q{word}\E" for word in words)
    return context.rlike(rf"(?iu)\b(?:{word_pattern})\b").cast("int")
