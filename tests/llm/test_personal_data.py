"""Tests for PII detection against a Python regex reference. All personal data is synthetic."""

import random
import re
from collections import Counter

from darkhours.llm.personal_data import scan_personal_data
from tests.llm.corpus import documents, uses_python_udf, with_conflicting_columns


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    rev_digits = digits(value)[::-1]
    luhn_sum = sum(rev_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in rev_digits[1::2]
    )
    return 13 <= len(rev_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_matches(spark, *texts) -> list[list]:
    scanned = scan_personal_data(documents(spark, enumerate(texts)))
    return [row.personal_data for row in sorted(scanned.drop("text").collect())]


def test_basic_pii_kinds_match_regex_reference(spark):
    rng = random.Random(3)
    parts = [
        "a",
        "b@c.d",
        "_e@f.g",
        "@",
        ".",
        ".",
        "-",
        " ",
        " ",
        "+1",
        "(",
        ")",
        "é",
        "😀",
        "\n",
    ]
    parts += [
        "255",
        "256",
        "7",
        "10.0.0.",
        "0" * 12,
        "4111 1111 1111 1111",
        "+44 20 7946 0000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(500)]
    kind_counts = Counter(
        span[0] for text in texts for span in reference_pii_spans(text)
    )
    assert min(kind_counts[kind] for kind in REFERENCE_PII_RULES) > 20
    for text, spans in zip(texts, collect_pii_matches(spark, *texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_PII_RULES
        ] == reference_pii_spans(text)


def test_long_repetitive_inputs_do_not_hang_or_overflow(spark):
    long_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 150_000,
    ]
    matches = collect_pii_matches(
        spark, *long_texts, "+1" + "(" * 300_000, "a@b.c " * 30_000
    )
    assert list(map(len, matches)) == [0, 0, 0, 1, 0, 30_000]
    assert matches[-1][-1][:3] == ("email", 179_994, 179_999)


def test_matches_require_valid_checksums(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": ["iban"],
        "GB82WEST12345698765432": ["iban"],
        "GB83WEST12345698765432": [],
        "529.982.247-25": ["cpf"],
        "529.982.247-26": [],
        "111.111.111-11": [],
        "4111-1111-1111-1111": ["card"],
        "4111-1111-1111-1112": [],
    }
    kinds = [
        [span.kind for span in spans] for spans in collect_pii_matches(spark, *cases)
    ]
    assert kinds == list(cases.values())


def test_iban_is_detected_regardless_of_trailing_text(spark):
    rng = random.Random(6)
    lengths = {"NO": 15, "BE": 16, "AT": 20, "DE": 22, "ES": 24, "PL": 28}

    def make_iban(country: str) -> str:
        bban = "".join(rng.choices("0123456789", k=lengths[country] - 4))
        check_digits = (
            98 - int("".join(str(int(char, 36)) for char in f"{bban}{country}00")) % 97
        )
        return " ".join(re.findall(".{1,4}", f"{country}{check_digits:02}{bban}"))

    cases = {}
    for country in lengths:
        first, second = make_iban(country), make_iban(country)
        cases |= {
            first + suffix: [first]
            for suffix in ("", " BIC GKCCBEBB", " 2024 01", " EUR", ".")
        }
        cases[f"{first} {second} OK"] = [first, second]
    for (text, expected), spans in zip(
        cases.items(), collect_pii_matches(spark, *cases), strict=True
    ):
        assert [
            text[span.start : span.end] for span in spans if span.kind == "iban"
        ] == expected


def test_cpf_validation_matches_reference(spark):
    def is_valid(number: list[int]) -> bool:
        sums = (
            sum(number[i] * (count + 1 - i) for i in range(count)) for count in (9, 10)
        )
        return [0 if total % 11 < 2 else 11 - total % 11 for total in sums] == number[
            9:
        ]

    rng = random.Random(7)
    prefixes = [
        ".".join(str(rng.randint(100, 999)) for _ in range(3)) for _ in range(20)
    ]
    texts = [
        f"{prefix}-{check_digits:02}"
        for prefix in prefixes
        for check_digits in range(100)
    ]
    detected = [
        any(span.kind == "cpf" for span in spans)
        for spans in collect_pii_matches(spark, *texts)
    ]
    assert detected == [is_valid(digits(text)) for text in texts]
    assert sum(detected) == len(prefixes)


def test_context_keywords_adjust_score(spark):
    cases = {
        "4111111111111111": [0.65],
        "My VISA is 4111111111111111": [1.0],
        "order 4111111111111111": [0.3],
        "visa" + " x" * 30 + " 4111111111111111": [0.65],
        "123-45-6789": [],
        "123-45-6789 is my social security number": [0.75],
        "SSN 666-45-6789": [],
        "(202) 555-0100": [],
        "call (202) 555-0100": [0.65],
    }
    scores = [
        [span.score for span in spans] for spans in collect_pii_matches(spark, *cases)
    ]
    assert scores == list(cases.values())


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "a@b.c"), (1, None), (2, ""), (3, "a@b.c"), (3, "a@b.c")]
    scanned = scan_personal_data(
        with_conflicting_columns(documents(spark, rows), "personal_data")
    )
    actual = Counter(
        (row.doc_id, len(row.personal_data), row.score) for row in scanned.collect()
    )
    assert actual == {
        (None, 1, "mine"): 1,
        (1, 0, "mine"): 1,
        (2, 0, "mine"): 1,
        (3, 1, "mine"): 2,
    }
    assert not uses_python_udf(scanned)
    assert scan_personal_data(documents(spark, [])).collect() == []
