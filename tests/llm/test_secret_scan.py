"""Tests for secret detection against a Python regex reference. All credentials are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from darkhours.llm.randomness import (
    ENCODINGS,
    randomness_statistics,
    benjamini_hochberg_filter,
)
from darkhours.llm.secret_scan import scan_secrets
from tests.llm.corpus import documents, uses_python_udf, with_conflicting_columns

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def known_shapes(text: str) -> list[tuple]:
    spans = [
        *(
            ("assign", *m.span())
            for m in ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= 12
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 18
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 16
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def plain_p_value(token: str) -> float:
    char_classes = next(
        enc for enc in ENCODINGS.values() if set(token) <= set("".join(enc))
    )
    alphabet = "".join(char_classes)
    n_pairs = len(token) - 1

    def chi_squared_z_score(bins) -> float:
        expected = [len(token) * len(chars) / len(alphabet) for chars in bins]
        observed = [sum(symbol in chars for symbol in token) for chars in bins]
        statistic = sum((obs - exp) ** 2 / exp for obs, exp in zip(observed, expected))
        variance = 2 / (9 * (len(bins) - 1))
        return max(
            (math.cbrt(statistic / (len(bins) - 1)) - 1 + variance) / variance**0.5, 0
        )

    centred = [alphabet.index(symbol) - (len(alphabet) - 1) / 2 for symbol in token]
    products = [a * b for a, b in pairwise(centred)]
    runs = (2 * sum(product < 0 for product in products) - n_pairs) / n_pairs**0.5
    serial = sum(products) * 12 / (len(alphabet) ** 2 - 1) / n_pairs**0.5
    distance = math.hypot(
        chi_squared_z_score(alphabet), chi_squared_z_score(char_classes), runs, serial
    )
    return NormalDist(math.sqrt(0.75 * len(token) + 2)).cdf(distance)


def collect_secret_matches(spark, texts) -> list[list]:
    scanned = scan_secrets(documents(spark, enumerate(texts))).select(
        "doc_id", "secrets"
    )
    return [row.secrets for row in sorted(scanned.collect())]


def test_known_secret_patterns_match_regex_reference(spark):
    rng = random.Random(1)
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "paſsword",
        "secret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
    ]
    parts += [
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "0123abcd",
        "é",
        "😀",
        "x-y.z/",
        "token=",
        "token=",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(300)]
    texts += [
        "token=" + "x" * 11,
        "token=" + "x" * 12,
        "AKIA" + "Z" * 13,
        "AKIA" + "Z" * 14,
    ]
    texts += ["f" * 15, "f" * 16, "a" * 500_000, "😀 0123456789abcdef" * 20_000]
    assert sum(map(len, map(known_shapes, texts[:300]))) > 200
    for text, spans in zip(texts, collect_secret_matches(spark, texts), strict=True):
        assert [span[:3] for span in spans if span.kind != "random"] == known_shapes(
            text
        )


def test_random_keys_are_detected_in_every_encoding(spark):
    rng = random.Random(2)
    keys = [
        (name, "".join(rng.choices("".join(char_classes), k=48)))
        for name, char_classes in ENCODINGS.items()
        for _ in range(40)
    ]
    detected, inferred = Counter(), Counter()
    for (name, _), spans in zip(
        keys,
        collect_secret_matches(spark, [f"né {key}." for _, key in keys]),
        strict=True,
    ):
        key_spans = [span for span in spans if span[:3] == ("random", 3, 51)]
        detected[name] += len(key_spans)
        inferred[name] += any(span.encoding == name for span in key_spans)
    assert min(detected[name] for name in ENCODINGS) >= 38
    assert min(inferred[name] for name in ENCODINGS) >= 24


def test_random_spans_and_p_values_match_reference(spark):
    rng = random.Random(27)

    def make_token() -> str:
        alphabet = "".join(rng.choice(list(ENCODINGS.values())))
        symbols = rng.choices(alphabet, k=rng.randint(16, 40))
        return "".join(
            ["2", alphabet[12], "3", alphabet[13], *rng.choice([list, sorted])(symbols)]
        )

    texts = [[make_token() for _ in range(rng.randint(1, 6))] for _ in range(150)]
    n_detected = 0
    for tokens, spans in zip(
        texts, collect_secret_matches(spark, map(" ".join, texts)), strict=True
    ):
        p_values = sorted(map(plain_p_value, tokens))
        significant = [
            p for rank, p in enumerate(p_values, 1) if p <= 0.05 * rank / len(p_values)
        ]
        expected = {
            token: p
            for token in tokens
            if (p := plain_p_value(token)) <= max([0, *significant])
        }
        random_spans = (span for span in spans if span.kind == "random")
        actual = {
            " ".join(tokens)[span.start : span.end]: span.p_value
            for span in random_spans
        }
        assert actual == pytest.approx(expected, abs=0.0002)
        n_detected += len(actual)
    assert 0.3 < n_detected / sum(map(len, texts)) < 0.7


def test_structured_tokens_are_not_flagged_as_random(spark):
    texts = [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameWithinDocument",
        "/usr/local/share/applications/python3",
        "Donaudampfschifffahrtsgesellschaft",
        "annual-report-2024-final-version-2",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "x1" * 20,
        "31415926535897932384626433832795",
        "mixed+standard_and-url/alphabets9Z",
    ]
    actual = {
        text: [span.kind for span in spans]
        for text, spans in zip(texts, collect_secret_matches(spark, texts))
    }
    assert actual == {text: ["hex"] if text.isdigit() else [] for text in texts}


def test_randomness_statistics_match_hand_computed_values(spark):
    token = "00ff8a3c19d7e2b04455"
    centred = [int(symbol, 16) - 7.5 for symbol in token]
    products = [a * b for a, b in pairwise(centred)]
    chi_squared = sum(
        (token.count(symbol) - 1.25) ** 2 / 1.25 for symbol in "0123456789abcdef"
    )
    char_classes = F.array(*map(F.lit, ENCODINGS["hex"]))
    (stats,) = (
        spark.range(1).select(randomness_statistics(F.lit(token), char_classes)).first()
    )
    assert stats.runs == pytest.approx(
        (2 * sum(p < 0 for p in products) - 19) / 19**0.5
    )
    assert stats.serial == pytest.approx(sum(products) / 21.25 / 19**0.5)
    variance = 2 / (9 * 15)
    expected = ((chi_squared / 15) ** (1 / 3) - 1 + variance) / variance**0.5
    assert stats.symbols == pytest.approx(expected)


def test_benjamini_hochberg_filter_uses_step_up_procedure(spark):
    def select_significant(*p_values):
        entries = F.array(*(F.struct(F.lit(p).alias("p_value")) for p in p_values))
        return (
            spark.range(1)
            .select(benjamini_hochberg_filter(entries, 0.05)["p_value"])
            .first()[0]
        )

    assert select_significant(0.04) == [0.04]
    assert select_significant(0.04, 0.9) == []
    assert select_significant(0.03, 0.9, 0.02) == [0.03, 0.02]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "f" * 16), (1, None), (2, ""), (3, "f" * 16), (3, "f" * 16)]
    scanned = scan_secrets(with_conflicting_columns(documents(spark, rows), "secrets"))
    actual = Counter(
        (row.doc_id, len(row.secrets), row.start) for row in scanned.collect()
    )
    assert actual == {
        (None, 1, "mine"): 1,
        (1, 0, "mine"): 1,
        (2, 0, "mine"): 1,
        (3, 1, "mine"): 2,
    }
    assert not uses_python_udf(scanned)
    assert scan_secrets(documents(spark, [])).collect() == []
