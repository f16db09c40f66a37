"""Tests for PPM language identification against a byte-by-byte reference coder."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from darkhours.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    bag,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

RNG = random.Random(4)
EXAMPLES = [
    (lang, random_text(RNG, 40, letters))
    for lang, letters in {"north": "abcdeé", "south": "defgñ"}.items()
    for _ in range(6)
]


def fit(spark, examples, **kwargs):
    return fit_language_model(
        table(spark, examples, "lang string, text string"), **kwargs
    )


def iter_context_byte_pairs(text: str, order: int):
    data = b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        yield [data[pos - depth : pos] for depth in range(order, -1, -1)], data[pos]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for example in training_texts:
        for contexts, byte in iter_context_byte_pairs(example, order):
            for context in contexts:
                context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_context_byte_pairs(text, order):
        excluded = set()
        for context in contexts:
            counts = {
                b: count
                for b, count in context_counts[context].items()
                if b not in excluded
            }
            if counts:
                total = sum(counts.values()) + len(counts)
                bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, [*EXAMPLES, (None, "zzz"), ("west", None), ("east", "")])


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    texts = ["abc déa", "", "ñgf unseen 😀", EXAMPLES[0][1], "\x00\x00a"]
    lengths = fit(spark, EXAMPLES, order=order).code_lengths(pa.array(texts))
    for column, lang in enumerate(["north", "south"]):
        training_texts = [
            text for example_lang, text in EXAMPLES if example_lang == lang
        ]
        expected = [
            reference_code_length(training_texts, text, order) for text in texts
        ]
        assert lengths[:, column] == pytest.approx(expected)


def test_byte_probabilities_sum_to_one_per_context(model):
    for tree in model.trees.values():
        for context in (b"ab ", b" de", b"zzz"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_large_language_tree_is_not_pruned_when_others_are_small(spark):
    diverse_text = "".join(
        map(chr, random.Random(5).choices(range(33, 127), k=150_000))
    )
    trees = fit(
        spark, [("rich", diverse_text), *((f"poor{n}", "aaa") for n in range(9))]
    ).trees
    nodes = {
        (ctx, byte)
        for contexts, byte in iter_context_byte_pairs(diverse_text, 3)
        for ctx in contexts
    }
    assert len(trees["rich"]) == len(nodes) > 200_000


def test_sampling_respects_max_examples_and_keeps_rare_language(spark):
    common = [("common", chr(code)) for code in range(33, 127)] + [
        ("common", "!")
    ] * 500
    trees = fit(
        spark, [*common, ("rare", "a"), ("rare", "b")], order=0, max_examples=12
    ).trees
    assert {lang: len(tree) for lang, tree in trees.items()} == {
        "common": 10,
        "rare": 2,
    }


def test_very_long_text_is_encoded_without_truncation(model):
    once, twice, many = model.code_lengths(
        pa.array(["abcé " * n for n in (1, 2, 800_000)])
    )
    assert many == pytest.approx(once + 799_999 * (twice - once))


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        (None, "abé cab"),
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "gñf fg"),
        (4, "gñf fg"),
    ]
    result = identify_languages(
        with_conflicting_columns(documents(spark, rows), "language"), model
    )
    expected = [
        (None, "north"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "south"),
        (4, "south"),
    ]
    assert bag(result, "doc_id", "language.lang") == Counter(expected)
    for lang, score in bag(result, "language.*"):
        assert score == 0 if lang == "und" else 0.99 < score <= 1
    assert identify_languages(documents(spark, []), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = documents(spark, [(1, "same")])
    tied_model = fit(spark, [("b", "same text"), ("a", "same text")])
    assert bag(identify_languages(docs, tied_model), "language.*") == {("a", 0.5): 1}
    assert bag(identify_languages(docs, fit(spark, [])), "language.*") == {
        ("und", 0.0): 1
    }
