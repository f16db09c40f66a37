"""Test the distributed suffix tree against an in-memory reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from darkhours.llm.suffix_tree import fit_suffix_tree, score_texts
from darkhours.llm.support.tables import BROADCAST_SETTING
from darkhours.llm.word_grams import Grams
from tests.llm.corpus import documents, with_conflicting_columns

END = " "


def symbols(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [END, *re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth=3, min_count=8, min_gain=1.0):
        self.seen = defaultdict(Counter)
        for tokens in map(symbols, texts):
            for i in range(1, len(tokens)):
                for depth in range(min(i, max_depth) + 1):
                    self.seen[tuple(tokens[i - depth : i])][tokens[i]] += 1
        self.alphabet = [*self.seen[()], None]
        self.candidates = [
            s
            for s, next_counts in self.seen.items()
            if s and next_counts.total() >= min_count
        ]
        self.passed = {s for s in self.candidates if self.diverges(s, min_gain)}
        self.states = {(), *(s[i:] for s in self.passed for i in range(len(s)))}

    def probability(self, word, state) -> float:
        next_counts = self.seen[state]
        if not state:
            return (next_counts[word] + 0.1) / (
                next_counts.total() + 0.1 * (len(next_counts) + 1)
            )
        backoff_prob = self.probability(word, state[1:])
        return (
            max(next_counts[word] - 1, 0) + len(next_counts) * backoff_prob
        ) / next_counts.total()

    def diverges(self, state, min_gain) -> bool:
        probs, parent_probs = (
            [self.probability(w, s) for w in self.alphabet] for s in (state, state[1:])
        )
        assert sum(probs) == pytest.approx(1)
        gain = self.seen[state].total() * sum(
            p * math.log(p / q) for p, q in zip(probs, parent_probs)
        )
        n_stored = sum(count > 1 for count in self.seen[state].values())
        return n_stored > 0 and gain >= min_gain * n_stored

    def describe(self, text) -> tuple:
        tokens = symbols(text)
        unigram_score = 0.0
        score = 0.0
        transitions = Counter(
            (tuple(tokens[max(i - 8, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        )
        for (context, word), count in transitions.items():
            state = next(
                context[i:]
                for i in range(len(context) + 1)
                if context[i:] in self.states
            )
            unigram_score += count * math.log10(self.probability(word, ()))
            score += count * math.log10(self.probability(word, state))
        return (
            len(tokens) - 1,
            sum(word in self.seen[()] for word in tokens[1:]),
            unigram_score,
            score,
        )


def make_markov_text(rng: random.Random, length: int) -> str:
    """Generate random words, with a trigger word that predicts the word three positions later."""
    words = []
    while len(words) < length:
        is_forced = words[-3:-2] == ["É"] and rng.random() < 0.9
        words.append("b" if is_forced else rng.choice(["a", "A", "b", "É", "é", "c d"]))
    return "".join(word + rng.choice([" ", "\n", "\t\r ", "\x0b"]) for word in words)


RNG = random.Random(13)
TRAINING_TEXTS = (
    [make_markov_text(RNG, RNG.randint(0, 60)) for _ in range(150)]
    + [None, "", "once"]
    + ["x y z"] * 9
)


def assert_scores_match(spark, **options) -> ReferenceSuffixTree:
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(TRAINING_TEXTS)), "symbols", "run", "gram", "context"
    )
    tree = fit_suffix_tree(docs_df, **options)
    reference = ReferenceSuffixTree(TRAINING_TEXTS, **options)
    edge_cases = [
        (None, "x y"),
        (200, "new words"),
        (201, "a b É c " * 100_000),
        (202, " \n "),
    ]
    rows = [
        *enumerate(TRAINING_TEXTS),
        *edge_cases,
        edge_cases[1],
        (203, make_markov_text(RNG, 500)),
    ]
    actual = score_texts(
        with_conflicting_columns(documents(spark, rows), "run", "n_tokens"), tree
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(n for n, _ in rows)
    for doc_id, *values in actual:
        assert values == pytest.approx(reference.describe(dict(rows)[doc_id]), rel=1e-9)
    assert tree.tokens == reference.seen[()].total()
    n_states = sum(
        grams_df.filter("backoff IS NOT NULL").count() for grams_df in tree.grams
    )
    assert n_states == len(reference.states) - 1
    return reference


def test_scores_use_longest_matching_suffix(spark):
    reference = assert_scores_match(spark)
    assert len(reference.passed) < len(reference.states) - 1 < len(reference.candidates)
    assert {len(state) for state in reference.passed} == {1, 2, 3}


def test_custom_settings_match_reference_without_broadcasts(spark, no_broadcasts):
    assert_scores_match(spark, max_depth=2, min_count=2, min_gain=0.2)


def test_combined_broadcast_and_sharded_ngrams_match_reference(spark, no_broadcasts):
    spark.conf.set(BROADCAST_SETTING, "60")
    assert_scores_match(spark, max_depth=2)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAé\0 \n\x1c").map(lambda text: text * 7), min_size=1)
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    grams = Grams.of(pa.array(texts, pa.string()), 0)
    words = [symbols(text)[1:] for text in texts]
    assert grams.per_text.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), grams.hashes(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(grams.hashes()))


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    tree = fit_suffix_tree(empty_df, max_depth=1)
    assert score_texts(empty_df, tree).collect() == []
    assert score_texts(documents(spark, [(1, "a b")]), tree).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
