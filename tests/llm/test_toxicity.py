"""Tests for lexicon matching and weight learning. The insults and obfuscations are synthetic."""

import random
import re
from collections import Counter

import pytest

from darkhours.llm.folding import HOMOGLYPHS, fold_words
from darkhours.llm.toxicity import (
    HARMLESS_PHRASES,
    INSULTS,
    Lexicon,
    learn_weights,
    score_toxicity,
)
from tests.llm.corpus import (
    bag,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)


def train_weights(spark, rows, labels, **settings):
    labels_df = with_conflicting_columns(
        table(spark, labels, "doc_id bigint, label int")
    )
    return learn_weights(
        with_conflicting_columns(documents(spark, rows)), labels_df, **settings
    )


@pytest.mark.parametrize(
    ("disguised", "term"),
    [
        ("IDIOT!!", "idiot"),
        ("1d10t", "idiot"),
        ("idio7$$$", "idiot"),
        ("іdіоt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("id\u200biot", "idiot"),
        ("$tup!d", "stupid"),
        ("1053r", "loser"),
        ("ki11 yourself", "kill yourself"),
        ("k1l1 yourse1f", "kill yourself"),
        ("go to he1l", "go to hell"),
        ("Shut...\n up", "shut up"),
    ],
)
def test_detects_obfuscated_terms(disguised, term):
    assert Lexicon().assess(f"you {disguised} there")["terms"] == [term]


def test_only_digit_one_matches_both_i_and_l():
    lexicon = Lexicon({"fail": 1.0, "fall": 0.5, "mail": 1.0}, ())
    matches = [
        lexicon.assess(word)["terms"] for word in ("fail", "fall", "fa1l", "mall")
    ]
    assert matches == [["fail"], ["fall"], ["fail"], []]


def test_obfuscated_text_scores_match_regex_scan_of_original():
    rng, lexicon = random.Random(22), Lexicon()
    leet_digits = dict(zip("oileast", "0113457", strict=True))
    vocabulary = [
        *INSULTS,
        *HARMLESS_PHRASES,
        "proof",
        "can",
        "go",
        "up",
        "closer",
        "oxymoron",
    ]

    def obfuscate(word: str) -> str:
        chars = [
            rng.choice(c + HOMOGLYPHS.get(c, "") + 3 * leet_digits.get(c, ""))
            for c in word
        ]
        letter_index = rng.randrange(len(word))
        chars[letter_index] = word[letter_index].upper()
        return "".join(chars)

    def find_spans(text: str, phrases) -> list[tuple]:
        matches = (
            (p, m.start()) for p in phrases for m in re.finditer(rf"\b(?={p}\b)", text)
        )
        return [(phrase, start, start + len(phrase)) for phrase, start in matches]

    for _ in range(500):
        text = " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))
        allowed_spans = find_spans(text, HARMLESS_PHRASES)
        terms = [
            term
            for term, start, end in find_spans(text, INSULTS)
            if not any(
                span_start <= start and end <= span_end
                for _, span_start, span_end in allowed_spans
            )
        ]
        density = sum(map(INSULTS.get, terms)) / (len(text.split()) + 200)
        obfuscated = "".join(
            obfuscate(word) + rng.choice(" \n,-") for word in text.split()
        )
        assert lexicon.assess(obfuscated) == {
            "score": pytest.approx(density / (density + 0.004)),
            "n_matches": len(terms),
            "terms": sorted(set(terms)),
        }


def test_normalization_preserves_numbers_and_accents():
    assert fold_words("Ré 455, 2024!") == ["ré", "455", "2024"]


def test_matches_only_whole_words_outside_allowlisted_phrases():
    lexicon = Lexicon()
    assert (
        lexicon.assess("An oxymoron, a closer look, an idiot-proof trash can.")["score"]
        == 0
    )
    assert lexicon.assess("idiot idiot proof knee jerk jerk")["n_matches"] == 2


def test_score_reflects_weighted_match_density():
    lexicon = Lexicon(
        {"bad": 1.0, "very bad": 2.0}, (), half_density=0.1, padding_words=0
    )
    assert lexicon.assess("bad" + " fine" * 9)["score"] == pytest.approx(0.5)
    assert lexicon.assess("very bad" + " fine" * 8)["score"] == pytest.approx(0.75)
    long_text_result = lexicon.assess("fine " * 499_999 + "bad")
    assert long_text_result["score"] == pytest.approx(2e-6 / 0.100002)
    assert Lexicon({}, ()).assess("bad")["score"] == 0


def test_learns_abusive_words_and_counts_duplicates_once(spark):
    rng = random.Random(21)
    vocabulary = random_words(rng, 400)
    abusive = ["zorx", "quuz", "vrèx"]
    texts = [
        " ".join(rng.choices(vocabulary, k=60) + rng.sample(abusive, 2) * (n % 5 == 0))
        for n in range(300)
    ]
    duplicate_text = " ".join([*rng.choices(vocabulary, k=200), "bystander", "zorx"])
    texts += [f"{duplicate_text} {word}" for word in vocabulary[:30]] + [
        duplicate_text
    ] * 70
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(len(texts))]
    rows = [*enumerate(texts), (None, "stray"), (900, None), (0, texts[0])]
    weights = train_weights(
        spark, rows, [*labels, (None, 1), (900, 1), (1, None), (0, 0)]
    )
    assert weights.keys() == set(abusive)
    assert min(weights.values()) > 0.95


def test_trains_on_distinct_texts_with_shared_footer_up_to_max_examples(spark):
    rng = random.Random(24)
    vocabulary = random_words(rng, 300)
    footer = random_words(rng, 60)
    injected_terms = {n: f"zorx{chr(97 + n // 40)}" for n in range(0, 400, 10)}
    rows = [
        (
            n,
            " ".join(
                [*rng.choices(vocabulary, k=20), injected_terms.get(n, ""), *footer]
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n in injected_terms)) for n in range(400)]
    weights = train_weights(spark, rows, labels)
    assert weights.keys() == set(injected_terms.values())
    assert len(set(weights.values())) == 1
    assert train_weights(spark, rows, labels, max_examples=1) == {}


def test_learns_no_weights_from_single_class_or_empty_input(spark):
    assert train_weights(spark, [(1, "a b"), (2, "a c")], [(1, 1), (2, 1)]) == {}
    assert train_weights(spark, [], []) == {}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "moron"), (1, None), (2, ""), (3, "moron idiot"), (3, "moron idiot")]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "toxicity"), Lexicon()
    )
    expected = [(None, 1), (1, 0), (2, 0), (3, 2), (3, 2)]
    assert bag(scored_df, "doc_id", "toxicity.n_matches") == Counter(expected)
    assert bag(scored_df, "score") == {("mine",): len(rows)}
    assert score_toxicity(documents(spark, []), Lexicon()).collect() == []
