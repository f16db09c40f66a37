"""Tests for k-NN quality scoring against a reference loop, using deliberately corrupted texts."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from darkhours.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    sqrt_term_frequencies,
)
from tests.llm.corpus import (
    bag,
    documents,
    random_text,
    random_words,
    table,
    with_conflicting_columns,
)

TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(sorted(words[:3] * len(words))),
)


def examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    word_lists = [random_words(rng, rng.randint(20, 120)) for _ in range(count)]
    return [
        (" ".join(words), 1) if n % 2 else (rng.choice(TEXT_CORRUPTIONS)(words), 0)
        for n, words in enumerate(word_lists)
    ]


def fit(spark, rows, labels, **kwargs):
    labels_df = with_conflicting_columns(
        table(spark, labels, "doc_id bigint, label int")
    )
    return fit_quality_model(
        with_conflicting_columns(documents(spark, rows)), labels_df, **kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*examples(16, 300), strict=True)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "stray"),
        (900, None),
        (901, "unmarked"),
    ]
    label_rows = [
        *enumerate(labels),
        (1, 1),
        (None, 1),
        (900, 1),
        (901, None),
        (902, 0),
    ]
    return fit(spark, rows, label_rows, max_examples=200)


def test_training_set_respects_max_examples(model):
    assert 199 <= len(model.labels) <= 200


def test_unseen_texts_are_classified_correctly(spark, model):
    texts, labels = zip(*examples(17, 200), strict=True)
    scored = sorted(score_quality(documents(spark, enumerate(texts)), model).collect())
    assert [int(row.quality >= 0.7) for row in scored] == list(labels)


def test_batched_knn_scores_match_reference_loop(model):
    rng = random.Random(18)
    model = replace(
        model, labels=np.array([rng.random() < 0.5 for _ in model.labels], float)
    )
    texts = [
        f"{random_text(rng, 60)} {' | '.join(random_words(rng, n))}" for n in range(150)
    ]
    scores = model.score(pa.array(texts)).to_pylist()
    assert any(0.1 < score < 0.9 for score in scores)
    for text, score in zip(texts, scores, strict=True):
        vector = (
            sqrt_term_frequencies(pa.array([text]), model.word_buckets)[0]
            @ model.projection
        )
        cosines = np.array(
            [vector @ other / np.linalg.norm(vector) for other in model.vectors]
        )
        nearest = np.argsort(-cosines)[: model.neighbours]
        weights = np.exp(model.sharpness * cosines[nearest])
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=weights), abs=1e-6
        )


def test_latent_space_matches_truncated_svd(spark):
    texts, labels = zip(*examples(25, 80), strict=True)
    model = fit(spark, enumerate(texts), enumerate(labels), dimensions=8)
    sqrt_tf = sqrt_term_frequencies(pa.array(texts), model.word_buckets)
    tfidf = sqrt_tf * (1 + np.log(81 / (1 + (sqrt_tf > 0).sum(axis=0))))
    u, singular_values, _ = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    )
    latent = u[:, :8] * singular_values[:8]
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    assert model.vectors @ model.vectors.T == pytest.approx(latent @ latent.T, abs=1e-4)


def test_learns_labels_that_depend_only_on_vocabulary(spark):
    rng = random.Random(26)
    common, *topics = (random_words(rng, 1000) for _ in range(3))
    texts = [
        " ".join(rng.choices(common, k=60) + rng.choices(topics[n % 2], k=60))
        for n in range(1200)
    ]
    model = fit(spark, enumerate(texts[:1000]), [(n, n % 2) for n in range(1000)])
    predicted = model.score(pa.array(texts[1000:])).to_numpy() >= 0.5
    assert np.mean(predicted == np.arange(200) % 2) > 0.97


def test_very_long_text_is_scored_without_truncation(model):
    rng = random.Random(19)
    text = f"{random_text(rng, 2000)} {' | '.join(random_words(rng, 300_000))}"
    assert model.score(pa.array([text]))[0].as_py() < 0.3


def test_all_tied_neighbours_contribute_to_score(spark):
    rows = [(n, "one and the same") for n in range(4)]
    tied_model = fit(spark, rows, [(0, 1), (1, 0), (2, 0), (3, 0)], neighbours=1)
    assert tied_model.score(pa.array(["one and the same"])).to_pylist() == [0.25]


def test_empty_model_rejects_only_blank_texts(spark):
    assert fit(spark, [], []).score(pa.array(["any text", " "])).to_pylist() == [
        1.0,
        0.0,
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    clean_text = random_text(random.Random(20), 80)
    rows = [(None, clean_text), (1, None), (2, ""), (3, clean_text), (3, clean_text)]
    docs = with_conflicting_columns(documents(spark, rows), "quality")
    scores = bag(score_quality(docs, model), "doc_id", "quality")
    assert scores == Counter([(None, 1.0), (1, 0.0), (2, 0.0), (3, 1.0), (3, 1.0)])
    output_rows = bag(drop_low_quality(docs, model, 0.7), "doc_id", "quality")
    assert output_rows == {(None, "mine"): 1, (3, "mine"): 2}
    assert score_quality(documents(spark, []), model).collect() == []
