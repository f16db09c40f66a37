"""Text quality scoring with a k-nearest-neighbours classifier over latent semantic analysis (LSA).

Each text is a bag of terms from four feature groups: hashed words, word shapes, word lengths and
repetition flags. The latent space is spanned by the leading singular vectors of the labelled
texts' TF-IDF matrix.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.llm.support.batches import (
    Words,
    to_byte_buffer,
    apply_text_udf,
    rolling_hashes,
    mix64,
)
from darkhours.llm.support.tables import workspace
from darkhours.operators.numbering import get_first_per_group
from darkhours.sources.scratch import materialize

# A word's shape combines the character class of its last byte with the set of classes it contains.
# Lowercase and non-ASCII letters are class 0.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_COUNT = len(_CHARACTER_CLASSES) + 1

# Sizes of the feature groups other than hashed words.
_SHAPE_COUNT = _CLASS_COUNT << _CLASS_COUNT
_LENGTH_BUCKET_COUNT = 24
_REPEAT_TYPE_COUNT = 4

_TEXT_BATCH_SIZE = 128


def _feature_group_sizes(word_buckets: int) -> tuple[int, ...]:
    return word_buckets, _SHAPE_COUNT, _LENGTH_BUCKET_COUNT, _REPEAT_TYPE_COUNT


def sqrt_term_frequencies(texts: pa.Array, word_buckets: int) -> np.ndarray:
    """Return square-rooted relative term frequencies, one row per text and one column per term."""
    words = Words.of(texts)
    if not len(words.codes):
        return np.zeros((len(texts), sum(_feature_group_sizes(word_buckets))))
    text_indices = words.owners()
    hashes = words.hashes()
    data, offsets = to_byte_buffer(words.vocabulary)
    feature_groups = (
        (hashes % word_buckets).astype(np.intp),
        _word_shapes(data, offsets)[words.codes],
        np.diff(offsets).clip(max=_LENGTH_BUCKET_COUNT - 1)[words.codes],
        _repetition_flags(hashes + mix64(text_indices.astype(np.uint64))),
    )
    counts = [
        np.bincount(text_indices * size + terms, minlength=len(texts) * size).reshape(
            -1, size
        )
        for terms, size in zip(
            feature_groups, _feature_group_sizes(word_buckets), strict=True
        )
    ]
    return np.sqrt(np.hstack(counts) / np.diff(words.bounds).clip(min=1)[:, None])


def _word_shapes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    byte_to_class = np.zeros(256, np.intp)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, start=1):
        byte_to_class[list(chars.encode())] = class_id
    classes = byte_to_class[data]
    class_masks = np.bitwise_or.reduceat(1 << classes, offsets[:-1])
    return classes[offsets[1:] - 1] << _CLASS_COUNT | class_masks


def _repetition_flags(hashes: np.ndarray) -> np.ndarray:
    """Flag words that repeat the previous word (bit 0) or end a previously seen trigram (bit 1).

    Hashes must be salted per text so that repeats are not detected across texts.
    """
    flags = np.zeros(len(hashes), np.intp)
    flags[1:] = hashes[1:] == hashes[:-1]
    # Codes are assigned in first-seen order, so any code at or below the running max is a repeat.
    codes = pa.array(rolling_hashes(hashes, 3)).dictionary_encode().indices.to_numpy()
    flags[3:] += 2 * (codes[1:] <= np.maximum.accumulate(codes)[:-1])
    return flags


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-12)


@dataclass(frozen=True)
class QualityModel:
    """The LSA projection matrix and the labelled examples as unit vectors in the latent space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float
    word_buckets: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the similarity-weighted mean label of each text's nearest neighbours."""
        features = sqrt_term_frequencies(texts, self.word_buckets)
        scores = features.any(axis=1).astype(float)
        if len(self.labels):
            for start in range(0, len(texts), _TEXT_BATCH_SIZE):
                batch = slice(start, start + _TEXT_BATCH_SIZE)
                scores[batch] *= self._vote(
                    _normalize_rows(features[batch] @ self.projection)
                )
        return pa.array(scores.round(6))

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        cosines = vectors @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        kth_cosine = np.partition(cosines, -k, axis=1)[:, [-k]]
        rows, cols = np.nonzero(cosines >= kth_cosine - 1e-12)
        weights = np.exp(
            self.sharpness * (cosines[rows, cols] - cosines.max(axis=1)[rows])
        )
        return np.bincount(rows, weights * self.labels[cols]) / np.bincount(
            rows, weights
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    dimensions: int = 32,
    neighbours: int = 10,
    sharpness: float = 30.0,
    word_buckets: int = 1024,
) -> QualityModel:
    """Fit on the documents whose ``doc_id`` has a ``label`` (1 good, 0 bad) in ``labels``.

    At most ``max_examples`` are sampled by id hash, which bounds the data collected and broadcast.
    A neighbour's weight decays by a factor of e per ``1 / sharpness`` drop in cosine similarity.
    Words are hashed into ``word_buckets`` buckets. More buckets reduce hash collisions, but each
    costs four bytes per example during fitting.

    Null ids, null labels and texts without words are ignored. Multiple labels for an id are
    averaged, and documents are deduplicated by id. Empty input produces a model with no examples.
    """
    doc_labels = labels.select("doc_id", "label").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    extract_features = partial(_term_feature_arrays, word_buckets=word_buckets)
    terms = apply_text_udf(docs.sparkSession, extract_features, "array<float>").alias(
        "terms"
    )
    with workspace(docs.sparkSession):
        sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        sampled_labels = F.broadcast(materialize(sampled_labels, "quality-examples"))
        examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        examples = get_first_per_group(examples, ["doc_id"], ["text"])
        table = examples.select("doc_id", "label", terms).toArrow()

    # Keep the rows as views of the Arrow table so that only the required ones are copied, once.
    rows = table["terms"].to_numpy()
    valid_indices = [i for i in np.argsort(table["doc_id"].to_numpy()) if rows[i].any()]
    features = np.array([rows[i] for i in valid_indices]).reshape(
        -1, sum(_feature_group_sizes(word_buckets))
    )
    idf = 1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    batches = np.array_split(features, len(features) // _TEXT_BATCH_SIZE + 1)
    tfidf_batches = (_normalize_rows(batch * idf) for batch in batches)
    _, eigenvectors = np.linalg.eigh(sum(batch.T @ batch for batch in tfidf_batches))
    projection = (
        idf[:, None] * eigenvectors[:, -max(min(dimensions, len(features)), 1) :]
    )
    vectors = np.vstack([_normalize_rows(batch @ projection) for batch in batches])
    example_labels = table["label"].to_numpy()[valid_indices]
    return QualityModel(
        projection, vectors, example_labels, neighbours, sharpness, word_buckets
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` score (0 to 1) from the full text's exact cosine similarity to all examples.

    Examples tied with the k-th neighbour are included. Null texts and texts without words score 0.
    If the model has no examples, all other texts score 1. All rows are preserved regardless of id,
    and empty input produces empty output. No shuffle is required. An existing ``quality`` column
    is overwritten.
    """
    return docs.withColumn(
        "quality", apply_text_udf(docs.sparkSession, model.score, "double")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the unmodified rows whose :func:`score_quality` score is at least ``min_score``."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("quality") >= min_score).select("row.*")


def _term_feature_arrays(texts: pa.Array, word_buckets: int) -> pa.Array:
    features = sqrt_term_frequencies(texts, word_buckets).astype(np.float32)
    offsets = np.arange(0, features.size + 1, features.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, features.ravel())
