"""Score toxicity by the density of weighted lexicon terms, matched with Aho-Corasick."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.llm.folding import confusable_key, fold_words, are_confusable
from darkhours.llm.jaccard_join import find_similar_groups
from darkhours.llm.support.batches import apply_text_udf
from darkhours.llm.support.examples import sample_examples, text_key
from darkhours.llm.support.tables import workspace
from darkhours.sources.scratch import materialize

# Default lexicon of common English insults. Words that can also be harmless have lower weights.
INSULTS = {
    "asshole": 1.0,
    "bastard": 0.8,
    "clown": 0.4,
    "cretin": 1.0,
    "disgusting": 0.5,
    "dumb": 0.6,
    "dumbass": 1.0,
    "go to hell": 1.0,
    "idiot": 1.0,
    "idiots": 1.0,
    "imbecile": 1.0,
    "jerk": 0.6,
    "kill yourself": 2.0,
    "loser": 0.7,
    "moron": 1.0,
    "morons": 1.0,
    "pathetic": 0.6,
    "scum": 0.9,
    "shut up": 0.6,
    "stupid": 0.8,
    "trash": 0.4,
    "worthless": 0.6,
}

# Allowlist of phrases in which those words are harmless.
HARMLESS_PHRASES = (
    "bastard sword",
    "circus clown",
    "clean and jerk",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "pathetic fallacy",
    "shut up shop",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Assumed probability that a text containing an abusive word is toxic.
_ABUSIVE_PRECISION = 0.8


class Lexicon:
    """Weighted words and phrases, with exception phrases that suppress matches inside them.

    Density is the total match weight divided by the sum of the word count and ``padding_words``,
    which limits the effect of one word on a short text. The score is 0.5 at ``half_density``.
    """

    def __init__(
        self,
        weights: Mapping[str, float] = INSULTS,
        exceptions: Iterable[str] = HARMLESS_PHRASES,
        half_density: float = 0.004,
        padding_words: int = 200,
    ):
        self._half_density = half_density
        self._padding_words = padding_words
        sorted_terms = sorted(weights.items(), key=lambda entry: (-entry[1], entry[0]))
        entries_by_key = defaultdict(list)
        for term, weight in [*((phrase, None) for phrase in exceptions), *sorted_terms]:
            if words := fold_words(term):
                entries_by_key[confusable_key(_join_and_pad(words))].append(
                    (_join_and_pad(words), term, weight)
                )
        self._automaton = ahocorasick.Automaton()
        for key, entries in entries_by_key.items():
            self._automaton.add_word(key, (len(key), entries))
        self._automaton.make_automaton()

    def assess(self, text: str) -> dict:
        """Return the ``score``, ``n_matches`` and distinct matched ``terms`` for one text."""
        words = fold_words(text)
        matches = list(self._matches(_join_and_pad(words)))
        density = sum(weight for _, weight in matches) / max(
            len(words) + self._padding_words, 1
        )
        return {
            "score": density / (density + self._half_density),
            "n_matches": len(matches),
            "terms": sorted({term for term, _ in matches}),
        }

    def assess_all(self, texts: pa.Array) -> pa.Array:
        """Apply :meth:`assess` to each text in a batch."""
        fields = {
            "score": pa.float64(),
            "n_matches": pa.int64(),
            "terms": pa.list_(pa.string()),
        }
        return pa.array(
            [self.assess(text) for text in texts.to_pylist()], pa.struct(fields)
        )

    def _matches(self, folded_text: str) -> Iterator[tuple[str, float]]:
        """Yield matched terms and weights from left to right, skipping those inside an exception.

        Exceptions sort before terms with the same start offset.
        """
        exception_end = -1
        for _, is_term, end, term, weight in sorted(self._spans(folded_text)):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                yield term, weight

    def _spans(
        self, folded_text: str
    ) -> Iterator[tuple[int, bool, int, str, float | None]]:
        """Find candidate spans by confusable key and yield the first verified entry for each."""
        candidates = (
            self._automaton.iter(confusable_key(folded_text))
            if len(self._automaton)
            else ()
        )
        for last_index, (length, entries) in candidates:
            start = last_index + 1 - length
            end = last_index + 1
            for folded_term, term, weight in entries:
                if are_confusable(folded_term, folded_text[start:end]):
                    yield start, weight is not None, end, term, weight
                    break


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``toxicity`` struct with the full text's ``score`` (0 to 1), ``n_matches``, ``terms``.

    Terms match whole words after :func:`fold_words`, where "1" can match "i" or "l". Overlapping
    terms all count, but only the highest-weighted term counts for an identical span. Null or empty
    text scores 0. All rows are preserved regardless of id, and empty input gives empty output. No
    shuffle is required. An existing ``toxicity`` column is replaced.
    """
    schema = "score double, n_matches long, terms array<string>"
    return docs.withColumn(
        "toxicity", apply_text_udf(docs.sparkSession, lexicon.assess_all, schema)
    )


def learn_weights(
    docs: DataFrame,
    labels: DataFrame,
    expected_terms: int = 200,
    max_examples: int = 10_000,
) -> dict[str, float]:
    """Learn abusive word weights from documents whose ``doc_id`` has a ``label`` (1 toxic, 0 not).

    Up to ``max_examples`` distinct, untruncated texts are sampled by hash. Each word is modelled as
    either abusive (found mostly in toxic texts) or neutral (found in them by chance), with a prior
    of ``expected_terms`` abusive words in the vocabulary. A word's weight is its posterior
    probability of being abusive times the fraction of its texts that are toxic. Words with a weight
    of at least 0.1 are returned. Each word counts once per group of verified near-duplicates, so a
    heavily duplicated text cannot inflate the weights of its neutral words.

    Null ids, texts and labels are ignored, and an id with both labels is treated as toxic. The
    result is empty unless both classes have examples, so empty input gives an empty result.
    """
    doc_labels = labels.select("doc_id", "label").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg((F.max("label") > 0).alias("toxic"))
    texts = docs.select("doc_id", "text").dropna()
    keys = (
        texts.select("doc_id", text_key())
        .join(doc_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    words = F.explode(
        apply_text_udf(docs.sparkSession, _distinct_words, "array<string>")
    ).alias("word")
    with workspace(docs.sparkSession):
        sample = materialize(
            sample_examples(texts, keys, F.col("text_key"), max_examples), "sample"
        )
        sample = sample.select(
            F.xxhash64("text_key", "toxic").alias("doc_id"), "text", "toxic"
        )
        occurrences = sample.join(find_similar_groups(sample), "doc_id").select(
            "component_id", "toxic", words
        )
        counts = occurrences.distinct().groupBy("word")
        counts = counts.agg(
            F.count_if("toxic").alias("bad"), F.expr("count_if(NOT toxic) AS good")
        )
        return _compute_term_weights(materialize(counts, "word-labels"), expected_terms)


def _compute_term_weights(counts: DataFrame, expected_terms: int) -> dict[str, float]:
    n_toxic, n_clean = F.col("bad"), F.col("good")
    vocab_size, total_toxic, total_clean = counts.agg(
        F.count("*"), F.sum(n_toxic), F.sum(n_clean)
    ).first()
    if not total_toxic or not total_clean:
        return {}
    base_rate = total_toxic / (total_toxic + total_clean)
    abusive_precision = max(_ABUSIVE_PRECISION, (1 + base_rate) / 2)
    log_odds = (
        math.log(min(expected_terms / vocab_size, 0.02))
        + n_toxic * math.log(abusive_precision / base_rate)
        + n_clean * math.log((1 - abusive_precision) / (1 - base_rate))
    )
    weight = F.round(n_toxic / (n_toxic + n_clean) / (1 + F.exp(-log_odds)), 6).alias(
        "weight"
    )
    term_weights = (
        counts.filter(n_toxic > 1).select("word", weight).filter("weight >= 0.1")
    )
    return dict(term_weights.collect())


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = [list(set(fold_words(text))) for text in texts.to_pylist()]
    return pa.array(words, pa.list_(pa.string()))
