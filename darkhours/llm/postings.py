"""Positional inverted index and phrase search over a corpus, using only built-in functions."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.llm.support.tables import doc_key, prepare_lookup_table, bloom_prefilter
from darkhours.operators.skew import join_lookup
from darkhours.sources.scratch import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"

# Sentinel term appended after each document's last word. Its posting holds the document id and key.
_END_MARKER = ""

# Number of most frequent vocabulary terms to partition separately, as searches rarely start there.
STOP_WORDS = 40


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase only A-Z. ASCII words use ``lower``, which is equivalent and much faster."""
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )


def extract_terms(text: Column) -> Column:
    """Tokenize text into normalized index terms. Null text gives an empty array."""
    return F.transform(_extract_words(text), _normalize_term)


@dataclass(frozen=True)
class PositionalIndex:
    """A postings table of ``term, doc, position``, where ``doc`` is a surrogate key per corpus row.

    It is partitioned by ``shelf`` into end markers, ``stop_words`` and all other terms. The table
    holds everything a search needs, so it can be saved and loaded into a new instance later.
    """

    postings: DataFrame
    stop_words: tuple[str, ...] = ()

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> "PositionalIndex":
        """Write the postings of every row of ``docs``, without a shuffle.

        If all searches will use a known ``vocabulary`` (one ``term`` row per occurrence), passing
        it filters out most postings of other terms. Without a vocabulary there are no stop words.
        """
        row_id = F.monotonically_increasing_id().alias("doc")
        words = F.concat(_extract_words(F.col("text")), F.array(F.lit(_END_MARKER)))
        exploded = docs.select(row_id, "doc_id", doc_key(), "text").select(
            "doc", "doc_id", "doc_key", F.posexplode(words).alias("position", "word")
        )
        doc_columns = [
            F.when(F.col("word") == _END_MARKER, F.col(c)).alias(c)
            for c in ("doc_id", "doc_key")
        ]
        postings = exploded.select(
            _normalize_term(F.col("word")).alias("term"),
            "doc",
            "position",
            *doc_columns
        )
        stop_words = []
        if vocabulary is not None:
            required_terms = vocabulary.union(
                docs.sparkSession.range(1).select(F.lit(_END_MARKER))
            )
            postings = bloom_prefilter(postings, required_terms, "term")
            term_counts = (
                vocabulary.groupBy("term").count().orderBy(F.desc("count"), "term")
            )
            stop_words = [row.term for row in term_counts.take(STOP_WORDS)]
        partition = F.when(F.col("term") == _END_MARKER, "ends").when(
            F.col("term").isin(stop_words), "stop"
        )
        with_partition = postings.withColumn("shelf", partition.otherwise("other"))
        return cls(materialize(with_partition, "postings", "shelf"), tuple(stop_words))

    def documents(self) -> DataFrame:
        """Return ``doc``, ``doc_id``, ``doc_key`` and ``n_words`` for every indexed row."""
        end_markers = self.postings.filter("shelf = 'ends'")
        return end_markers.selectExpr(
            "doc", "doc_id", "doc_key", "bigint(position) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of ``phrases``, a table with a unique ``phrase_id`` and ``terms``.

        Returns ``phrase_id``, ``doc`` and the ``start`` position, anchored on the phrase's rarest
        term. With ``slop`` above 0, every other term may be up to that many words from its expected
        position. This matches reordered and inserted words, and ``start`` may then be negative.

        The posting lists of the two rarest terms are intersected over the whole corpus, once per
        distinct term pair and offset. Few false positives remain, so the long posting lists of
        common terms are needed for only a few documents. Stop words rank as the most frequent.
        """
        anchor_postings = self._leading_lists(phrases)
        plans = materialize(
            self._rarest_first(phrases, anchor_postings), "phrase-plans"
        )
        anchors = plans.selectExpr(
            "phrase_id",
            "steps[0] AS one",
            "IF(get(steps, 1).is_stop = one.is_stop, steps[1], one) AS two",
            "struct(one.term AS rarest, two.term, two.offset - one.offset AS offset) AS pair",
        )
        pairs = materialize(anchors.select("pair").distinct(), "term-pairs")

        # There are far fewer terms than phrases, so prefiltering by term avoids shuffling common
        # terms even when the phrases need a shuffle.
        rare_terms = pairs.select(
            F.explode(F.array("pair.rarest", "pair.term")).alias("term")
        )
        rare_postings = materialize(
            bloom_prefilter(anchor_postings, rare_terms, "term"), "rare-postings"
        )

        anchored = rare_postings.join(
            prepare_lookup_table(pairs), F.col("term") == F.col("pair.rarest")
        )
        anchored = anchored.selectExpr("pair", "pair.*", "doc", "position AS start")
        candidates = _filter_positional_matches(anchored, rare_postings, slop).join(
            prepare_lookup_table(anchors), "pair"
        )
        candidates = candidates.selectExpr(
            "phrase_id", "doc", "start - one.offset AS start"
        )
        candidates = materialize(candidates, "phrase-candidates")

        candidate_postings = bloom_prefilter(
            self.postings.select("term", "doc", "position"), candidates, "doc"
        )
        steps = plans.select(
            "phrase_id", F.size("steps").alias("length"), F.inline("steps")
        )
        expected_terms = candidates.join(
            prepare_lookup_table(steps.drop("frequency")), "phrase_id"
        )
        matched = _filter_positional_matches(
            expected_terms, candidate_postings, slop
        ).groupBy("phrase_id", "doc", "start", "length")
        return (
            matched.count().filter("count = length").select("phrase_id", "doc", "start")
        )

    def _leading_lists(self, phrases: DataFrame) -> DataFrame:
        """Return the anchor postings, excluding stop words unless a phrase has no other terms."""
        only_stop_words = F.forall("terms", lambda term: term.isin(*self.stop_words))
        skip_stop_words = self.stop_words and phrases.filter(only_stop_words).isEmpty()
        pruned = self.postings.filter(
            "shelf = 'other'" if skip_stop_words else "shelf != 'ends'"
        )
        return pruned.select("term", "doc", "position")

    def _rarest_first(self, phrases: DataFrame, postings: DataFrame) -> DataFrame:
        """Build each phrase's ``steps``: its terms and offsets, rarest first.

        Phrases whose rarest term never occurs are dropped.
        """
        frequencies = postings.groupBy("term").agg(F.count("*").alias("frequency"))
        is_stop = F.col("term").isin(*self.stop_words).alias("is_stop")
        terms = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "term")
        )
        with_counts = join_lookup(terms, frequencies, ["term"], "left").fillna(
            0, ["frequency"]
        )
        steps = F.sort_array(
            F.collect_list(F.struct(is_stop, "frequency", "offset", "term"))
        )
        plans = with_counts.groupBy("phrase_id").agg(steps.alias("steps"))
        return plans.filter("steps[0].frequency > 0")


def _filter_positional_matches(
    expected_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep rows whose ``term`` occurs in their ``doc`` within ``slop`` of ``start + offset``."""
    position = F.col("position")
    if slop:
        nearby_positions = F.explode(F.sequence(position - slop, position + slop))
        postings = postings.select("doc", "term", nearby_positions.alias("position"))
    with_position = expected_terms.withColumn(
        "position", F.col("start") + F.col("offset")
    )
    return with_position.join(postings, ["doc", "position", "term"], "left_semi").drop(
        "position"
    )
