"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby 1996).

A state is a context of up to a few words, and its parent is the same context without the first
word. Each token is predicted from the state matching the longest suffix of the preceding words.

The root uses additive smoothing: a word seen ``c`` times has probability
``(c + a) / (N + a(V + 1))``, and all unknown words share one extra vocabulary entry. Other states
discount each count by one and redistribute that mass (``backoff``) according to the parent's
distribution, so a word seen only once after a context needs no row.

The tree grows with the corpus, so it is stored as DataFrames and no task holds more than a shard.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.errors import InvalidRequest
from darkhours.llm.gram_lookup import sum_weights
from darkhours.llm.support.tables import get_broadcast_row_limit, workspace
from darkhours.llm.word_grams import count_repeated_grams, count_words, extend_gram
from darkhours.operators.skew import join_lookup
from darkhours.sources.frames import union_all
from darkhours.sources.scratch import materialize

# An n-gram's cyclic hash loses up to one of its 64 bits per word.
MAX_DEPTH = 8


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree trained on ``tokens`` tokens, with one DataFrame per n-gram length.

    A ``gram`` with count ``n`` has up to two rows. One holds its ``lift``, the log10 of the factor
    by which that row increases the probability of its last word. If the n-gram is a state, another
    holds the log10 of its ``backoff`` weight. ``unknown`` is the root's log10 probability of an
    out-of-vocabulary word.
    """

    grams: list[DataFrame]
    tokens: int
    unknown: float


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 8,
    min_gain: float = 1.0,
    pseudocount: float = 0.1,
) -> SuffixTree:
    """Fit on each full ``text``, tokenized into ASCII-lowercased words followed by an end token.

    Candidates are contexts of up to ``max_depth`` tokens seen at least ``min_count`` times. A
    candidate passes if its count times its Kullback-Leibler divergence from its parent is at least
    ``min_gain`` nats per stored probability; 1 corresponds to the Akaike information criterion.
    Passing candidates and their suffixes become the states.

    Null texts are treated as empty and contribute only the end token. Rows are not deduplicated.
    Empty input produces a root with an empty vocabulary. Words and n-grams are identified by 64-bit
    hashes. Other columns are ignored.
    """
    if not 0 <= max_depth <= MAX_DEPTH or min_count < 2 or pseudocount <= 0:
        raise InvalidRequest(
            f"Need max_depth 0 to {MAX_DEPTH}, min_count > 1 and pseudocount > 0"
        )
    with workspace(docs.sparkSession) as materialize_result:
        word_counts = materialize(count_words(docs), "word-counts")
        n_tokens, vocab_size = word_counts.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        smoothed_total = n_tokens + pseudocount * (vocab_size + 1)
        smoothed_count = F.col("n") + pseudocount
        root = word_counts.selectExpr("word AS gram", "n", "0L AS suffix")
        levels = [
            root.withColumns(
                {
                    "p": smoothed_count / smoothed_total,
                    "lift": F.log10(smoothed_count / pseudocount),
                }
            )
        ]
        # Shuffle one n-gram length at a time to cap disk usage at about ten bytes per token.
        gram_counts = (
            count_repeated_grams(docs, depth + 1, word_counts, n_tokens)
            for depth in range(max_depth)
        )
        for counts in [materialize(df, "counts") for df in gram_counts]:
            levels.append(_smooth_probabilities(counts, levels[-1], min_count))

        # Keep rows for frequent n-grams even without a lift, so these hot keys do not skew a shard.
        is_frequent = (
            F.col("n").cast("double") * get_broadcast_row_limit(docs.sparkSession)
            >= n_tokens
        )
        state_template = word_counts.selectExpr(
            "word AS context", "word AS parent", "n AS total", "0D AS backoff"
        )
        tables, child_states = [], state_template.limit(0)
        for depth in range(max_depth, -1, -1):
            edges = levels[depth]
            states = child_states.selectExpr(
                "context AS gram", "total AS n", "log10(backoff) AS backoff"
            )
            if depth:
                child_states = materialize(
                    _select_states(edges, child_states, min_gain), "states"
                )
                selected_contexts = child_states.selectExpr(
                    "context", "true AS kept"
                ).hint("shuffle_hash")
                edges = edges.join(selected_contexts, "context", "left").filter(
                    F.col("kept") | is_frequent
                )
                edges = edges.withColumn("lift", F.expr("IF(kept, lift, NULL)"))
            table = edges.select("gram", "n", "lift").unionByName(
                states, allowMissingColumns=True
            )
            tables.append(materialize_result(table, "suffix-tree"))
    return SuffixTree(tables[::-1], n_tokens, math.log10(pseudocount / smoothed_total))


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 scores for each input row.

    ``score`` is the log probability of the full text under the tree; ``base_score`` uses only the
    root. The states matching a token's context form the path from the root to the longest matching
    suffix, and the lifts and backoffs along that path add up to that state's log probability.
    Scoring therefore reduces to summing them over the text's n-grams.

    Null and empty texts consist of only the end token, and long texts are not truncated. Rows are
    scored by their text, so ids may be duplicated or null. Empty input produces no rows, and a tree
    with an empty vocabulary scores every text 0. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as materialize_result:
        unigrams, *higher_order_grams = (table.fillna(0.0) for table in tree.grams)
        unigrams = unigrams.selectExpr("*", "double(lift > 0) AS known")
        unigram_sums = sum_weights(
            docs, 0, unigrams, ["known", "lift", "backoff"], tree.tokens
        )
        depth_gains = [unigram_sums.selectExpr("doc", "backoff AS gain")]
        for depth, table in enumerate(higher_order_grams, start=1):
            gains = table.selectExpr("*", "lift + backoff AS gain")
            depth_gains.append(sum_weights(docs, depth, gains, ["gain"], tree.tokens))
        # Duplicate rows appear at every depth, so scale the average to avoid double counting.
        gains = (
            union_all(depth_gains)
            .groupBy("doc")
            .agg((F.avg("gain") * len(depth_gains)).alias("gain"))
        )
        base_score = F.col("doc.n_tokens") * tree.unknown + F.col("lift")
        scores = join_lookup(unigram_sums, gains.hint("shuffle_hash"), ["doc"]).select(
            "doc.doc_id",
            "doc.n_tokens",
            F.col("known").cast("bigint").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain")).alias("score"),
        )
        return materialize_result(scores, "text-scores")


def _smooth_probabilities(
    counts: DataFrame, lower_order: DataFrame, min_count: int
) -> DataFrame:
    """Compute word probabilities given a candidate context (``p``) and its parent (``inherited``).

    Each n-gram's context and ``suffix`` are themselves n-grams in ``lower_order``.
    """
    frequent = lower_order.filter(F.col("n") >= min_count)
    candidates = frequent.selectExpr(
        "gram AS context", "suffix AS parent", "n AS total"
    )
    discounted_totals = counts.groupBy("context").agg(F.expr("sum(n - 1) AS own"))
    contexts = discounted_totals.join(candidates.hint("shuffle_hash"), "context")
    edges = join_lookup(counts, contexts.hint("shuffle_hash"), ["context"])
    edges = edges.withColumn("suffix", extend_gram("parent", "word"))
    parent_probs = lower_order.selectExpr("gram AS suffix", "p AS inherited").hint(
        "shuffle_hash"
    )
    smoothed = materialize(
        edges.join(parent_probs, "suffix").drop("suffix"), "distributions"
    )
    key_columns = {
        "gram": extend_gram("context", "word"),
        "suffix": extend_gram("parent", "word"),
    }
    return smoothed.withColumns(key_columns).selectExpr(
        "*",
        "(total - own) / total AS backoff",
        "(n - 1) / total + backoff * inherited AS p",
        "log10(p / (backoff * inherited)) AS lift",
    )


def _select_states(
    edges: DataFrame, child_states: DataFrame, min_gain: float
) -> DataFrame:
    """Select the contexts at one depth that diverge from their parent or have a child state."""
    divergence = (
        "sum(p * ln(p / inherited)) + backoff * (1 - sum(inherited)) * ln(backoff)"
    )
    candidates = edges.groupBy("context", "parent", "total", "backoff").agg(
        (F.expr(f"total * ({divergence})") >= min_gain * F.count("*")).alias("diverges")
    )
    parents = child_states.selectExpr(
        "parent AS context", "true AS has_child"
    ).distinct()
    flagged = candidates.join(parents.hint("shuffle_hash"), "context", "left")
    return flagged.filter("diverges OR has_child").select(
        "context", "parent", "total", "backoff"
    )
