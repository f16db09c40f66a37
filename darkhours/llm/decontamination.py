"""Finding the passages of a benchmark in a training corpus, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.llm.postings import PositionalIndex, extract_terms
from darkhours.llm.support.expressions import let, record
from darkhours.llm.support.tables import join_decisions, prepare_lookup_table, workspace
from darkhours.sources.scratch import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    slack: int = 0,
) -> DataFrame:
    """Search every whole text for the windows of the ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or a shorter item as a whole. With
    ``slack`` above 0 it also occurs where its words are up to so many places off. Each row of
    ``docs`` gives one row:

    - ``doc_id``, ``doc_key`` and ``n_words``;
    - ``hits``, the ``start`` and ``end`` word positions of all occurrences, in order;
    - ``n_hit``, the words inside any of them, and ``item_ids``, the sorted items they come from;
    - ``contaminated``: some words are hit, and they are at least ``percent`` of all.

    A null text has no words, in either table. Repeated rows and null ids of ``docs`` are judged
    like any other. Repeated items count once, and an item without an id hits words but is not
    listed. An empty corpus gives no rows, and an empty benchmark no hits.
    Other columns are ignored.
    """
    with workspace(docs.sparkSession) as keep:
        windows = materialize(
            _extract_benchmark_windows(benchmark, window), "benchmark-windows"
        )
        number = F.monotonically_increasing_id().alias("phrase_id")
        phrases = materialize(
            windows.select("terms").distinct().select("*", number), "phrases"
        )
        index = PositionalIndex.build(
            docs, phrases.select(F.explode("terms").alias("term"))
        )

        sources = windows.join(phrases, "terms").select(
            "phrase_id", "item_id", F.size("terms")
        )
        sources = materialize(
            sources.toDF("phrase_id", "item_id", "length"), "phrase-items"
        )
        found = index.search(phrases, slack).join(
            prepare_lookup_table(sources), "phrase_id"
        )
        hit = record(
            start=F.greatest("start", F.lit(0)), end=F.col("start") + F.col("length")
        )
        by_doc = found.groupBy("doc").agg(
            F.collect_set(hit).alias("hits"), F.collect_set("item_id").alias("item_ids")
        )

        report = index.documents().join(by_doc, "doc", "left").drop("doc")
        report = report.withColumns(
            {
                name: F.sort_array(F.coalesce(name, F.array()))
                for name in ("hits", "item_ids")
            }
        )
        report = report.withColumn(
            "n_hit", _count_covered_positions(F.col("hits"), F.col("n_words"))
        )
        enough = (F.col("n_hit") > 0) & (
            100 * F.col("n_hit") >= percent * F.col("n_words")
        )
        return keep(report.withColumn("contaminated", enough), "contamination")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **rule: int) -> DataFrame:
    """The rows that :func:`find_contamination` does not call contaminated, unchanged."""
    with workspace(docs.sparkSession) as keep:
        flagged = find_contamination(docs, benchmark, **rule).filter("contaminated")
        flagged = keep(flagged.select("doc_id", "doc_key").distinct(), "contaminated")
    return join_decisions(docs, prepare_lookup_table(flagged), "left_anti").select(
        "row.*"
    )


def _extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def slide(terms: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(terms) - window + 1, F.lit(1)))
        windows = F.transform(firsts, lambda first: F.slice(terms, first, window))
        return F.when(F.size(terms) > 0, windows)

    windows = F.explode(let(extract_terms(F.col("text")), slide)).alias("terms")
    return benchmark.select("item_id", windows).distinct()


def _count_covered_positions(hits: Column, n_words: Column) -> Column:
    """The number of a document's positions inside any of the sorted spans."""

    def add(state: Column, hit: Column) -> Column:
        reach = F.greatest(state["reach"], F.least(hit["end"], n_words))
        gained = reach - F.greatest(state["reach"], hit["start"])
        return record(total=state["total"] + gained, reach=reach)

    zero = F.lit(0).cast("bigint")
    return F.aggregate(hits, record(total=zero, reach=zero), add)["total"]
