"""Prefix filtering to separate texts whose signatures match only because of a shared template.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). With
shingles sorted rarest first, two sets that overlap in ``n`` shingles share one that is followed by
at least ``n - 1`` others in both sets. Template shingles sort last and are pruned.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darkhours.llm.partenum import Similarity
from darkhours.llm.support.batches import apply_text_udf
from darkhours.sources.scratch import materialize


def assign_cohorts_by_rare_shingles(
    texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``cohort, text_key`` for distinct ``texts`` so that each similar pair shares a cohort.

    A cohort's id is its minimum ``text_key``. Most texts with no similar text get no cohort.
    """

    def extract_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            shingles.view("int64") for shingles in similarity.shingle_sets(batch)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    shingles = apply_text_udf(
        texts.sparkSession, extract_shingles, "array<long>"
    ).alias("shingles")
    text_shingles = texts.select("text_key", shingles).select(
        "text_key",
        F.expr("bigint(size(shingles)) AS size"),
        F.explode("shingles").alias("shingle"),
    )
    repeated = materialize(
        text_shingles.groupBy("shingle").count().filter("count > 1"),
        "repeated-shingles",
    )
    frequency_window = Window.partitionBy("text_key").orderBy(
        F.desc("count"), "shingle"
    )
    ranked = text_shingles.join(repeated.hint("shuffle_hash"), "shingle")
    ranked = ranked.withColumn(
        "place", F.row_number().over(frequency_window).cast("bigint")
    )

    # Apply two minimum-overlap bounds: for any similar set, and for one of equal or larger size.
    numerator, denominator = similarity.ratio
    rare_shingles = ranked.filter(
        f"place * {denominator} >= size * {numerator}"
    ).selectExpr(
        "text_key",
        "shingle",
        f"place * {denominator + numerator} >= size * {2 * numerator} AS suffices",
    )
    rare_shingles = materialize(rare_shingles, "rare-shingles")
    buckets = rare_shingles.groupBy("shingle").agg(
        F.min("text_key").alias("cohort"),
        F.expr("count(*) > 1 AND bool_or(suffices) AS promising"),
    )
    assignments = rare_shingles.join(
        materialize(buckets.filter("promising"), "rare-buckets"), "shingle"
    )
    return assignments.select("cohort", "text_key").distinct()
