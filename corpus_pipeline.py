"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables, and processes the full output of the previous stage. All stages but the
last preserve their input columns, regardless of name. No stage truncates long texts, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkhours.llm.decontamination import drop_contaminated
from darkhours.llm.jaccard_join import drop_near_duplicates, find_similar_groups
from darkhours.llm.line_dedup import deduplicate_lines, find_line_subset_ids
from darkhours.llm.packing import pack_pieces
from darkhours.llm.quality import drop_low_quality
from darkhours.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    checksummed_pieces,
    quality_model,
    read_table,
)
from darkhours.llm.support.tables import workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null texts and those without words.

    Each row is scored only on its full text, so duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs, quality_model(docs, sf_dir), MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are
    unchanged, and rows with the same id and text are left for the next stage. There is no limit on
    line length.
    """
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("others"))
    without_text = F.col("others").withField("text", F.lit(""))
    deduped_df = deduplicate_lines(nested_df.withColumn("others", without_text))
    removed_count = F.col("n_exact") + F.col("n_near")
    row = F.col("others").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(removed_count > 0, length).otherwise(row["n_chars"])
        )
    filtered_df = deduped_df.filter(
        (removed_count == 0) | (removed_count < F.col("n_lines"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group connected by 80% similarity of five-word shingles.

    Line deduplication removes a near-duplicate's unchanged lines and leaves only the edited ones,
    which no longer resemble the source. Groups therefore use matches between the current texts as
    well as matches between their originals in ``sf_dir``.

    Null ids sort last, duplicate rows are kept once, and all null texts and texts without words are
    kept. Long texts are compared without truncation.
    """
    original_df = read_table(spark, sf_dir, "documents")
    original_groups_df = find_similar_groups(original_df).join(
        find_line_subset_ids(original_df, docs), "doc_id"
    )
    return drop_near_duplicates(docs, known_groups=original_groups_df)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps benchmark passages.

    Each row is evaluated only on its full text. Null texts and texts without words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its sequence position and ``ids``.

    Every row is packed regardless of its id, and a null or empty text yields only the end token. A
    very long text fills complete sequences first.
    """
    packed_df = pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage's output is materialized as Parquet in the shared folder, so losing an executor
    reruns the tasks of at most one stage. Only the final output is retained after the call.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with workspace(spark) as materialize_result:
        for name, stage in filter_stages:
            with workspace(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir), name)
        return materialize_result(last_stage(spark, docs, sf_dir), last_name)
