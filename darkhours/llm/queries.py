"""Predefined corpus jobs with production settings. Each job takes ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkhours.llm.decontamination import find_contamination
from darkhours.llm.fill_in_middle import fill_in_middle, restore_original_text
from darkhours.llm.grid import scaled_squared_deviation, quantize_vector
from darkhours.llm.jaccard_join import find_similar_groups
from darkhours.llm.language import fit_language_model, identify_languages
from darkhours.llm.line_dedup import deduplicate_lines
from darkhours.llm.neighbours import nearest_neighbours
from darkhours.llm.packing import split_into_pieces, pack_pieces
from darkhours.llm.partenum import Similarity
from darkhours.llm.personal_data import RECOGNIZERS, scan_personal_data
from darkhours.llm.quality import QualityModel, fit_quality_model, score_quality
from darkhours.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from darkhours.llm.suffix_tree import fit_suffix_tree, score_texts
from darkhours.llm.tokens import tokenize
from darkhours.llm.toxicity import INSULTS, Lexicon, learn_weights, score_toxicity
from darkhours.llm.whitening import fit_whitening, whiten
from darkhours.sources.scratch import materialize, scratch_scope

NEAR_DUPLICATES = Similarity(width=4, threshold=0.85)
MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096

# Embeddings are quantized to an integer grid before whitening, given steps per unit and an offset.
GRID_STEPS = 64
GRID_OFFSET = 1_000_000
WHITENED_COMPONENTS = 16


@dataclass(frozen=True)
class HoldoutFold:
    """A holdout split of the documents where ``crc32(doc_id) % modulus == remainder``."""

    modulus: int
    remainder: int

    def held_out(self) -> Column:
        """Return the holdout flag. It is null for null ids, which excludes them from both splits."""
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.modulus == self.remainder).alias("held_out")

    def training_labels(
        self, spark: SparkSession, data_dir: str, label_col: str
    ) -> DataFrame:
        """Read ``doc_id`` and ``label_col`` (as ``label``) from the training split of ``labels``."""
        labels = read_table(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", F.col(label_col).alias("label"))


LANGUAGE_FOLD = HoldoutFold(3, 1)
QUALITY_FOLD = HoldoutFold(4, 2)
TOXICITY_FOLD = HoldoutFold(5, 0)
LIKELIHOOD_FOLD = HoldoutFold(10, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL reference implementation of the named job."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", *_span_summary(F.col("secrets"), list(SECRET_PATTERNS))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the always-reported kinds."""
    scanned = scan_personal_data(read_table(spark, data_dir, "documents"))
    base_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.always_reported
    ]
    top_score = F.coalesce(F.array_max("personal_data.score"), F.lit(0.0)).alias(
        "top_score"
    )
    return scanned.select(
        "doc_id", *_span_summary(F.col("personal_data"), base_kinds), top_score
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~LANGUAGE_FOLD.held_out()))
    prediction = [F.col("language.lang").alias("lang_pred"), "language.score"]
    return identify_languages(docs, model).select(
        "doc_id", LANGUAGE_FOLD.held_out(), *prediction
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, returning each text with counts."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_similar_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATES
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(docs, data_dir))
    return scored.select(
        "doc_id", *_prediction_columns(QUALITY_FOLD, F.col("quality"), MIN_QUALITY)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with the insult lexicon and learned weights, holding out a fifth of labels."""
    docs = read_table(spark, data_dir, "documents")
    learned_weights = learn_weights(
        docs, TOXICITY_FOLD.training_labels(spark, data_dir, "toxic")
    )
    scored = score_toxicity(docs, Lexicon(INSULTS | learned_weights))
    return scored.select(
        "doc_id",
        *_prediction_columns(TOXICITY_FOLD, F.col("toxicity.score"), MIN_TOXICITY),
    )


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of its output and restored text."""
    infills = fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id", "infill.*"
    )
    return infills.select(
        *infills.drop("output").columns,
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first 16 whitened components, fitted on distinct quantized vectors.

    Vectors that cannot be whitened or that overflow the 64-bit grid are dropped.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    points = vectors.select(
        "vec_id", quantize_vector("embedding", GRID_STEPS, GRID_OFFSET).alias("point")
    )
    with scratch_scope():
        distinct_points = materialize(points.select("point").distinct(), "grid-points")
        model = fit_whitening(distinct_points, WHITENED_COMPONENTS, "point")
        deviation = scaled_squared_deviation(
            distinct_points, "point", model.n, model.dimensions
        )
    whitened = whiten(points.withColumn("deviation", deviation), model, "point")
    whitened = whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    )
    return whitened.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("at")]
        .alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a tenth of them from training."""
    docs = read_table(spark, data_dir, "documents")
    with scratch_scope() as materialize_result:
        tree = fit_suffix_tree(docs.filter(~LIKELIHOOD_FOLD.held_out()))
        scores = score_texts(docs, tree).select(
            "doc_id",
            LIKELIHOOD_FOLD.held_out(),
            "n_tokens",
            "n_known",
            F.lit(tree.tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
        )
        return materialize_result(scores, "likelihoods")


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on ``docs`` using the training split of the labels in ``data_dir``."""
    labels = QUALITY_FOLD.training_labels(docs.sparkSession, data_dir, "quality")
    return fit_quality_model(docs, labels)


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and split documents into pieces for packing, each with a CRC-32 of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = split_into_pieces(tokenize(docs, path, END_ID), SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _prediction_columns(
    fold: HoldoutFold, score: Column, threshold: float
) -> list[Column]:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return [fold.held_out(), score.alias("score"), predicted]


def _span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column) -> Column:
        labels = F.transform(
            selected, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
