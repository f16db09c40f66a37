"""Classify free-text legacy causes into the cause details of the new schema.

Cause text varies between utilities in separators, case, accents, wording and typos. Character
trigrams of the normalized text are robust to these differences, and naive Bayes trains on a few
hundred labels in a single pass while tolerating occasional label noise.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.errors import InvalidRequest
from darkhours.functions.text import normalize_cause

_SMOOTHING = 0.01


def _with_trigrams(df: DataFrame, text_col: str) -> DataFrame:
    """Add a character ``trigrams`` column. Padding ensures even empty text has one trigram."""
    normalized = F.regexp_replace(normalize_cause(text_col), r"[^\p{L}\p{N}]+", " ")
    padded = F.concat(F.lit("  "), normalized, F.lit(" "))
    return df.withColumn(
        "trigrams", F.regexp_extract_all(padded, F.lit("(?=(...))."), 1)
    )


@dataclass(frozen=True)
class CauseModel:
    """A fitted classifier and the cause detail for each class index."""

    classifier: PipelineModel
    details: list[str]

    @classmethod
    def fit(cls, labels: DataFrame) -> "CauseModel":
        """Train to predict ``cause_detail`` from ``cause_text``, excluding ``held_out`` labels."""
        train_df = labels.filter("NOT held_out AND cause_detail IS NOT NULL")
        indexer = StringIndexer(inputCol="cause_detail", outputCol="label").fit(
            train_df
        )
        if not indexer.labels:
            raise InvalidRequest("There are no labelled causes to learn from")
        stages = [
            CountVectorizer(inputCol="trigrams", outputCol="present", binary=True),
            IDF(inputCol="present", outputCol="weighted"),
            Normalizer(inputCol="weighted", outputCol="features"),
            NaiveBayes(smoothing=_SMOOTHING),
        ]
        examples = _with_trigrams(indexer.transform(train_df), "cause_text")
        return cls(Pipeline(stages=stages).fit(examples), indexer.labels)

    def predict(self, df: DataFrame, text_col: str = "cause") -> DataFrame:
        """Add ``predicted_detail`` and its ``confidence`` (0 to 1). The text must be non-null."""
        return self.classifier.transform(_with_trigrams(df, text_col)).select(
            *df.columns,
            F.get(F.lit(self.details), F.expr("int(prediction)")).alias(
                "predicted_detail"
            ),
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )

    def held_out_accuracy(self, labels: DataFrame) -> float | None:
        """Return the accuracy on held-out labels, or None if there are none."""
        predictions = self.predict(
            labels.filter("held_out AND cause_detail IS NOT NULL"), "cause_text"
        )
        return predictions.selectExpr(
            "avg(int(predicted_detail = cause_detail))"
        ).first()[0]


def count_outages_by_cause(outages: DataFrame, labels: DataFrame) -> DataFrame:
    """Count outages per cause. Causes that appear only in ``labels`` get a count of 0."""
    outage_causes = outages.filter("cause IS NOT NULL").selectExpr(
        "cause", "1 AS row_count"
    )
    label_causes = labels.selectExpr("cause_text AS cause", "0 AS row_count")
    return (
        outage_causes.unionByName(label_causes)
        .groupBy("cause")
        .agg(F.expr("sum(row_count) AS row_count"))
    )
