"""Estimate which outages would have been exempted in years that did not record exemptions.

Exemptions mostly cover storms and customer-side faults. Both can be inferred from features present
in either layout: duration, affected customers, cause text, and daily outage volume.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.errors import ConvergenceError
from darkhours.functions.text import strip_accents
from darkhours.operators.skew import join_lookup
from darkhours.sources.scratch import materialize

log = logging.getLogger(__name__)

# Probability assigned to every outage when there is no training data.
_PRIOR_WEIGHT = 0.5

_NUMERIC_FEATURES = {
    "log_minutes": "ln(1 + greatest(minutes, 0))",
    "no_length": "double(minutes <= 0)",
    "log_affected": "ln(1 + greatest(affected, 0))",
    "one_customer": "double(affected = 1)",
    "log_surge": "ln(surge)",
    "storm_day": "double(surge >= 2)",
}


def with_features(facts: DataFrame) -> DataFrame:
    """Add the feature columns. They do not use the label, so they can be computed over all facts.

    ``surge`` is the utility's outage count for the day divided by its daily mean.
    """
    facts_with_day = facts.withColumn("day", F.to_date("started_at"))
    daily_counts = facts_with_day.groupBy("utility_id", "day").count()
    surges = daily_counts.selectExpr(
        "utility_id",
        "day",
        "count / avg(count) OVER (PARTITION BY utility_id) AS surge",
    )
    return join_lookup(
        facts_with_day, materialize(surges, "surges"), ["utility_id", "day"]
    ).selectExpr(
        "*",
        "concat_ws(' ', outage_type, cause) AS description",
        *(f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items()),
    )


def _with_words(df: DataFrame) -> DataFrame:
    normalized_text = F.upper(strip_accents("description"))
    return df.withColumn(
        "words", F.regexp_extract_all(normalized_text, F.lit(r"\p{L}{3,}"), 0)
    )


@dataclass(frozen=True)
class ExclusionModel:
    """A logistic regression over the output of :func:`with_features`.

    Millions of outages share a few hundred descriptions, so each distinct one is scored only once.
    """

    classifier: PipelineModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        word_buckets: int = 2048,
        tolerance: float = 1e-6,
        max_iterations: int = 1000,
    ) -> "ExclusionModel":
        """Train on facts with a known ``excluded`` label, collapsing duplicates into weighted rows.

        Description tokens are hashed into ``word_buckets`` features. Training runs until it
        converges to ``tolerance``, and raises :class:`~darkhours.errors.ConvergenceError` if it
        reaches ``max_iterations``. With no examples, the model predicts 0.5 for every outage.
        """
        grouped = examples.groupBy(
            "description", F.expr("double(excluded) AS label"), *_NUMERIC_FEATURES
        )
        weighted_examples = materialize(grouped.count(), "examples")
        if weighted_examples.isEmpty():
            log.warning(
                "No outage records an exemption to learn from; using a constant prior"
            )
            return cls(None)
        regression = LogisticRegression(
            family="binomial", weightCol="count", regParam=0.01, tol=tolerance
        )
        stages = [
            HashingTF(
                inputCol="words", outputCol="bag", numFeatures=word_buckets, binary=True
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "bag"], outputCol="features"
            ),
            regression.setMaxIter(max_iterations),
        ]
        classifier = Pipeline(stages=stages).fit(_with_words(weighted_examples))
        if classifier.stages[-1].summary.totalIterations >= max_iterations:
            raise ConvergenceError(
                f"The fit has not converged in {max_iterations} iterations"
            )
        return cls(classifier)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` that each outage is exempted.

        The model is linear, so each description is scored once with the numeric features set to
        zero, and the weighted numeric features are then added per outage.
        """
        if self.classifier is None:
            return df.withColumn("probability", F.lit(_PRIOR_WEIGHT))
        zero_features = dict.fromkeys(_NUMERIC_FEATURES, F.lit(0.0))
        descriptions = _with_words(df.select("description").distinct()).withColumns(
            zero_features
        )
        text_scores = self.classifier.transform(descriptions).select(
            "description", vector_to_array("rawPrediction")[1].alias("text_score")
        )
        weights = self.classifier.stages[-1].coefficients.toArray()
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(_NUMERIC_FEATURES, weights)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.col("text_score"))))
        scored = join_lookup(
            df, materialize(text_scores, "text-scores"), ["description"]
        )
        return scored.select(*df.columns, probability.alias("probability"))


def area_under_roc(predictions: DataFrame, score_bins: int = 10_000) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present.

    The area is computed from a histogram of all scores with ``score_bins`` bins. Scores in the
    same bin count as ties.
    """
    histogram = (
        predictions.filter("excluded IS NOT NULL")
        .groupBy(F.expr(f"floor(probability * {score_bins}) AS bin"))
        .agg(
            F.expr("double(count_if(excluded)) AS hits"),
            F.expr("count_if(NOT excluded) AS others"),
        )
    )
    cumulative = histogram.selectExpr(
        "*", "sum(others) OVER (ORDER BY bin) - others / 2 AS beaten"
    )
    return cumulative.selectExpr(
        "try_divide(sum(hits * beaten), sum(hits) * sum(others))"
    ).first()[0]
