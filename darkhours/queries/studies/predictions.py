"""Queries that impute causes and exclusions for the legacy years."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkhours.models.causes import CauseModel, count_outages_by_cause
from darkhours.models.exclusions import ExclusionModel, area_under_roc, with_features
from darkhours.queries import inputs
from darkhours.sources.frames import union_all

log = logging.getLogger(__name__)


def cause_taxonomy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled causes and write a lookup from legacy causes to new-layout cause details."""
    labels = spark.read.parquet(inputs.table_path(data_dir, "cause_labels"))
    model = CauseModel.fit(labels)
    log.info("Accuracy on held-out labels: %s", model.held_out_accuracy(labels))

    releases = inputs.releases(spark, data_dir, inputs.LEGACY_YEARS)
    causes = count_outages_by_cause(
        union_all(release.rows.select("cause") for release in releases), labels
    )
    path = inputs.output_path(spark, "cause-lookup")
    model.predict(causes).write.parquet(path)
    return spark.read.parquet(path)


def exclusion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the exclusion model on labelled facts up to the cutoff period and score the rest."""
    facts = with_features(inputs.history(spark, data_dir).facts)
    is_training = F.expr(f"excluded IS NOT NULL AND period <= {inputs.CUTOFF_PERIOD}")
    scored = ExclusionModel.fit(facts.filter(is_training)).predict(
        facts.filter(~is_training)
    )
    log.info("Ranking quality on the later labelled months: %s", area_under_roc(scored))
    key_columns = [
        "utility_id",
        "outage_code",
        "unit_id",
        "feeder",
        "started_at",
        "seq",
    ]
    return scored.select(*key_columns, "period", "excluded", "probability")
