"""Spark session configuration tuned for these jobs. The settings never affect results."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Each unit's shuffled row expands to one row per period, so even small partitions merit a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Cache generated code: an ingest runs several hundred small plans, repeated for each release.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with :data:`SETTINGS`. Callers set the master, sizing and shared folder."""
    return SparkSession.builder.appName("darkhours").config(map=SETTINGS)
