"""Helpers for inspecting query plans and execution metrics."""

import contextlib
import io
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def executed_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with one section per node."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Run the query and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Call ``action`` and return the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
