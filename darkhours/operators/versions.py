"""Read results that are versioned by run and period to keep earlier runs available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.periods import months_apart


def get_detected_periods(versions: DataFrame) -> DataFrame:
    """Return the periods available for reporting, ranked newest first, with each one's latest run."""
    row_counts = versions.groupBy("period", "run_id").count()
    periods = row_counts.groupBy("period").agg(
        F.expr("max(run_id) AS run_id"),
        F.expr("max_by(count, run_id) AS units"),
        F.expr("int(count(*)) AS runs"),
    )
    ranked_periods = periods.selectExpr(
        "*",
        "row_number() OVER (ORDER BY period DESC) AS place",
        "lead(period) OVER (ORDER BY period DESC) AS previous",
    )
    is_consecutive = months_apart("period", "previous").eqNullSafe(1)
    return ranked_periods.withColumn("has_previous", is_consecutive).drop("previous")
