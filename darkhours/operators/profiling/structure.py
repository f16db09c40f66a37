"""Profile the size, time range and schema of releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.periods import period_from_timestamp
from darkhours.sources.frames import create_local_df
from darkhours.sources.releases import Release


def release_profile(release: Release) -> DataFrame:
    """Return a one-row summary of a release's layout, size and time range."""
    monthly_df = release.rows.groupBy(
        "unit_id",
        "utility_id",
        "period",
        period_from_timestamp("started_at").alias("start_month"),
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(started_at) AS first_start"),
        F.expr("max(started_at) AS last_start"),
    )
    return monthly_df.selectExpr(
        f"'{release.layout.name}' AS layout",
        f"{len(release.raw.columns)} AS column_count",
        "coalesce(sum(row_count), 0) AS row_count",
        "count(DISTINCT unit_id) AS units",
        "count(DISTINCT utility_id) AS utilities",
        "count(DISTINCT start_month) AS start_months",
        "min(first_start) AS first_start",
        "max(last_start) AS last_start",
        "min(period) AS first_period",
        "max(period) AS last_period",
    )


def detect_schema_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Classify each column of either schema as added, removed, retyped or unchanged."""

    def get_column_types(df: DataFrame, type_col: str) -> DataFrame:
        records = [
            {"column_name": column.lower(), type_col: dtype}
            for column, dtype in df.dtypes
        ]
        return create_local_df(
            df.sparkSession, records, f"column_name string, {type_col} string"
        )

    drift_expr = """
        CASE WHEN old_type IS NULL THEN 'added'
             WHEN new_type IS NULL THEN 'removed'
             WHEN old_type != new_type THEN 'retyped'
             ELSE 'same' END AS drift"""
    joined_df = get_column_types(old_df, "old_type").join(
        get_column_types(new_df, "new_type"), "column_name", "full"
    )
    return joined_df.selectExpr("*", drift_expr)
