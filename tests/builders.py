"""Builders for small test inputs. All names, tax IDs and outages in the tests are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from darkhours import schemas
from darkhours.sources.frames import create_local_df
from darkhours.sources.layouts import Layout

START = datetime(2026, 3, 10, 7, 0)

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "string": pyarrow.string(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}


def outage(code="A", start=START, seconds=3600, **fields) -> dict:
    """Build a source row with canonical field names that is valid in either layout."""
    defaults = {
        "utility_id": 1,
        "utility_code": "ONE",
        "unit_id": 10,
        "unit_name": "Ten",
        "outage_code": code,
        "feeder": "F1",
        "started_at": start,
        "ended_at": start + timedelta(seconds=seconds),
        "declared_year": start.year,
        "declared_month": start.month,
        "affected": 10,
        "active": 1000,
    }
    return defaults | fields


def get_source_column(layout: Layout, field: str) -> str:
    """Return the source column name for a canonical field."""
    return next(
        column
        for column, (field_name, _) in layout.columns.items()
        if field_name == field
    )


def write_release(path: Path, layout: Layout, outages: list[dict]) -> None:
    """Write a release file. A timestamp column is written as strings if any value is a string."""
    columns = {}
    for column, (field, dtype) in layout.columns.items():
        values = [row.get(field) for row in outages]
        if dtype == "timestamp_ntz" and any(isinstance(value, str) for value in values):
            dtype, values = "string", [
                None if value is None else str(value) for value in values
            ]
        columns[column] = pyarrow.array(values, _ARROW_TYPES[dtype])
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(pyarrow.table(columns), path)


def make_fact_row(code="A", start=START, minutes=60, **fields) -> dict:
    """Build a fact table row."""
    month = start.year * 100 + start.month
    fact_fields = {
        "seq": 1,
        "layout": "new",
        "period": month,
        "start_month": month,
        "minutes": minutes,
    }
    return outage(code, start, 60 * minutes) | fact_fields | fields


def make_indicator_row(
    unit_id: int, period: int, dec: float | None = 1.0, **fields
) -> dict:
    """Build a valid indicator row."""
    defaults = {
        "unit_id": unit_id,
        "period": period,
        "utility_id": 1,
        "events": 5,
        "affected": 100,
        "top_share": 0.5,
        "active": 1000,
        "active_outlier": False,
        "dec_approx": None if dec is None else float(dec),
        "fec_approx": 0.1,
        "period_covered": True,
        "utility_covered": True,
    }
    return defaults | fields


def make_detection_row(
    unit_id: int, period: int, severity: str | None = "normal", **fields
) -> dict:
    """Build a detection row. Its status is ``absent`` if ``severity`` is None."""
    defaults = {
        "run_id": 1,
        "unit_id": unit_id,
        "period": period,
        "utility_id": 1,
        "status": "evaluated" if severity else "absent",
        "severity": severity,
        "affected": 100 if severity else None,
    }
    return defaults | fields


def make_facts_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_local_df(spark, rows, schemas.FACTS_SCHEMA)


def make_indicators_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_local_df(spark, rows, schemas.INDICATORS_SCHEMA)


def make_detections_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_local_df(spark, rows, schemas.DETECTIONS_SCHEMA)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = df.select(*(columns or df.columns)).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)
