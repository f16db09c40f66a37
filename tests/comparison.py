"""Helpers for comparing a DataFrame with the result of a SQL query over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def plain(value):
    """Recursively convert rows, structs and arrays to tuples."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    return tuple(map(plain, value)) if isinstance(value, (Row, list, tuple)) else value


def close(left, right) -> bool:
    """Return whether two values are equal, within a floating-point tolerance."""
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that column names and rows match, ignoring row order, and return the row count."""
    relation = connection.sql(sql)
    assert df.columns == relation.columns
    sort_indices = [
        i for i, (_, dtype) in enumerate(df.dtypes) if "double" not in dtype
    ]

    def sort_rows(rows: list) -> list[tuple]:
        return sorted(
            map(plain, rows), key=lambda row: repr([row[i] for i in sort_indices])
        )

    actual = sort_rows(df.collect())
    expected = sort_rows(relation.fetchall())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [pair for pair in zip(actual, expected) if not close(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    return len(actual)
