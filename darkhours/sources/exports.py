"""CSV and JSON exports for downstream systems. An export never overwrites an existing path."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 quoting, with null as an empty field and the empty string as "".
_CSV_DIALECT = {
    "header": False,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline values make a CSV file unsplittable, so each file must be small enough for one task.
_CSV_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write headerless CSV losslessly, keeping nulls distinct from empty strings."""
    writer = rows.write.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
    writer.csv(path, nullValue="", emptyValue='""')


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by :func:`write_csv`, failing on malformed records.

    Spark reads any string equal to ``nullValue`` as null, quoted or not. A random sentinel matches
    nothing in the files, so only unquoted empty fields are read as null.
    """
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(path, nullValue=uuid.uuid4().hex, multiLine=True, mode="FAILFAST")


def write_documents(documents: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write the rows as JSON Lines with explicit nulls, then read back and return the output."""
    documents.write.partitionBy(*partition_by).json(path, ignoreNullFields=False)
    written = documents.sparkSession.read.schema(documents.schema).json(
        path, mode="FAILFAST"
    )
    return written.select(*documents.columns)
