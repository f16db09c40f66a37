"""Distinguish corrupt files from transient read failures.

A corrupt file must be rejected, or it would fail a stream on every restart. A transient storage
error must not cause a rejection, or a valid delivery would be lost. Spark reports both the same
way, so errors are classified by their cause, and unrecognized causes are treated as transient.
"""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, SparkSession

READ_ERRORS = (Py4JJavaError, PySparkException)

# Error messages from Spark, Parquet and the codecs that indicate an invalid footer, schema or page.
_CORRUPTION_PATTERN = re.compile(
    "|".join(
        [
            "is not a Parquet file",
            "corrupted file",
            r"\[PARQUET_TYPE_(?:ILLEGAL|NOT_RECOGNIZED|NOT_SUPPORTED).*",
            r"\[COLUMN_ALREADY_EXISTS.*",
            "TProtocolException.*",
            "CRC checksum verification failed",
            "FAILED_TO_UNCOMPRESS",
            r"PARSING_ERROR\(2\)",
            "ZstdIOException.*",
            "LZ4Exception.*",
            "gzip stream CRC failure",
            "not a gzip file",
            "could not decode the dictionary.*",
            # The row-based reader wraps every failure in "Can not read value", even storage errors.
            "ParquetDecodingException: (?!Can not read value).*",
            "IndexOutOfBoundsException",
            "NegativeArraySizeException",
            "BufferUnderflowException",
        ]
    )
)

_FAILED_FILE_PATTERN = re.compile(r"Encountered error while reading file (\S+)\.\s")


def create_checksum_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that verifies page checksums when present, which Spark skips by default."""
    return spark.read.option("parquet.page.verify-checksum.enabled", True)


def get_corruption_reason(error: Exception) -> str | None:
    """Return the corruption message from a read error, or None if the error may be transient."""
    match = _CORRUPTION_PATTERN.search(str(error))
    return match and match.group().partition(" SQLSTATE")[0]


def find_corrupt_file(error: Exception, paths: Iterable[str]) -> str | None:
    """Return the file in ``paths`` that a job failed to decode, or None for any other failure."""
    match = _FAILED_FILE_PATTERN.search(str(error))
    if match is None or get_corruption_reason(error) is None:
        return None
    # Normalize URIs without a host, which may have either one or three slashes after the scheme.
    failed_path = unquote(match[1]).replace(":///", ":/", 1)
    return next(
        (path for path in paths if path.replace(":///", ":/", 1) == failed_path), None
    )
