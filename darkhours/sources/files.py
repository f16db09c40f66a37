"""Helpers for inspecting individual Parquet files.

Spark infers a folder's schema from one file and fills columns missing from other files with
nulls. Such schema mismatches can only be detected by reading each file's footer.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkhours.sources.corruption import get_corruption_reason

_MAX_CONCURRENT_FOOTER_READS = 32


class FileGroups(NamedTuple):
    """File paths grouped by schema (``alike``), and those with no valid footer (``unreadable``)."""

    alike: list[list[str]]
    unreadable: list[str]


def group_by_schema(spark: SparkSession, paths: Sequence[str]) -> FileGroups:
    """Group files by the schema in their footers, without reading rows or running a Spark job."""

    def get_schema(footer) -> str:
        return footer.getFileMetaData().getSchema().getFields().toString()

    paths_by_schema = defaultdict(list)
    for path, schema in zip(paths, _map_footers(spark, paths, get_schema)):
        paths_by_schema[schema].append(path)
    unreadable = paths_by_schema.pop(None, [])
    return FileGroups(list(paths_by_schema.values()), unreadable)


def count_stored_rows(table: DataFrame) -> int:
    """Count rows in an unfiltered Parquet table. With few files, use footers to avoid two jobs."""

    def get_row_count(footer) -> int:
        row_groups = footer.getBlocks()
        return sum(
            row_groups.get(index).getRowCount() for index in range(row_groups.size())
        )

    if len(paths := get_input_paths(table)) > _MAX_CONCURRENT_FOOTER_READS:
        return table.count()
    return sum(_map_footers(table.sparkSession, paths, get_row_count))


def get_input_paths(df: DataFrame) -> list[str]:
    """Return the sorted, URL-decoded paths of a DataFrame's input files."""
    return sorted(map(unquote, df.inputFiles()))


def uri_to_path(uri_column: str) -> Column:
    """Decode a column of percent-encoded file URIs into paths, preserving literal plus signs."""
    return F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))


def literally(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", path)


def _map_footers(spark: SparkSession, paths: Sequence[str], extract: Callable) -> list:
    """Apply ``extract`` to each file's footer, returning None for a missing or corrupt footer."""
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = spark._jsc.hadoopConfiguration()
    read_footer = parquet.hadoop.ParquetFileReader.readFooter
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path

    def read_metadata(path: str):
        try:
            return extract(read_footer(hadoop_conf, hadoop_path(path)))
        except Py4JJavaError as error:
            if get_corruption_reason(error):
                return None
            raise

    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        return list(pool.map(read_metadata, paths))
