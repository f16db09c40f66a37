"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts the lineage, outlives any executor, can be read column by column, and has a
true size from which Spark decides whether a join may broadcast it.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from darkhours.errors import MissingSharedFolder
from darkhours.sources.folders import NO_SUCCESS_FILE_OPTIONS, Folder

Materializer = Callable[[DataFrame, str], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise MissingSharedFolder(
            "Set spark.checkpoint.dir to a folder all executors reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='darkhours-')}"


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/darkhours-{label}-{uuid.uuid4().hex}"
    )


class _TempTable(Folder):
    """A temporary table at a unique path. These are the only files the library ever deletes."""

    def __init__(self, rows: DataFrame, label: str, *partition_by: str):
        spark = rows.sparkSession
        super().__init__(spark, make_unique_path(spark, label))
        rows.write.partitionBy(*partition_by).options(
            **NO_SUCCESS_FILE_OPTIONS
        ).parquet(self.path)
        self._files.deleteOnExit(self._root)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)


_scoped_tables: ContextVar[list[_TempTable] | None] = ContextVar(
    "scoped_tables", default=None
)


def _write_temp_table(
    scope: list[_TempTable] | None, rows: DataFrame, label: str, *partition_by: str
) -> DataFrame:
    table = _TempTable(rows, label, *partition_by)
    if scope is not None:
        scope.append(table)
    return table.rows


def materialize(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back, for reuse and partition pruning.

    The table is deleted when the enclosing :func:`scratch_scope` exits, or on application exit
    if there is no scope.
    """
    return _write_temp_table(_scoped_tables.get(), rows, label, *partition_by)


@contextmanager
def scratch_scope() -> Iterator[Materializer]:
    """Delete the tables materialized in a ``with`` block or decorated function when it exits.

    Yields a :func:`materialize` bound to the outer scope, for results that must outlive the block.
    """
    tables = []
    materialize_in_outer_scope = partial(_write_temp_table, _scoped_tables.get())
    token = _scoped_tables.set(tables)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.remove()
