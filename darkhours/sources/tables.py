"""Versioned Parquet tables that write each update to a new directory instead of in place."""

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from darkhours.errors import StoreStateError
from darkhours.schemas import column_names
from darkhours.sources.folders import NO_SUCCESS_FILE_OPTIONS, Folder
from darkhours.sources.frames import create_local_df

_COMPLETE = "_COMPLETE"


def _value(folder_name: str) -> str:
    return folder_name.partition("=")[2]


@dataclass(frozen=True)
class MultiTableTransaction:
    """Commits writes to multiple tables atomically, using a marker file named after the draft ID."""

    folder: Folder
    own: str | None = None

    def shows(self, draft_id: str) -> bool:
        """Return whether a draft is visible, i.e. owned by this writer or already committed."""
        return draft_id == self.own or self.folder.has(draft_id)

    def publish(self) -> None:
        """Atomically commit all writes in this writer's draft."""
        if self.own is None:
            raise StoreStateError("Only a draft can be published")
        self.folder.write_text(self.own, "")


class VersionedTable:
    """A table laid out as ``<path>/version=<n>/<partition directories>``.

    Overwriting Parquet in place deletes before it renames, so a job that fails in between loses
    data, and a merge cannot read the files it replaces. Instead, each write creates a new version,
    which readers ignore until its ``_COMPLETE`` manifest exists. The manifest lists the directory
    of each partition, so readers need not scan older versions. Assumes a single writer per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        transaction: MultiTableTransaction | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = column_names(schema)
        self.partition_by = list(partition_by)
        self._drafts = transaction

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def read(self, partitions: Collection[tuple[int, ...]] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only ``partitions``. Later writes are not visible."""
        paths = [
            self._path_of(folder)
            for folder in self._current_folders()
            if partitions is None
            or tuple(int(_value(name)) for name in folder[1:]) in partitions
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.columns)

    def write(self, rows: DataFrame, replacing: Iterable[tuple[int, ...]] = ()) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned.

        Partitions in ``replacing`` are overwritten even if ``rows`` has no data for them.
        """
        previous_folders = self._current_folders()
        version = f"version={max(self._versions(), default=0) + 1}"
        writer = rows.selectExpr(*self.columns).write.partitionBy(*self.partition_by)
        writer.options(**NO_SUCCESS_FILE_OPTIONS).parquet(self._path_of([version]))
        for values in replacing:
            names = (
                f"{column}={value}" for column, value in zip(self.partition_by, values)
            )
            self._folder.make("/".join([version, *names]))
        latest_folders = {
            tuple(folder[1:]): folder
            for folder in (*previous_folders, *self._folders_of(version))
        }
        manifest = {
            "draft": self._drafts and self._drafts.own,
            "folders": list(latest_folders.values()),
        }
        self._folder.write_text(f"{version}/{_COMPLETE}", json.dumps(manifest))

    def partitions(self) -> dict[tuple[str, ...], int]:
        """Map each partition's values, as strings from its path, to its current version."""
        folders = (map(_value, folder) for folder in self._current_folders())
        return {tuple(values): int(version) for version, *values in folders}

    def superseded_paths(self) -> list[str]:
        """List superseded directories, which a retention job may delete once readers have finished."""
        current_folders = set(map(tuple, self._current_folders()))
        latest_version = max(
            (int(_value(version)) for version, *_ in current_folders), default=0
        )
        unreferenced = sorted(
            set(map(tuple, self._folders_of("version=*"))) - current_folders
        )
        return [
            self._path_of(folder)
            for folder in unreferenced
            if int(_value(folder[0])) < latest_version
        ]

    def _versions(self) -> list[int]:
        return [int(_value(name)) for (name,) in self._folder.find("version=*")]

    def _folders_of(self, version: str) -> list[list[str]]:
        return self._folder.find(
            "/".join([version, *(f"{name}=*" for name in self.partition_by)])
        )

    def _current_folders(self) -> list[list[str]]:
        for version in sorted(self._versions(), reverse=True):
            if self._folder.has(manifest_path := f"version={version}/{_COMPLETE}"):
                manifest = json.loads(self._folder.read_text(manifest_path))
                if manifest["draft"] is None or self._drafts.shows(manifest["draft"]):
                    return manifest["folders"]
        return []

    def _path_of(self, folder: Sequence[str]) -> str:
        return "/".join([self.path, *folder])
