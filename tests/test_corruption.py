"""Tests that every load path rejects unreadable files, using synthetic corruption."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow
import pyarrow.parquet as parquet
import pytest

from darkhours import Archive, ReleaseHistory, backfill, ingest, read_release
from darkhours.errors import UnreadableRelease
from darkhours.sources.corruption import READ_ERRORS
from darkhours.sources.layouts import LEGACY, NEW, Layout
from darkhours.sources.releases import rejecting_corrupt_files
from tests.builders import get_source_column, outage, write_release

OUTAGES = [outage(f"order {n}", seconds=60 + 7 * n, affected=1) for n in range(300)]


def make_valid_table(path: Path, layout: Layout = NEW) -> pyarrow.Table:
    write_release(path, layout, OUTAGES)
    return parquet.read_table(path, partitioning=None)


def overwrite_bytes(path: Path, offset: int) -> None:
    data = bytearray(path.read_bytes())
    data[offset : offset + 16] = b"\xff" * 16
    path.write_bytes(data)


def garble_column(
    path: Path, field: str, depth: float, layout: Layout = NEW, **options
) -> None:
    """Write a Parquet file and corrupt one column chunk at the fractional offset ``depth``."""
    table = make_valid_table(path, layout)
    parquet.write_table(table, path, **options)
    column_index = table.column_names.index(get_source_column(layout, field))
    chunk = parquet.read_metadata(path).row_group(0).column(column_index)
    chunk_offset = chunk.dictionary_page_offset or chunk.data_page_offset
    overwrite_bytes(path, chunk_offset + int(depth * chunk.total_compressed_size))


def garble_footer(path: Path) -> None:
    make_valid_table(path)
    overwrite_bytes(
        path, path.stat().st_size - 8 - parquet.read_metadata(path).serialized_size
    )


def write_nanoseconds(path: Path) -> None:
    table = make_valid_table(path)
    column = get_source_column(NEW, "started_at")
    timestamps = table[column].cast(pyarrow.timestamp("ns"))
    parquet.write_table(
        table.drop_columns(column).append_column(column, timestamps), path
    )


def write_column_twice(path: Path) -> None:
    table = make_valid_table(path)
    column = get_source_column(NEW, "feeder")
    parquet.write_table(table.append_column(column.upper(), table[column]), path)


CORRUPTIONS: dict[str, Callable[[Path], None]] = {
    "header of an unchecked column": partial(garble_column, field="feeder", depth=0),
    "snappy": partial(garble_column, field="outage_code", depth=0.3),
    "gzip": partial(garble_column, field="outage_code", depth=0.3, compression="gzip"),
    "checksum": partial(
        garble_column,
        field="ended_at",
        depth=0.3,
        compression="none",
        write_page_checksum=True,
    ),
    "footer": garble_footer,
    "nanoseconds": write_nanoseconds,
    "column twice": write_column_twice,
}


@pytest.mark.parametrize("name", CORRUPTIONS)
def test_ingest_rejects_corrupt_release_and_exposes_no_rows(
    spark, store, tmp_path, name
):
    CORRUPTIONS[name](path := tmp_path / "outages_2026.parquet")
    with pytest.raises(UnreadableRelease) as exc_info:
        ingest(store, [read_release(spark, str(path))])
    assert exc_info.value.path.endswith(str(path))
    assert exc_info.value.violations == {"unreadable_file": 1}
    assert store.facts.read().isEmpty() and store.units.read().isEmpty()


@pytest.mark.parametrize("layout", [LEGACY, NEW], ids=lambda layout: layout.name)
def test_ledger_identifies_corrupt_file_in_directory(spark, store, tmp_path, layout):
    release_dir = tmp_path / "outages_2026"
    write_release(release_dir / "a.parquet", layout, [outage("A")])
    garble_column(release_dir / "b.parquet", "feeder", 0, layout)
    with pytest.raises(UnreadableRelease):
        ingest(store, [read_release(spark, str(release_dir))])
    (run,) = store.ledger.read().collect()
    assert (run.status, run.broken_rules) == ("failed", ["unreadable_file"])
    assert "b.parquet" in run.error and store.facts.read().isEmpty()


def test_backfill_and_archive_reject_corrupt_release(spark, store, states, tmp_path):
    CORRUPTIONS["checksum"](path := tmp_path / "outages_2026.parquet")
    release = read_release(spark, str(path))
    archive = Archive(spark, str(tmp_path / "archive"))
    with pytest.raises(UnreadableRelease):
        backfill(store, ReleaseHistory([release]), states)
    with pytest.raises(UnreadableRelease):
        archive.record(release)
    assert store.facts.read().isEmpty() and archive.latest == 0


def test_missing_file_is_not_reported_as_corrupt(spark, tmp_path):
    make_valid_table(path := tmp_path / "outages_2026.parquet")
    release = read_release(spark, str(path))
    path.rename(tmp_path / "elsewhere.parquet")
    with pytest.raises(READ_ERRORS), rejecting_corrupt_files(release):
        release.raw.collect()


def test_unrelated_corrupt_file_does_not_reject_release(spark, tmp_path, make_release):
    garble_column(path := tmp_path / "stored.parquet", "feeder", 0)
    with pytest.raises(READ_ERRORS), rejecting_corrupt_files(
        make_release(NEW, OUTAGES)
    ):
        spark.read.parquet(str(path)).collect()
