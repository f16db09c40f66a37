"""Tests for the archive, covering every possible change history of a fact over four publications."""

from dataclasses import replace
from datetime import datetime
from itertools import groupby, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from darkhours import Archive
from darkhours.errors import NotFound, RejectedRelease
from darkhours.operators.cleaning import FACT_COLUMNS, clean
from darkhours.sources.layouts import LEGACY, NEW
from darkhours.sources.tables import MultiTableTransaction
from tests.builders import get_source_column, outage, collect_sorted_tuples

ABSENT = "absent"


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "archive"))


def reference_versions(history: tuple) -> list[tuple]:
    versions, publication = [], 1
    for value, group in groupby(history):
        valid_from = publication
        publication = publication + len(list(group))
        if value != ABSENT:
            change_type = (
                "restored" if history[valid_from - 2] == ABSENT else "corrected"
            )
            next_entry = history[publication - 1 : publication]
            closing_fields = (
                publication,
                "withdrawn" if next_entry == (ABSENT,) else "corrected",
            )
            opened_by = change_type if versions else "inserted"
            versions.append(
                (
                    valid_from,
                    opened_by,
                    *(closing_fields if next_entry else (None, None)),
                    value,
                )
            )
    return versions


def test_versions_match_reference_and_every_publication_round_trips(
    archive, make_release
):
    histories = {
        f"{n:02}": history
        for n, history in enumerate(product([ABSENT, None, ""], repeat=4))
    }
    releases = []
    for i in range(4):
        rows = [
            outage(code, event_code=history[i]) for code, history in histories.items()
        ]
        releases.append(
            make_release(NEW, [row for row in rows if row["event_code"] != ABSENT])
        )
        assert Archive(archive.spark, archive.root).record(releases[-1]) == i + 1

    columns = (
        "outage_code",
        "valid_from",
        "opened_by",
        "valid_to",
        "closed_by",
        "event_code",
    )
    expected = [
        (code, *version)
        for code, history in histories.items()
        for version in reference_versions(history)
    ]
    assert collect_sorted_tuples(archive.versions(), *columns) == expected
    for publication, release in enumerate(releases, start=1):
        assert collect_sorted_tuples(
            archive.facts(publication)
        ) == collect_sorted_tuples(clean(release), *FACT_COLUMNS)
    counts = collect_sorted_tuples(
        archive.publications(), "publication", "inserted", "restored", "withdrawn"
    )
    assert counts == [(1, 54, 0, 0), (2, 18, 0, 18), (3, 6, 12, 18), (4, 2, 16, 18)]


def test_reload_is_idempotent_and_correction_rewrites_only_its_partition(
    archive, make_release
):
    january_outage = outage("J", datetime(2026, 1, 5))
    first_release = make_release(LEGACY, [january_outage, outage(), outage()], "first")
    archive.record(first_release)
    files_before = set(Path(archive.root).rglob("*"))
    assert archive.record(first_release) == 1
    assert set(Path(archive.root).rglob("*")) == files_before

    archive.record(make_release(LEGACY, [january_outage, outage()], "second"))
    new_files = set(Path(archive.root, "versions").rglob("*.parquet")) - files_before
    assert {path.parent.name for path in new_files} == {"start_month=202603"}
    assert (
        archive.record(make_release(LEGACY, [january_outage, outage()], "unchanged"))
        == 3
    )
    assert archive.record(make_release(LEGACY, [], "empty")) == 4
    assert [archive.facts(publication).count() for publication in (1, 2, 3, None)] == [
        3,
        2,
        2,
        0,
    ]


def test_failed_commit_leaves_no_visible_changes(archive, make_release, monkeypatch):
    archive.record(make_release(NEW, [outage()]))
    versions_before = collect_sorted_tuples(archive.versions())
    corrected = make_release(NEW, [outage(affected=7)])

    def fail_publish(_):
        raise OSError("The disk is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MultiTableTransaction, "publish", fail_publish)
        archive.record(corrected)
    assert (archive.latest, collect_sorted_tuples(archive.versions())) == (
        1,
        versions_before,
    )
    assert archive.record(corrected) == 2
    assert collect_sorted_tuples(archive.versions(), "valid_from", "affected") == [
        (1, 10),
        (2, 7),
    ]


def test_accepts_rule_violations_but_rejects_lossy_columns(archive, make_release):
    release = make_release(
        NEW, [outage(), outage(utility_id=2), outage("B", unit_id=None)]
    )
    for field, expression in {"started_at": "date({})", "affected": "{} + 0.5"}.items():
        column = get_source_column(NEW, field)
        corrupt_df = release.raw.withColumn(column, F.expr(expression.format(column)))
        with pytest.raises(RejectedRelease, match=column):
            archive.record(replace(release, raw=corrupt_df))
    assert [archive.record(release), archive.record(release)] == [1, 1]
    archive.record(make_release(NEW, [outage("B", unit_id=None, affected=7)]))
    assert collect_sorted_tuples(archive.facts(), "unit_id", "affected") == [(None, 7)]
    assert archive.facts(1).count() == 3


def test_cli_archive_and_recall_commands(archive, make_release, run_command):
    with pytest.raises(NotFound):
        archive.facts()
    paths = [make_release(NEW, [outage(affected=count)]).path for count in (1, 2)]
    publications = run_command("archive", "--archive", archive.root, *paths)
    assert [(row["inserted"], row["corrected"]) for row in publications] == [
        (1, 0),
        (0, 1),
    ]
    assert [
        row["affected"] for row in run_command("recall", 1, "--archive", archive.root)
    ] == [1]
    with pytest.raises(NotFound):
        archive.facts(3)
