"""Tests for CLI commands that take release files as input."""

import pytest

from darkhours.cli import main
from darkhours.sources.layouts import LEGACY, NEW
from tests.builders import outage


def test_rejected_release_exits_with_code_one_and_records_failed_run(
    run_command, make_release, store
):
    # The prefix 99 is deliberately invalid: no Brazilian state uses it.
    release = make_release(NEW, [outage(municipality=9_900_001)])
    assert main(["ingest", "--store", store.root, release.path]) == 1
    (run,) = run_command("runs", "--store", store.root)
    assert (run["status"], run["broken_rules"]) == ("failed", ["unknown_state"])
    assert main(["detect", "--store", store.root]) == 1


def test_dry_run_applies_cutoff(run_command, make_release, store):
    release = make_release(LEGACY, [outage()])
    options = ["--store", store.root, "--cutoff", "2026-02", "--dry-run"]
    (counters,) = run_command("ingest", release.path, *options)
    assert (counters["past_cutoff"], counters["kept"]) == (1, 0)


def test_backfill_aggregate_and_list_superseded_paths(
    run_command, make_release, store, capsys
):
    release = make_release(NEW, [outage(municipality=3_550_308), outage()])
    (run,) = run_command("backfill", release.path, "--store", store.root)
    assert (run["rows_read"], run["duplicates"], run["inserted"]) == (2, 1, 1)
    run_command("aggregate", "--store", store.root)
    run_command("superseded", "--store", store.root)
    assert capsys.readouterr().out.split() == [
        f"{store.ledger.table.path}/version=1/run_id=1",
        f"{store.indicators.path}/version=1",
    ]


def test_legacy_profile_reports_duplicate_keys_but_not_exclusions(
    run_command, make_release
):
    release = make_release(LEGACY, [outage(), outage(seconds=61)], "sample")
    (duplicate_stats,) = run_command("profile", release.path, "--show", "repeats")
    assert duplicate_stats == {
        "release_name": "sample",
        "utility_id": 1,
        "repeated_keys": 1,
        "row_count": 2,
        "whole_minute_ends": 1,
        "precise_ends": 1,
    }
    assert main(["profile", release.path, "--show", "exclusions"]) == 1


def test_stream_processes_available_data_and_stops(run_command, make_release, tmp_path):
    release = make_release(NEW, [outage(), outage(), outage("B")])
    (totals,) = run_command("follow-totals", release.path, "--state", tmp_path)
    assert (totals["events"], totals["customer_hours"]) == (2, 20)


@pytest.mark.parametrize(
    "arguments", [[], ["queue"], ["queue", "--store", "x", "--period", "7"]]
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
