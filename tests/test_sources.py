"""Tests for layout detection, versioned tables, the run ledger and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from darkhours import read_release
from darkhours.concurrency import run_concurrently
from darkhours.errors import (
    MissingSharedFolder,
    RejectedRelease,
    StoreStateError,
    UnknownLayout,
)
from darkhours.operators.cleaning import clean
from darkhours.operators.validation import require_loadable
from darkhours.sources.frames import create_local_df
from darkhours.sources.layouts import LEGACY, NEW, recognize_layout
from darkhours.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from darkhours.sources.tables import VersionedTable
from tests.builders import START, collect_as_dict, outage, collect_sorted_tuples

SCHEMA = "part int, value string"


def test_layout_is_detected_from_case_insensitive_marker_columns():
    legacy_cols = ["NumOrdemInterrupcao", "IdeConjuntoUnidadeConsumidora"]
    new_cols = ["AnoCompetencia", "CODINTERRUPCAO"]
    assert recognize_layout([*legacy_cols, "anocompetencia"]) is LEGACY
    assert recognize_layout(new_cols) is recognize_layout(legacy_cols + new_cols) is NEW
    with pytest.raises(UnknownLayout, match="codinterrupcao, other"):
        recognize_layout(["codinterrupcao", "other"])


def test_release_over_month_pair_limit_is_rejected_not_truncated(
    make_release, states, monkeypatch
):
    monkeypatch.setattr("darkhours.sources.releases.MAX_MONTH_PAIRS", 3)
    outages = [outage(declared_month=month) for month in (3, 4, 5, 6)]
    assert make_release(NEW, outages[:3]).span.total == 3
    release = make_release(NEW, outages)
    for operation in (lambda: release.span, lambda: require_loadable(release, states)):
        with pytest.raises(RejectedRelease, match="too_many_month_pairs"):
            operation()


def test_read_release_handles_extra_missing_and_retyped_columns(
    spark, make_release, tmp_path
):
    raw_df = make_release(NEW, [outage(started_at=str(START))]).raw
    drifted_df = raw_df.drop("codevento").selectExpr(
        "* EXCEPT (qtdconsumidoresafetados)",
        "string(qtdconsumidoresafetados) AS QtdConsumidoresAfetados",
        "'remark' AS period",
    )
    drifted_df.write.parquet(str(tmp_path / "export-2019-v2"))
    release = read_release(spark, str(tmp_path / "export-2019-v2"))
    assert (release.name, release.year, release.layout) == ("export-2019-v2", 2019, NEW)
    cleaned_rows = collect_sorted_tuples(
        clean(release), "started_at", "affected", "event_code", "period"
    )
    assert cleaned_rows == [(START, 10, None, 202603)]


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])


def rows(spark, **partition_by_value):
    records = [
        {"part": partition, "value": value}
        for value, partition in partition_by_value.items()
    ]
    return create_local_df(spark, records, SCHEMA)


def test_write_overwrites_only_target_partitions(spark, table):
    assert collect_sorted_tuples(table.read()) == []
    table.write(rows(spark, a=1, b=2, c=3))
    snapshot_df = table.read()
    table.write(rows(spark, d=2), replacing=[(3,)])
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "d")]
    assert collect_sorted_tuples(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]
    assert table.superseded_paths() == [
        f"{table.path}/version=1/part={partition}" for partition in (2, 3)
    ]


def test_unpartitioned_table_is_fully_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.write(rows(spark, a=1))
    table.write(rows(spark, b=2))
    assert collect_sorted_tuples(table.read()) == [(2, "b")]
    table.write(rows(spark))
    assert collect_sorted_tuples(table.read()) == []


def test_read_ignores_uncommitted_writes(spark, table):
    table.write(rows(spark, a=1))
    rows(spark, torn=1).write.partitionBy("part").parquet(f"{table.path}/version=9")
    with pytest.raises(PySparkException):
        table.write(
            spark.range(1).selectExpr(
                "1 AS part", "string(raise_error('lost')) AS value"
            )
        )
    assert collect_sorted_tuples(table.read()) == [(1, "a")]
    table.write(rows(spark, b=1))
    assert collect_sorted_tuples(table.read()) == [(1, "b")]


def test_draft_publishes_all_tables_atomically(spark, store):
    def write_tables(target_store, unit_id: int) -> None:
        for table in (target_store.units, target_store.customers):
            table.write(create_local_df(spark, [{"unit_id": unit_id}], table.schema))

    def read_unit_ids(source_store) -> list:
        return [
            collect_sorted_tuples(table.read(), "unit_id")
            for table in (source_store.units, source_store.customers)
        ]

    write_tables(store, 1)
    write_tables(store.draft(), 2)
    draft = store.draft()
    assert read_unit_ids(draft) == [[(1,)]] * 2
    write_tables(draft, 3)
    assert (read_unit_ids(store), read_unit_ids(draft)) == ([[(1,)]] * 2, [[(3,)]] * 2)
    draft.publish()
    assert read_unit_ids(store) == [[(3,)]] * 2
    assert store.units.superseded_paths() == [
        f"{store.units.path}/version={version}" for version in (1, 2)
    ]


def test_ledger_distinguishes_successful_failed_and_abandoned_runs(store, make_release):
    release = make_release(NEW, [outage()])
    with pytest.raises(StoreStateError):
        store.ledger.last_successful()
    with store.ledger.start(release, cutoff=202605) as run:
        run.succeed(inserted=3)
    with pytest.raises(RuntimeError), store.ledger.start(release):
        raise RuntimeError("x" * 5000)
    with store.ledger.start(release):
        pass

    runs_df = store.ledger.read()
    assert collect_as_dict(runs_df, "run_id", "status") == {
        1: "success",
        2: "failed",
        3: "running",
    }
    assert len(collect_as_dict(runs_df, "run_id", "error")[2]) == 2000
    first_run = runs_df.filter("run_id = 1").first().asDict()
    assert (
        first_run.items()
        >= {"year": 2026, "layout": "new", "cutoff": 202605, "inserted": 3}.items()
    )
    store.ledger.last_successful().update(absent_utilities=4)
    updated_run = store.ledger.read().filter("run_id = 1").first().asDict()
    assert updated_run == first_run | {"absent_utilities": 4}


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(MissingSharedFolder):
            get_checkpoint_dir(make_fake_session(master, {}))
    assert get_checkpoint_dir(make_fake_session("local[2]", {})).startswith("file:")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    unscoped_df = materialize(spark.range(2), "earlier")
    with scratch_scope():
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "numbers")
        )
        assert scoped_df.count() == 3
        assert len(list(checkpoint_dir.glob("darkhours-numbers-*"))) == 1
    assert not list(checkpoint_dir.glob("darkhours-numbers-*"))
    assert unscoped_df.count() == 2
