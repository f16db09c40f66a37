"""End-to-end tests for ingestion, recovery, reports and the CLI on dirty releases."""

import shutil
from functools import partial
from pathlib import Path

import pytest

import darkhours.plans.ingest
from darkhours import (
    QueueRequest,
    Reports,
    Store,
    StoredHistory,
    audit,
    backfill,
    ingest,
    redetect,
)
from darkhours.cli import main
from darkhours.concurrency import map_concurrently
from darkhours.errors import NotFound, RejectedRelease, StoreStateError
from darkhours.operators.numbering import WINDOW_GROUP_LIMIT_SETTING
from darkhours.operators.skew import LARGE_GROUP_SETTING
from darkhours.plans.detect import detect_periods
from darkhours.plans.export import read_export
from darkhours.queries import inputs
from darkhours.queries.loading import ingestion
from darkhours.queries.statements import build_statement
from darkhours.sources.layouts import NEW
from tests.builders import collect_as_dict, outage, collect_sorted_tuples
from tests.comparison import assert_matches_sql, connect
from tests.plans import count_jobs, executed_plan
from tests.rough_data import write_dirty_data


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_data(dirty_dir, seed=4, loadable=True)
    return str(dirty_dir)


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return inputs.history(spark, data_dir)


@pytest.fixture(scope="module")
def loaded(spark, data_dir, history, tmp_path_factory) -> Store:
    """Return a shared store with all years ingested. Tests must not modify it.

    The second run is interrupted after its facts are written, then retried.
    """
    store = Store(spark, str(tmp_path_factory.mktemp("loaded")))
    (first_release, *later_releases), states = history.releases, inputs.state_prefixes(
        spark, data_dir
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    ingest(store, [first_release], states)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(darkhours.plans.ingest, "refresh_indicators", raise_interrupt)
        ingest(store, later_releases, states)
    ingest(Store(spark, store.root), later_releases, states)
    return store


@pytest.fixture
def own_copy(spark, loaded, tmp_path) -> Store:
    return Store(spark, str(shutil.copytree(loaded.root, tmp_path / "copy")))


def list_table_files(store: Store, table: str = "*") -> set[Path]:
    return set(Path(store.root).glob(f"{table}/**/*"))


def test_restarted_ingest_produces_expected_tables(loaded, data_dir):
    runs_df = loaded.ledger.read()
    statuses = collect_as_dict(runs_df, "run_id", "status")
    assert statuses == {1: "success", 2: "running", 3: "success", 4: "success"}
    assert collect_sorted_tuples(
        runs_df.filter("run_id = 3"), "inserted", "updated"
    ) == [(0, 0)]
    tables = {
        "outage_facts": loaded.facts.read().drop("start_month"),
        "unit_dimension": loaded.units.read(),
        "monthly_active_customers": loaded.customers.read(),
        "aggregate_indicators": loaded.indicators.read(),
    }
    for name, df in tables.items():
        assert_matches_sql(df, connect(data_dir), build_statement(name))

    first_detected_sql = f"""
        SELECT DISTINCT ON (unit_id, period) * EXCLUDE (history)
        FROM ({build_statement("reconfigurations_by_history")})
        WHERE history IN ('first', 'legacy', 'yearly')
        ORDER BY list_position(['first', 'legacy', 'yearly'], history)"""
    reconfigurations_df = loaded.reconfigurations.read().drop("note", "release_name")
    assert (
        assert_matches_sql(reconfigurations_df, connect(data_dir), first_detected_sql)
        > 0
    )


def test_restart_does_not_affect_next_run_metrics(loaded, data_dir):
    expected_sql = f"SELECT * EXCLUDE (run_id) FROM ({build_statement('ingest_releases')}) WHERE run_id = 3"
    connection = connect(data_dir)
    last_run_df = (
        loaded.ledger.read()
        .filter("run_id = 4")
        .select(*connection.sql(expected_sql).columns)
    )
    assert assert_matches_sql(last_run_df, connection, expected_sql) == 1


def test_backfill_passes_audit_and_matches_incremental_ingest(
    spark, loaded, store, history, data_dir
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "new_store", lambda _: store)
        assert set(
            collect_sorted_tuples(
                ingestion.backfill_audit(spark, data_dir), "violations"
            )
        ) == {(0,)}
    for name in (
        "facts",
        "units",
        "utilities",
        "last_submissions",
        "municipalities",
        "indicators",
    ):
        assert collect_sorted_tuples(
            store.tables[name].read()
        ) == collect_sorted_tuples(loaded.tables[name].read()), name
    backfill_detections, incremental_detections = (
        collect_sorted_tuples(
            StoredHistory(source_store)
            .detections.filter("period >= 202601")
            .drop("run_id")
        )
        for source_store in (store, loaded)
    )
    assert backfill_detections == incremental_detections
    with pytest.raises(StoreStateError):
        backfill(store, history, inputs.state_prefixes(spark, data_dir))


def test_rejected_release_updates_only_ledger_and_aborts_job(own_copy, make_release):
    files_before = list_table_files(own_copy)
    invalid_release = make_release(NEW, [outage(affected=None)])
    valid_release = make_release(NEW, [outage()])
    with pytest.raises(RejectedRelease):
        ingest(own_copy, [invalid_release, valid_release])
    assert (
        files_before
        < list_table_files(own_copy)
        <= files_before | list_table_files(own_copy, "runs")
    )
    new_runs_df = own_copy.ledger.read().filter("run_id > 4")
    outcomes = collect_sorted_tuples(new_runs_df, "status", "broken_rules", "rows_read")
    assert outcomes == [("failed", ["null_affected"], 0)]


def test_dry_run_writes_nothing(store, make_release):
    metrics_df = ingest(store, [make_release(NEW, [outage(), outage()])], dry_run=True)
    assert collect_sorted_tuples(metrics_df, "rows_read", "duplicates", "kept") == [
        (2, 1, 1)
    ]
    assert not Path(store.root).exists()


def test_ingest_succeeds_when_all_rows_are_filtered_out(store, make_release):
    runs_df = ingest(store, [make_release(NEW, [outage()])], cutoff=202601)
    outcomes = collect_sorted_tuples(
        runs_df, "status", "cutoff", "past_cutoff", "unit_months"
    )
    assert outcomes == [("success", 202601, 1, 0)]
    with pytest.raises(NotFound):
        Reports(StoredHistory(store)).bulletin()


def test_redetect_overwrites_only_target_period(own_copy):
    def snapshot_tables() -> list[list[tuple]]:
        return [
            collect_sorted_tuples(table.read())
            for table in (own_copy.detections, own_copy.seasonal_index)
        ]

    before = snapshot_tables()
    latest_period = (
        own_copy.indicators.read()
        .filter("period_covered")
        .agg({"period": "max"})
        .first()[0]
    )
    detections_df = redetect(own_copy)
    assert set(collect_sorted_tuples(detections_df, "run_id", "period")) == {
        (4, latest_period)
    }
    assert snapshot_tables() == before
    absent_utilities = set(
        collect_sorted_tuples(
            detections_df.filter("absence_reason = 'utility_absent'"), "utility_id"
        )
    )
    assert collect_as_dict(own_copy.ledger.read(), "run_id", "absent_utilities")[
        4
    ] == len(absent_utilities)
    with pytest.raises(NotFound):
        redetect(own_copy, 203001)


def test_reports_exclude_unfinished_runs(own_copy, history):
    with own_copy.ledger.start(history.releases[-1]) as run:
        detect_periods(own_copy, run.id, history.calendar, [202607])
        assert StoredHistory(own_copy).detections.filter("run_id = 5").isEmpty()
        run.succeed()
    visible_df = StoredHistory(own_copy).detections.filter("run_id = 5")
    assert set(collect_sorted_tuples(visible_df, "period")) == {(202607,)}


def test_audit_reports_only_injected_violations(own_copy):
    units_df = own_copy.units.read()
    own_copy.units.write(units_df.union(units_df.limit(1)))
    own_copy.municipalities.write(own_copy.municipalities.read().limit(0))
    orphan_count = own_copy.facts.read().filter("municipality IS NOT NULL").count()
    assert collect_sorted_tuples(audit(own_copy).filter("violations > 0")) == [
        ("facts", "known_municipality", orphan_count),
        ("units", "unique_key", 1),
    ]


def test_reports_from_store_match_reports_from_releases(loaded, history):
    store_reports = Reports(StoredHistory(loaded))
    release_reports = Reports(history)
    queue_request = QueueRequest(statuses=["evaluated"], size=5)
    assert collect_sorted_tuples(
        store_reports.queue_items(queue_request, 202607)
    ) == collect_sorted_tuples(release_reports.queue_items(queue_request, 202607))
    latest_period = history.detected[-1]
    assert collect_sorted_tuples(
        store_reports.ranking("change")
    ) == collect_sorted_tuples(release_reports.ranking("change", period=latest_period))
    expected_df = release_reports.bulletin(history.detected).filter("period = 202607")
    assert collect_sorted_tuples(
        store_reports.bulletin(202607).drop("run")
    ) == collect_sorted_tuples(expected_df.drop("run"))


def test_unit_detail_uses_predicate_pushdown_and_partition_pruning(loaded):
    reports = Reports(StoredHistory(loaded))
    unit_id = reports.queue(period=202607).filter("place = 1").first().unit_id
    detail_df = reports.unit_detail(unit_id, 202607)
    expected_df = reports.unit_detail(period=202607).filter(f"unit.id = {unit_id}")
    assert collect_sorted_tuples(detail_df) == collect_sorted_tuples(expected_df)
    plan_nodes = executed_plan(detail_df).split("\n\n")
    fact_scans = [node for node in plan_nodes if "minutes:bigint" in node]
    assert fact_scans
    for scan in fact_scans:
        assert f"EqualTo(unit_id,{unit_id})" in scan
        assert "= 202607)" in scan.partition("PartitionFilters")[2].splitlines()[0]


def test_unknown_periods_and_units_raise_not_found(loaded):
    reports = Reports(StoredHistory(loaded))
    lenient_reports = Reports(reports.history, strict=False)
    for report_name in ("queue", "ranking", "bulletin", "unit_detail"):
        with pytest.raises(NotFound):
            getattr(reports, report_name)(period=202001)
        assert getattr(lenient_reports, report_name)(period=202001).isEmpty()
    with pytest.raises(NotFound):
        reports.unit_detail(-1)
    with pytest.raises(NotFound):
        reports.outages([(-1, 202607)])
    assert reports.outages([]).isEmpty()


@pytest.mark.parametrize(
    ("report", "options", "eager_jobs", "all_jobs"),
    [
        ("bulletin", {}, 0, 11),
        ("ranking", {}, 2, 9),
        ("unit_detail", {"unit_id": 1}, 1, 14),
    ],
)
def test_report_spark_job_count_is_bounded(
    spark, loaded, report, options, eager_jobs, all_jobs
):
    build_report = partial(
        getattr(Reports(StoredHistory(loaded)), report), period=202607, **options
    )
    build_report()
    assert count_jobs(spark, build_report) == eager_jobs
    assert count_jobs(spark, lambda: build_report().collect()) <= all_jobs


def test_reports_write_nothing_and_leave_cache_empty_even_for_large_groups(
    spark, loaded, request, monkeypatch
):
    reports = Reports(StoredHistory(loaded))
    report_builders = {
        "periods": reports.periods,
        "bulletin": partial(reports.bulletin, 202607),
        "ranking": partial(reports.ranking_documents, period=202607),
        "deep page": partial(reports.queue_items, QueueRequest(page=3, size=8), 202607),
        "blocks": partial(reports.regional_blocks, period=202607),
        "absences": partial(reports.absences, period=202608),
        "detail": partial(reports.unit_detail, 1, 202607),
    }

    def collect_reports() -> list[list[str]]:
        return map_concurrently(
            spark,
            lambda build: sorted(map(repr, build().collect())),
            report_builders.values(),
        )

    def deny_write(_):
        raise PermissionError("The reader may write nothing")

    monkeypatch.setattr(type(reports.periods()), "write", property(deny_write))
    files_before = set(Path(loaded.root).rglob("*"))
    expected = collect_reports()
    reports_reading_facts = [
        name
        for name, build in report_builders.items()
        if "/facts/" in str(build().inputFiles())
    ]
    assert reports_reading_facts == ["detail"]
    for setting, value in ((LARGE_GROUP_SETTING, 1), (WINDOW_GROUP_LIMIT_SETTING, 20)):
        spark.conf.set(setting, value)
        request.addfinalizer(partial(spark.conf.unset, setting))
    assert collect_reports() == expected
    assert set(Path(loaded.root).rglob("*")) == files_before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_cli_serves_reports_from_store(spark, loaded, run_command, tmp_path):
    def run_cli(*args: str) -> list[dict]:
        return run_command(*args, "--store", loaded.root)

    (bulletin,) = run_cli("bulletin", "--period", "2026-07")
    assert (bulletin["label"], bulletin["run"]["release_name"]) == (
        "2026-07",
        "outages_2026",
    )
    page = run_cli("queue", "--page", "2", "--size", "3")
    assert [item["place"] for item in page] == [4, 5, 6]
    groups = run_cli("queue", "--page", "2", "--size", "3", "--view", "utilities")
    grouped_unit_ids = sorted(
        item["unit"]["id"] for group in groups for item in group["items"]
    )
    assert grouped_unit_ids == sorted(item["unit"]["id"] for item in page)
    blocks = run_cli("queue", "--period", "2026-07", "--view", "blocks")
    assert sum(block["units"] for block in blocks) == bulletin["changes"]["alerts"] > 0
    absences = run_cli("queue", "--period", "2026-07", "--view", "absences")
    assert (
        sum(group["units"] for group in absences) == bulletin["coverage"]["absent"] > 0
    )
    (ranking,) = run_cli("ranking", "--period", "2026-06", "--limit", "2")
    assert [item["place"] for item in ranking["items"]] == [1, 2]
    top_alert = bulletin["top_alerts"][0]
    assert (
        len(run_cli("outages", str(top_alert["unit"]["id"]), "--period", "2026-07"))
        == top_alert["events"]
    )
    assert [document["unit"]["id"] for document in run_cli("unit", "0")] == [0]
    assert run_cli("periods")[0]["place"] == 1
    assert main(["queue", "--store", loaded.root, "--period", "2020-01"]) == 1
    run_cli("export", str(tmp_path / "csv"))
    customers_df = read_export(spark, str(tmp_path / "csv")).customers
    assert collect_sorted_tuples(customers_df) == collect_sorted_tuples(
        loaded.customers.read(), *customers_df.columns
    )


def test_rejection_scenario_matches_plain_merge(spark, data_dir):
    merge_sql = build_statement("ingest_republished_release")
    action_counts_sql = f"SELECT action, count(*) FROM ({merge_sql}) GROUP BY ALL"
    action_counts = dict(connect(data_dir).sql(action_counts_sql).fetchall())
    initial_count = sum(action_counts.values()) - action_counts["inserted"]
    runs_df = ingestion.ingest_rejected_release(spark, data_dir)
    assert collect_sorted_tuples(
        runs_df, "run_id", "status", "inserted", "updated", "stored_facts"
    ) == [
        (1, "success", initial_count, 0, initial_count),
        (2, "failed", 0, 0, initial_count),
        (
            3,
            "success",
            action_counts["inserted"],
            action_counts["updated"],
            sum(action_counts.values()),
        ),
    ]


def test_restart_scenario_matches_real_interruption(spark, data_dir, loaded):
    def get_run_counts(run_id: int) -> tuple[int, int]:
        unit_months = collect_as_dict(loaded.ledger.read(), "run_id", "unit_months")[
            run_id
        ]
        return (
            unit_months,
            loaded.detections.read().filter(f"run_id <= {run_id}").count(),
        )

    fact_counts_sql = f"SELECT history, count(*) FROM ({build_statement('facts_by_history')}) GROUP BY ALL"
    fact_counts = dict(connect(data_dir).sql(fact_counts_sql).fetchall())
    assert collect_sorted_tuples(
        ingestion.ingest_restart_after_stop(spark, data_dir)
    ) == [
        (1, True, fact_counts["first"], 0, fact_counts["first"], *get_run_counts(1)),
        (2, False, 0, 0, fact_counts["legacy"], *get_run_counts(1)),
        (3, True, 0, 0, fact_counts["legacy"], *get_run_counts(3)),
    ]
