"""Tests for corrupt, misnamed and successive releases, and interrupted loads. The corruption is synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from darkhours import (
    ReleaseHistory,
    backfill,
    ingest,
    notify,
    publish_results,
    read_release,
)
from darkhours.errors import InvalidRequest, RejectedRelease, StoreStateError
from darkhours.operators.validation import require_loadable
from darkhours.queries.loading import ingestion
from darkhours.sources.layouts import LEGACY, NEW
from tests.builders import (
    get_source_column,
    make_detections_df,
    outage,
    collect_sorted_tuples,
    make_detection_row,
    write_release,
)


@pytest.fixture
def altered(spark, make_release, tmp_path):
    def make_altered_release(layout, field: str, expression: str | None):
        raw_df = make_release(
            layout, [outage(), outage("B", ended_at=None), outage(active=None)]
        ).raw
        column = get_source_column(layout, field)
        if expression is None:
            altered_df = raw_df.withColumnRenamed(column, f"{column}_x")
        else:
            altered_df = raw_df.withColumn(column, F.expr(expression.format(column)))
        altered_df.write.parquet(path := str(tmp_path / field / "outages_2026"))
        return read_release(spark, path)

    return make_altered_release


@pytest.mark.parametrize("layout", [LEGACY, NEW], ids=lambda layout: layout.name)
@pytest.mark.parametrize(
    ("field", "expression", "bad_values"),
    [("feeder", None, 0), ("active", "{} || ',0'", 2)],
)
def test_invalid_column_fails_run_and_writes_only_to_ledger(
    store, states, altered, layout, field, expression, bad_values
):
    release = altered(layout, field, expression)
    column = get_source_column(layout, field)
    for job, source in ((ingest, [release]), (backfill, ReleaseHistory([release]))):
        with pytest.raises(RejectedRelease) as exc_info:
            job(store, source, states)
        assert exc_info.value.damaged_columns == {column: bad_values}
    runs_df = store.ledger.read().select("status", F.col("error").contains(column))
    assert (
        collect_sorted_tuples(runs_df.toDF("status", "named")) == [("failed", True)] * 2
    )
    assert [directory.name for directory in Path(store.root).iterdir()] == ["runs"]


def test_validation_rejects_only_lossy_schema_changes(states, altered):
    assert require_loadable(altered(NEW, "active", "string({})"), states).rows_read == 3
    assert (
        require_loadable(altered(NEW, "unit_id", "double({})"), states).span.total == 2
    )
    assert require_loadable(altered(NEW, "voltage", None), states).rows_read == 3
    with pytest.raises(
        RejectedRelease, match=r"bad_value:qtdconsumidoresafetados \(3\)"
    ):
        require_loadable(altered(NEW, "affected", "{} + 0.5"), states)
    with pytest.raises(RejectedRelease, match="missing_column:datiniciointerrupcao"):
        require_loadable(altered(NEW, "started_at", None), states)


def test_inferred_year_is_validated_and_explicit_year_is_trusted(
    spark, store, make_release
):
    assert make_release(NEW, [], "export_0815_outages_2026").year == 2026
    misnamed_release = make_release(NEW, [outage()], "outages_2019")
    with pytest.raises(InvalidRequest, match="2019"):
        ingest(store, [misnamed_release])
    ingest(store, [read_release(spark, misnamed_release.path, year=2026)])
    assert collect_sorted_tuples(store.ledger.read(), "status", "year") == [
        ("failed", 2019),
        ("success", 2026),
    ]


def test_publish_results_records_all_releases_and_preserves_reconfigurations(
    store, make_release
):
    def make_yearly_release(release_name: str, monthly_counts: list[int]):
        rows = [
            outage(str(month), declared_month=month, active=count)
            for month, count in enumerate(monthly_counts, 1)
        ]
        return make_release(NEW, rows, release_name)

    legacy_release = make_release(
        LEGACY, [outage(start=datetime(2025, 1, 1))], "old_2025"
    )
    publish_results(
        store,
        ReleaseHistory(
            [legacy_release, make_yearly_release("new_2026", [1000] * 2 + [4000] * 3)]
        ),
    )
    publish_results(
        store,
        ReleaseHistory([make_yearly_release("fix_2026", [1000] * 2 + [5000] * 4)]),
    )
    columns = (
        "release_name",
        "year",
        "layout",
        "rows_read",
        "inserted",
        "reconfigurations",
    )
    assert collect_sorted_tuples(store.ledger.read(), *columns) == [
        ("fix_2026", 2026, "new", 6, None, 0),
        ("old_2025, new_2026", None, None, 6, None, 1),
    ]
    assert collect_sorted_tuples(
        store.reconfigurations.read(), "period", "median_after"
    ) == [(202603, 4000)]


def test_each_alert_change_is_notified_once(spark, store, make_release):
    def write_detection_run(
        severities: dict, succeed: bool = True, period: int = 202601
    ) -> None:
        with store.ledger.start(make_release(NEW, [])) as run:
            rows = [
                make_detection_row(
                    unit_id, period, severity, run_id=run.id, affected=run.id
                )
                for unit_id, severity in severities.items()
            ]
            store.detections.write(make_detections_df(spark, rows))
            if succeed:
                run.succeed()

    write_detection_run(
        {1: "high", 2: "moderate", 3: "high", 4: "high", 5: "drop", 6: "moderate"}
    )
    write_detection_run({1: "normal"}, succeed=False)
    write_detection_run({1: "high"}, period=202602)
    write_detection_run({1: "high", 2: "high", 3: "moderate", 4: "normal", 5: "high"})
    assert collect_sorted_tuples(
        notify(store), "unit_id", "kind", "previous_severity", "affected"
    ) == [
        (2, "escalated", "moderate", 4),
        (3, "eased", "high", 4),
        (4, "cleared", "high", 1),
        (5, "raised", None, 4),
        (6, "cleared", "moderate", 1),
    ]
    files_before = store.outbox.read().inputFiles()
    assert notify(store, 4).count() == 5
    assert store.outbox.read().inputFiles() == files_before
    with pytest.raises(StoreStateError):
        notify(store, 2)


@pytest.fixture
def data_dir(tmp_path, states) -> Path:
    """Write releases for a stable unit: a January spike is corrected, and July is emptied then repopulated."""

    def make_monthly_outage(year: int, month: int, **fields) -> dict:
        return outage(str(month), datetime(year, month, 5), **fields)

    wrong_period_outage = make_monthly_outage(2026, 2, declared_month=7)
    rows_by_release = {
        "2024": [make_monthly_outage(2024, month) for month in range(1, 13)],
        "2025": [make_monthly_outage(2025, 1)],
        "2026_first": [make_monthly_outage(2026, 1, affected=500), wrong_period_outage],
        "2026_prior": [make_monthly_outage(2026, 1), make_monthly_outage(2026, 2)],
        "2026": [make_monthly_outage(2026, 7, affected=70, municipality=3_550_308)],
    }
    for name, rows in rows_by_release.items():
        write_release(
            tmp_path / f"outages_{name}.parquet",
            NEW if "2026" in name else LEGACY,
            rows,
        )
    states.write.parquet(str(tmp_path / "state_prefixes.parquet"))
    return tmp_path


def test_revisions_track_corrected_emptied_and_repopulated_periods(spark, data_dir):
    revisions_df = ingestion.ingest_monthly_publications(spark, str(data_dir))
    assert revisions_df.count() == 12 + 13 + 15 + 16 + 16
    assert collect_sorted_tuples(revisions_df.filter("period IN (202601, 202607)")) == [
        (3, 202601, 1, 1, 500, None, 3, 1),
        (3, 202607, 1, 1, 10, None, 3, 0),
        (4, 202601, 1, 1, 10, 500, 4, 0),
        (4, 202607, 0, 0, 0, 10, 3, 0),
        (5, 202601, 1, 1, 10, 10, 5, 0),
        (5, 202607, 1, 1, 70, 0, 5, 1),
    ]


def test_outbox_records_alert_changes_across_releases(spark, data_dir):
    assert collect_sorted_tuples(
        ingestion.alert_notifications(spark, str(data_dir))
    ) == [
        (3, 202601, 10, 1, "raised", None, "high", 500),
        (4, 202601, 10, 1, "cleared", "high", None, 500),
        (5, 202607, 10, 1, "raised", None, "high", 70),
    ]


def test_interrupted_load_exposes_no_partial_writes(spark, data_dir):
    visibility_df = ingestion.ingest_all_or_nothing(spark, str(data_dir))
    filtered_df = visibility_df.filter(
        "table_name IN ('outage_facts', 'municipality_dimension')"
    )
    assert visibility_df.count() == 18
    assert collect_sorted_tuples(
        filtered_df, "run_id", "succeeded", "visible_rows"
    ) == [
        (1, True, 0),
        (1, True, 1),
        (2, False, 0),
        (2, False, 1),
        (3, True, 1),
        (3, True, 2),
    ]


def test_rejected_backfill_is_reported_and_not_audited(spark, data_dir):
    write_release(
        data_dir / "outages_2026.parquet", NEW, [outage(), outage(utility_id=2)]
    )
    report = collect_sorted_tuples(ingestion.backfill_audit(spark, str(data_dir)))
    assert report == [("outages_2026", "shared_unit", 1), ("runs", "failed_run", 1)]
