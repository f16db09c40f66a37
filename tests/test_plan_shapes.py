"""Tests for the physical plan properties that determine scalability."""

import re

import pytest

from darkhours import Reports
from darkhours.operators import customers, detection, indicators
from darkhours.operators.reports import detail
from darkhours.queries import inputs
from tests.plans import executed_plan, measure_shuffle_bytes


@pytest.fixture(scope="module")
def history(spark, data_root):
    return inputs.history(spark, str(data_root / "sf0.001"))


def extract_shuffle_keys(plan: str) -> list[set[str]]:
    shuffles = re.findall(r"hashpartitioning\((.*)\)", plan)
    return [set(re.findall(r"(\w+)#", keys)) for keys in shuffles]


def test_core_plans_have_no_cross_joins_or_python_udfs(history):
    dfs = [
        indicators.rollup(history.facts),
        customers.monthly_customers(history.loads),
        detection.detect(
            history.timelines, history.seasonal_index, history.reconfigurations
        ),
        Reports(history).bulletin(),
        Reports(history).ranking(),
        Reports(history).unit_detail(),
    ]
    for df in dfs:
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas", executed_plan(df)
        )


def test_rollup_prunes_cause_column_and_aggregates_with_codegen(history):
    for cleaned_df in history.cleaned:
        plan = executed_plan(indicators.rollup(cleaned_df))
        assert not re.search("dscfatogerador|ObjectHashAggregate", plan)
        assert extract_shuffle_keys(plan) == [{"unit_id", "period"}] * 2


def test_rollup_shuffle_size_does_not_scale_with_row_count(spark):
    def measure_rollup_shuffle(row_count: int) -> int:
        columns = [
            "id % 10 AS unit_id",
            "202601 AS period",
            "id AS affected",
            "id % 97 AS minutes",
        ]
        return measure_shuffle_bytes(
            indicators.rollup(spark.range(0, row_count, 1, 4).selectExpr(*columns))
        )

    assert 0 < measure_rollup_shuffle(400_000) < 1.2 * measure_rollup_shuffle(100_000)


def test_ranking_pushes_period_filter_down_to_every_indicator_scan(history):
    nodes = executed_plan(Reports(history).ranking(period=202607)).split("\n\n")
    scans = [node for node in nodes if re.search("ReadSchema: .*dec_approx", node)]
    periods = [re.findall(r"EqualTo\(period,(\d+)\)", scan) for scan in scans]
    assert sorted(periods) == [["202507"], ["202607"]]


def test_detection_does_not_shuffle_by_unit_and_period(history):
    detections_df = detection.detect(
        history.timelines, history.seasonal_index, history.reconfigurations
    )
    assert not any(
        keys >= {"unit_id", "period"}
        for keys in extract_shuffle_keys(executed_plan(detections_df))
    )


def test_top_n_reports_apply_partial_limit_before_shuffle(history):
    queue_df = Reports(history).queue(period=history.detected)
    for df in (queue_df, detail.get_top_causes(history.facts)):
        assert re.search(r"row_number\(\), \d+, Partial", executed_plan(df))


def test_feeder_reports_skip_the_legacy_releases(history):
    assert "numordeminterrupcao" not in executed_plan(
        detail.get_top_feeders(history.facts)
    )
