"""Check that results stay correct when shuffle output is lost mid-job, as after an executor failure."""

import threading
from contextlib import contextmanager

import pytest

from darkhours.queries.detection.verdicts import unit_baselines
from darkhours.queries.loading.ingestion import ingest_republished_legacy
from darkhours.queries.statements import build_statement
from tests.comparison import assert_matches_sql, connect


@contextmanager
def losing_shuffle_output(spark, times: int = 12, every_seconds: float = 0.7):
    """Periodically unregister all map outputs to force Spark to recompute stages."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_map_outputs() -> None:
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=remove_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize("query", [ingest_republished_legacy, unit_baselines])
def test_recomputed_stages_give_the_same_result(
    spark, data_root, tiny_group_limit, query
):
    data_dir = str(data_root / "sf0.01")
    with losing_shuffle_output(spark):
        result = query(spark, data_dir)
        assert_matches_sql(result, connect(data_dir), build_statement(query.__name__))
