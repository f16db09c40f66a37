"""Shared fixtures for the Spark session and the tests' input and output directories."""

import json
import os
from pathlib import Path

import pytest

from darkhours import Store, read_release, session_builder
from darkhours.cli import main
from darkhours.operators.skew import LARGE_GROUP_SETTING
from darkhours.sources.states import read_state_prefixes
from tests.builders import write_release


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with DST to catch code that treats wall-clock times as instants.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample release directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def states(spark):
    return read_state_prefixes(spark)


@pytest.fixture
def make_release(spark, tmp_path_factory):
    """Return a factory that writes outages to a release file and reads it back."""

    def create_release(layout, outages, name="outages_2026"):
        path = tmp_path_factory.mktemp("release") / f"{name}.parquet"
        write_release(path, layout, outages)
        return read_release(spark, str(path))

    return create_release


@pytest.fixture
def run_command(spark, tmp_path_factory):
    """Return a helper that runs a CLI command, asserts success and returns its JSON records."""

    def run(*args) -> list[dict]:
        output_dir = tmp_path_factory.mktemp("command") / "output"
        assert main([*map(str, args), "--output", str(output_dir)]) == 0
        texts = [path.read_text("utf-8") for path in sorted(output_dir.glob("*.json"))]
        return [json.loads(line) for text in texts for line in text.split("\n") if line]

    return run


@pytest.fixture
def tiny_group_limit(spark):
    """Lower the large-group threshold so that small inputs exercise the skew-handling paths."""
    spark.conf.set(LARGE_GROUP_SETTING, "20")
    yield
    spark.conf.unset(LARGE_GROUP_SETTING)
