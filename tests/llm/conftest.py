"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from darkhours.llm.support.tables import BROADCAST_SETTING


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that small inputs use the same shuffle joins as large ones."""
    settings = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
