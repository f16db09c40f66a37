"""Input tables and output paths for the built-in queries."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from darkhours.concurrency import run_concurrently
from darkhours.plans.history import ReleaseHistory
from darkhours.sources.releases import Release, read_release, read_releases
from darkhours.sources.scratch import make_unique_path
from darkhours.sources.states import read_state_prefixes
from darkhours.sources.store import Store

log = logging.getLogger(__name__)

RELEASE_2024 = "outages_2024"
RELEASE_2025 = "outages_2025"
RELEASE_2026 = "outages_2026"
PRIOR_2025 = "outages_2025_prior"
FIRST_2026 = "outages_2026_first"
PRIOR_2026 = "outages_2026_prior"
FAULTY_2026 = "outages_2026_faulty"

LEGACY_YEARS = (RELEASE_2024, RELEASE_2025)
ALL_YEARS = (*LEGACY_YEARS, RELEASE_2026)

# The period for single-month reports, and the inclusive cutoff for partial loads and training.
REPORT_PERIOD = 202607
CUTOFF_PERIOD = 202605


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def _parse_year(name: str) -> int:
    return int(name.split("_")[1])


def release(spark: SparkSession, data_dir: str, name: str) -> Release:
    """Read a single release by name."""
    return read_release(spark, table_path(data_dir, name), _parse_year(name))


def releases(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ALL_YEARS
) -> list[Release]:
    """Read the named releases in load order, defaulting to each year's latest publication."""
    paths = [table_path(data_dir, name) for name in names]
    return read_releases(spark, paths, [_parse_year(name) for name in names])


def history(
    spark: SparkSession, data_dir: str, periods: Iterable[int] | None = None
) -> ReleaseHistory:
    """Return the release history for all years, limiting detection to ``periods`` if given."""
    return ReleaseHistory(releases(spark, data_dir), periods)


def load_history_with_names(
    spark: SparkSession, data_dir: str, periods: Iterable[int] | None = None
) -> ReleaseHistory:
    """Load :func:`history` for reports, computing indicators and unit names concurrently."""
    release_history = history(spark, data_dir, periods)
    run_concurrently(
        spark, lambda: release_history.indicators, lambda: release_history.units
    )
    return release_history


def state_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps municipality prefixes to states."""
    return read_state_prefixes(spark, table_path(data_dir, "state_prefixes"))


def output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for a query's output."""
    path = make_unique_path(spark, label)
    log.info("Writing %s to %s", label, path)
    return path


def new_store(spark: SparkSession) -> Store:
    """Create an empty store."""
    return Store(spark, output_path(spark, "store"))
