"""Queries for the dimension tables, which are updated incrementally with each release."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkhours.concurrency import map_concurrently, run_concurrently
from darkhours.errors import UnknownState
from darkhours.operators import dimensions
from darkhours.operators.cleaning import clean
from darkhours.operators.indicators import with_owner
from darkhours.plans import loading
from darkhours.plans.history import ReleaseHistory
from darkhours.queries import inputs
from darkhours.sources.scratch import materialize

log = logging.getLogger(__name__)


def _get_names_by_release(history: ReleaseHistory) -> list[DataFrame]:
    return [
        history.namings.filter(f"load_order = {i}")
        for i in range(len(history.releases))
    ]


def _get_customer_counts_by_release(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[DataFrame]:
    releases = inputs.releases(spark, data_dir, names)
    return map_concurrently(
        spark, lambda release: ReleaseHistory([release]).customers, releases
    )


def unit_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit dimension with each unit's current owner, name and source release."""
    store = inputs.new_store(spark)
    for names_df in _get_names_by_release(inputs.history(spark, data_dir)):
        loading.upsert_units(store, names_df)
    return store.units.read()


def utility_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the utility dimension with the latest names, unit count and last submitted month."""
    store = inputs.new_store(spark)
    history = inputs.history(spark, data_dir)

    def upsert_utility_names() -> None:
        for names_df in _get_names_by_release(history):
            loading.upsert_utilities(store, names_df)

    facts, units, _ = run_concurrently(
        spark, lambda: history.facts, lambda: history.units, upsert_utility_names
    )
    latest_periods = with_owner(
        facts.groupBy("unit_id").agg(F.expr("max(period) AS period")), units
    )
    fleet_sizes = units.groupBy("utility_id").agg(F.expr("count(*) AS units"))
    return (
        store.utilities.read()
        .join(fleet_sizes, "utility_id", "left")
        .join(dimensions.last_submissions(latest_periods), "utility_id", "left")
        .fillna(0, ["units"])
    )


def municipality_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outage municipalities with their state; store them only if all states are known."""
    cleaned = clean(inputs.release(spark, data_dir, inputs.RELEASE_2026))
    dimension_df = dimensions.municipalities(
        cleaned, inputs.state_prefixes(spark, data_dir)
    )
    municipalities = materialize(dimension_df, "municipalities")
    try:
        loading.upsert_municipalities(inputs.new_store(spark), municipalities)
    except UnknownState as error:
        log.warning("No municipality was stored: %s", error)
    return municipalities


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer counts per unit, with unreliable counts flagged."""
    store = inputs.new_store(spark)
    for counts in _get_customer_counts_by_release(spark, data_dir, inputs.ALL_YEARS):
        loading.upsert_customers(store, counts)
    return store.customers.read()


def unit_reconfigurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with a persistent level shift in a unit's customer count."""
    return inputs.history(spark, data_dir).reconfigurations


def reconfiguration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two publications and return each reconfiguration with the first load to detect it."""
    names = [inputs.PRIOR_2026, inputs.RELEASE_2026]
    store = inputs.new_store(spark)
    for name, counts in zip(
        names, _get_customer_counts_by_release(spark, data_dir, names)
    ):
        loading.upsert_customers(store, counts)
        loading.register_reconfigurations(store, name)
    first_load = F.array_position(F.lit(names), F.col("release_name")).cast("int")
    return store.reconfigurations.read().select(
        "unit_id",
        "period",
        first_load.alias("first_load"),
        "median_before",
        "median_after",
    )
