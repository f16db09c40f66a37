"""Build the utility, unit and municipality dimensions from release data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.functions.text import trim_spaces
from darkhours.operators.skew import join_lookup

_NAME_COLUMNS = ("unit_name", "utility_code", "utility_name")


def namings(loads: DataFrame) -> DataFrame:
    """Return the distinct owners and names per unit and load, with surrounding spaces trimmed.

    These values repeat across outages, so the result is about as small as the unit table. It is
    the only input that :func:`units` and :func:`utilities` need.
    """
    attributes = loads.selectExpr(
        "unit_id", "utility_id", "load_order", "release_name", *_NAME_COLUMNS
    )
    return with_trimmed_names(attributes.distinct())


def with_trimmed_names(loads: DataFrame) -> DataFrame:
    """Trim the name columns. A shuffle-free alternative to :func:`namings` for small inputs."""
    return loads.withColumns({name: trim_spaces(name) for name in _NAME_COLUMNS})


def _max_from_latest_load(column: str) -> Column:
    """Return the latest load's maximum; null if it has no value, even if an earlier load does."""
    return F.expr(f"max(struct(load_order, {column})).{column} AS {column}")


def units(names: DataFrame) -> DataFrame:
    """Return each unit's owner and name, taking the maximum of each in its latest release."""
    columns = ("utility_id", "unit_name", "release_name")
    return names.groupBy("unit_id").agg(*map(_max_from_latest_load, columns))


def owners(loads: DataFrame) -> DataFrame:
    """Return the same owners as :func:`units` directly from the loads, without reading names."""
    unit_owners = loads.selectExpr("unit_id", "utility_id", "load_order").distinct()
    return unit_owners.groupBy("unit_id").agg(_max_from_latest_load("utility_id"))


def utilities(names: DataFrame) -> DataFrame:
    """Return each utility's code and name, taking the maximum of each in its latest release."""
    columns = ("utility_code", "utility_name")
    return names.groupBy("utility_id").agg(*map(_max_from_latest_load, columns))


def last_submissions(unit_months: DataFrame) -> DataFrame:
    """Return each utility's latest period with outages in any of its units."""
    return unit_months.groupBy("utility_id").agg(
        F.expr("max(period) AS last_submission")
    )


def with_state(df: DataFrame, state_prefixes: DataFrame) -> DataFrame:
    """Add ``state`` from the seven-digit municipality code; null if there is no match."""
    # Prefixes are unique and have two digits, so at most 90 rows are broadcast.
    states = state_prefixes.filter("state_prefix BETWEEN 10 AND 99").selectExpr(
        "state_prefix", "state_code AS state"
    )
    prefixed = df.withColumn("state_prefix", F.expr("municipality div 100000"))
    return prefixed.join(F.broadcast(states), "state_prefix", "left").drop(
        "state_prefix"
    )


def municipalities(cleaned: DataFrame, state_prefixes: DataFrame) -> DataFrame:
    """Return the distinct municipalities with their ``state`` and whether it is ``known``."""
    codes = cleaned.filter("municipality IS NOT NULL").select("municipality").distinct()
    return with_state(codes, state_prefixes).withColumn("known", F.isnotnull("state"))


def with_unit_name(df: DataFrame, unit_table: DataFrame) -> DataFrame:
    """Add ``unit_name``, using an inner join so that Spark can broadcast either side."""
    return df.join(unit_table.selectExpr("unit_id", "unit_name"), "unit_id")


def with_utility(df: DataFrame, utility_table: DataFrame) -> DataFrame:
    """Add the utility's ``utility_code`` and ``last_submission``."""
    utility_lookup = utility_table.selectExpr(
        "utility_id", "utility_code", "last_submission"
    )
    return join_lookup(df, utility_lookup, ["utility_id"])


def with_names(
    df: DataFrame, unit_table: DataFrame, utility_table: DataFrame
) -> DataFrame:
    """Add the unit and utility attributes shown in reports."""
    return with_utility(with_unit_name(df, unit_table), utility_table)
