"""Unit lineage: link renumbered, split and neighbouring units through shared feeders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.operators.components import connected_components
from darkhours.operators.skew import join_lookup
from darkhours.rules import PLACEHOLDER_UNIT
from darkhours.sources.scratch import materialize

_FEEDER_KEY = ["utility_id", "feeder"]


def find_connected_units(facts: DataFrame) -> DataFrame:
    """Return each unit's period range and family (its connected component via shared feeders).

    A family is identified by its minimum unit ID. Each unit on a feeder gets an edge only to that
    feeder's minimum unit ID, which yields the same components without enumerating all pairs.
    """
    period_ranges = facts.groupBy("unit_id", *_FEEDER_KEY).agg(
        F.expr("min(period) AS first_period"), F.expr("max(period) AS last_period")
    )
    unit_feeders = materialize(period_ranges, "feeder-supplies")
    valid_unit_feeders = unit_feeders.filter(
        f"feeder != '' AND unit_id != {PLACEHOLDER_UNIT}"
    )
    hubs = valid_unit_feeders.groupBy(*_FEEDER_KEY).agg(
        F.expr("min(unit_id) AS hub"), F.expr("count(*) AS units")
    )
    edges = join_lookup(
        valid_unit_feeders, hubs.filter("units > 1"), _FEEDER_KEY
    ).select("unit_id", "hub")

    members = (
        unit_feeders.groupBy("unit_id")
        .agg(
            F.expr("min(first_period) AS first_period"),
            F.expr("max(last_period) AS last_period"),
        )
        .join(
            connected_components(edges).withColumnRenamed("node", "unit_id"),
            "unit_id",
            "left",
        )
        .withColumn("family_id", F.coalesce("root", "unit_id"))
    )
    families = members.groupBy("family_id").agg(
        F.expr("count(*) AS family_size"),
        F.expr("min(first_period) AS family_first_period"),
    )
    return join_lookup(members, families, ["family_id"]).select(
        "unit_id",
        "family_id",
        "family_size",
        "first_period",
        "last_period",
        "family_first_period",
    )
