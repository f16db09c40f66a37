"""Rebuild the indicators table from the stored facts.

The table is always fully overwritten: coverage compares each month with all others, so a new
month can change the flags of earlier ones.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.periods import lookup_by_period
from darkhours.operators.coverage import Calendar
from darkhours.operators.indicators import indicator_totals, indicators, rollup
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.sources.store import Store

log = logging.getLogger(__name__)


def rebuild_indicators(store: Store, rules: Rules = DEFAULT_RULES) -> dict[str, int]:
    """Rebuild from all facts, for example after a rule change, and return the table's row counts."""
    _rebuild_aggregates(store, store.rollup.read().limit(0), rules)
    totals = indicator_totals(store.indicators.read()).first().asDict()
    log.info("Rebuilt indicators: %s", totals)
    return totals


def refresh_indicators(store: Store, rules: Rules = DEFAULT_RULES) -> Calendar:
    """Refresh incrementally after a load, reading facts only for the periods that changed.

    Each period's rollup records the version of its source facts, so this also recovers from an
    interrupted load, and its cost does not grow with the length of the stored history.
    """
    return _rebuild_aggregates(store, store.rollup.read(), rules)


def _rebuild_aggregates(
    store: Store, previous_rollup: DataFrame, rules: Rules
) -> Calendar:
    versions = {
        int(period): version for (period,), version in store.facts.partitions().items()
    }
    valid_rollup = previous_rollup.filter(
        F.col("facts_version") == lookup_by_period(versions)
    )
    # The rollup is always written for all periods, so its latest version is a high-water mark.
    (high_water_mark,) = valid_rollup.select("facts_version").orderBy(
        F.desc("facts_version")
    ).first() or (0,)
    stale_periods = [
        period for period, version in versions.items() if version > high_water_mark
    ]
    new_rollup = rollup(
        store.facts.read({(period,) for period in stale_periods}), rules
    )
    store.rollup.write(
        valid_rollup.unionByName(
            new_rollup.withColumn("facts_version", lookup_by_period(versions))
        )
    )

    current_rollup = store.rollup.read()
    calendar = Calendar.of(current_rollup, rules)
    units = store.units.read()
    customers = store.customers.read()
    rebuilt_indicators = indicators(current_rollup, units, customers, calendar, rules)
    store.write_indicators(rebuilt_indicators, calendar.unit_months)
    return calendar
