"""Run detection on the stored indicators and write the results by run and period."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.concurrency import run_concurrently
from darkhours.errors import NotFound
from darkhours.functions.domain import is_alert
from darkhours.operators.coverage import Calendar
from darkhours.operators.detection import detect
from darkhours.operators.dimensions import last_submissions
from darkhours.operators.seasonality import seasonal_index
from darkhours.operators.timelines import build_unit_timelines
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.sources.scratch import materialize, scratch_scope
from darkhours.sources.store import Store


def detect_periods(
    store: Store,
    run_id: int,
    calendar: Calendar,
    periods: Collection[int],
    rules: Rules = DEFAULT_RULES,
) -> dict[str, int]:
    """Run detection for ``periods`` in one plan, refresh the last submissions, and return counters.

    Overwrites this run's existing results for these periods; all other results are unchanged.
    """
    indicators = store.indicators.read()
    tasks = [lambda: store.last_submissions.write(last_submissions(indicators))]
    if periods:
        tasks.append(lambda: _store_detections(store, run_id, calendar, periods, rules))
    run_concurrently(store.spark, *tasks)
    return _compute_counters(store, run_id, periods)


@scratch_scope()
def _store_detections(
    store: Store,
    run_id: int,
    calendar: Calendar,
    periods: Collection[int],
    rules: Rules,
) -> None:
    indicators = store.indicators.read()
    index, timelines = run_concurrently(
        store.spark,
        lambda: materialize(
            seasonal_index(indicators, periods, calendar.unit_months), "index"
        ),
        lambda: build_unit_timelines(indicators, calendar, periods, rules),
    )
    # The index has only twelve rows per period; coalesce it to one partition to group without a shuffle.
    detections = detect(
        timelines, index.coalesce(1), store.reconfigurations.read(), rules
    )
    # Absent units also get a row, so even a sparse period has about as many rows as the largest.
    store.write_verdicts(
        run_id, detections, index, dict.fromkeys(periods, calendar.most_units)
    )


def _compute_counters(
    store: Store, run_id: int, periods: Collection[int]
) -> dict[str, int]:
    """Count the alerts across all ``periods`` and the utilities absent from the latest one."""
    utility_absent_sql = (
        f"period = {max(periods, default=0)} AND absence_reason = 'utility_absent'"
    )
    counts = store.detections.read({(run_id, period) for period in periods}).agg(
        F.count_if(is_alert()).alias("alerts"),
        F.expr(
            f"count(DISTINCT IF({utility_absent_sql}, utility_id, NULL)) AS absent_utilities"
        ),
    )
    return {"periods_detected": len(periods), **counts.first().asDict()}


def redetect(
    store: Store, period: int | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rerun detection for one period under the last successful run and return the stored results.

    Defaults to the latest period with sufficient coverage, skipping months that only a few
    utilities have submitted so far.
    """
    run, calendar = run_concurrently(
        store.spark,
        store.ledger.last_successful,
        lambda: Calendar.of(store.indicators.read(), rules),
    )
    if period is None:
        period = max(calendar.covered, default=None)
    if period not in calendar.periods:
        raise NotFound(f"The store has no indicators for {period or 'any period'}")
    counters = detect_periods(store, run.id, calendar, [period], rules)
    run.update(absent_utilities=counters["absent_utilities"])
    return store.detections.read({(run.id, period)})
