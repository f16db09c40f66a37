"""Audit a store's unique key, not-null, check and foreign key constraints."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.concurrency import map_concurrently
from darkhours.errors import RejectedRelease
from darkhours.operators.constraints import Constraints, violations
from darkhours.rules import ABSENCE_REASONS, SEVERITIES, STATUSES
from darkhours.schemas import FACT_KEY, UNIT_MONTH_KEY
from darkhours.sources.frames import create_local_df, union_with_label
from darkhours.sources.layouts import LEGACY, NEW
from darkhours.sources.ledger import RUN_STATUSES
from darkhours.sources.scratch import materialize
from darkhours.sources.store import Store

_VALID_MONTH = {"valid_month": "period % 100 BETWEEN 1 AND 12"}
_VALID_LAYOUT = {"valid_layout": f"layout IN {LEGACY.name, NEW.name}"}

STORE_CONSTRAINTS = {
    "facts": Constraints(
        key=FACT_KEY,
        required=["layout", "ended_at", "period", "minutes", "affected"],
        checks=_VALID_MONTH | _VALID_LAYOUT,
        parents={
            "unit_id": "units",
            "utility_id": "utilities",
            "municipality": "municipalities",
        },
    ),
    "utilities": Constraints(key=["utility_id"]),
    "units": Constraints(
        ["unit_id"], ["utility_id"], parents={"utility_id": "utilities"}
    ),
    "municipalities": Constraints(["municipality"], ["state"]),
    "customers": Constraints(
        UNIT_MONTH_KEY, ["active", "active_outlier"], _VALID_MONTH, {"unit_id": "units"}
    ),
    "reconfigurations": Constraints(
        UNIT_MONTH_KEY, [], _VALID_MONTH, {"unit_id": "units"}
    ),
    "indicators": Constraints(
        key=UNIT_MONTH_KEY,
        required=[
            "utility_id",
            "events",
            "customer_hours",
            "period_covered",
            "utility_covered",
        ],
        checks=_VALID_MONTH,
        parents={"unit_id": "units"},
    ),
    "detections": Constraints(
        key=["run_id", *UNIT_MONTH_KEY],
        required=["utility_id", "status", "reconfigured", "gappy_baseline"],
        checks={
            "valid_status": f"status IN {STATUSES}",
            "valid_severity": f"severity IN {SEVERITIES}",
            "valid_absence_reason": f"absence_reason IN {ABSENCE_REASONS}",
            "severity_if_evaluated": "(status = 'evaluated') = (severity IS NOT NULL)",
            "reason_if_absent": "(status = 'absent') = (absence_reason IS NOT NULL)",
        },
        parents={"unit_id": "units", "run_id": "runs"},
    ),
    "seasonal_index": Constraints(
        key=["run_id", "period", "calendar_month"],
        checks={"valid_month": "calendar_month BETWEEN 1 AND 12"},
        parents={"run_id": "runs"},
    ),
    "outbox": Constraints(
        ["run_id", *UNIT_MONTH_KEY], ["kind"], parents={"run_id": "runs"}
    ),
    "runs": Constraints(
        key=["run_id"],
        required=["file", "status", "started"],
        checks={"valid_status": f"status IN {RUN_STATUSES}"} | _VALID_LAYOUT,
    ),
}


def audit(store: Store) -> DataFrame:
    """Return the ``violations`` count per ``table_name`` and ``rule``; all 0 for a valid store."""
    tables = {name: table.read() for name, table in store.tables.items()}

    def audit_table(name: str) -> DataFrame:
        return materialize(
            violations(tables[name], STORE_CONSTRAINTS[name], tables), "violations"
        )

    results = map_concurrently(store.spark, audit_table, STORE_CONSTRAINTS)
    return union_with_label("table_name", dict(zip(STORE_CONSTRAINTS, results)))


def build_rejection_report(spark: SparkSession, error: RejectedRelease) -> DataFrame:
    """Report a rejected load's failed run and violated rules, using the :func:`audit` schema."""
    violation_rows = [("runs", "failed_run", 1)]
    violation_rows += [
        (error.release_name, rule, count) for rule, count in error.violations.items()
    ]
    records = [
        dict(zip(("table_name", "rule", "violations"), row)) for row in violation_rows
    ]
    return create_local_df(
        spark, records, "table_name string, rule string, violations bigint"
    )
