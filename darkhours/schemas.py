"""Keys and declared schemas of the stored tables. A ``period`` is always an int ``yyyymm``."""

# The start time comes first in both keys because it is the most selective column: Spark sorts on
# a prefix of the first column and compares full rows only when the prefixes tie.
OUTAGE_KEY = ["started_at", "outage_code", "utility_id"]
STAGE_KEY = [*OUTAGE_KEY, "unit_id", "feeder"]
FACT_KEY = [*STAGE_KEY, "seq"]
UNIT_MONTH_KEY = ["unit_id", "period"]
FLEET_KEY = ["period", "utility_id"]

# Non-key columns that a republished release may update on an existing fact.
CORRECTABLE_COLUMNS = [
    "layout",
    "ended_at",
    "period",
    "affected",
    "municipality",
    "outage_type",
    "cause",
    "exclusion_reason",
    "event_code",
    "occurrence_code",
]

FACTS_SCHEMA = """
    utility_id bigint, outage_code string, unit_id bigint, feeder string,
    started_at timestamp_ntz, seq int, layout string, ended_at timestamp_ntz, period int,
    minutes bigint, affected bigint, municipality bigint, outage_type string, cause string,
    exclusion_reason string, excluded boolean, event_code string, occurrence_code string,
    start_month int
"""

UTILITIES_SCHEMA = "utility_id bigint, utility_code string, utility_name string"

LAST_SUBMISSIONS_SCHEMA = "utility_id bigint, last_submission int"

UNITS_SCHEMA = (
    "unit_id bigint, utility_id bigint, unit_name string, release_name string"
)

MUNICIPALITIES_SCHEMA = "municipality bigint, state string"

CUSTOMERS_SCHEMA = "unit_id bigint, period int, active bigint, year_median double, active_outlier boolean"

RECONFIGURATIONS_SCHEMA = """
    unit_id bigint, period int, median_before double, median_after double, note string,
    release_name string
"""

ROLLUP_SCHEMA = """
    unit_id bigint, period int, events bigint, affected bigint, customer_hours double,
    top_share double, facts_version int
"""

INDICATORS_SCHEMA = """
    unit_id bigint, period int, utility_id bigint, events bigint, affected bigint,
    customer_hours double, top_share double, active bigint, active_outlier boolean,
    dec_approx double, fec_approx double, period_covered boolean, utility_covered boolean
"""

SEASONAL_INDEX_SCHEMA = (
    "run_id bigint, period int, calendar_month int, points bigint, factor double"
)

DETECTIONS_SCHEMA = """
    run_id bigint, period int, unit_id bigint, utility_id bigint, status string, severity string,
    absence_reason string, last_seen int, events bigint, affected bigint, active bigint,
    dec_approx double, dec_norm double, top_share double, points int, q1 double,
    baseline_median double, q3 double, iqr double, alert_limit double, iqr_score double,
    submission_gaps int, unit_gaps int, gappy_baseline boolean, reconfigured boolean,
    concentrated boolean
"""

OUTBOX_SCHEMA = """
    run_id bigint, period int, unit_id bigint, utility_id bigint, kind string,
    previous_severity string, severity string, affected bigint
"""


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string such as those above."""
    return [field.split()[0] for field in schema.split(",")]
