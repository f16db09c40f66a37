"""Impact analysis for the indicators: alert profiles, excluded outages and state-level totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.arrays import sorted_quantile
from darkhours.functions.domain import is_alert
from darkhours.operators.dimensions import with_state
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.schemas import UNIT_MONTH_KEY

# Maps each baseline column to the monthly measure whose median it holds.
_BASELINE_MEASURES = {
    "usual_events": "events",
    "usual_minutes": "median_minutes",
    "usual_affected": "affected_per_event",
}


def compute_outage_stats(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute outage count, duration and affected-customer statistics per unit and period.

    Facts are pre-aggregated into a histogram of whole minutes, so the exact median for a very
    large unit needs one entry per distinct duration rather than one per outage.
    """
    histogram = facts.groupBy(*UNIT_MONTH_KEY, "minutes").agg(
        F.expr("count(*) AS outages"), F.expr("sum(affected) AS affected")
    )
    long_impact_sql = (
        f"sum(IF(minutes > {rules.long_outage_minutes}, affected * minutes, 0))"
    )
    return histogram.groupBy(*UNIT_MONTH_KEY).agg(
        F.expr("sum(outages) AS events"),
        F.expr("percentile(minutes, 0.5, outages) AS median_minutes"),
        F.expr("sum(minutes * outages) / sum(outages) AS mean_minutes"),
        F.expr("sum(affected) / sum(outages) AS affected_per_event"),
        F.expr(f"try_divide({long_impact_sql}, sum(affected * minutes)) AS long_share"),
    )


def profile_alerts(outage_stats: DataFrame, detections: DataFrame) -> DataFrame:
    """Return each alert's :func:`compute_outage_stats` row with its unit's medians over prior months.

    Many short outages suggest an unstable network; a few long ones suggest slow repairs.
    """
    prior_months_sql = f"""
        collect_list(struct({", ".join(_BASELINE_MEASURES.values())})) OVER (
            PARTITION BY unit_id ORDER BY period
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    sorted_measures = {
        name: F.expr(f"sort_array(earlier.{measure})")
        for name, measure in _BASELINE_MEASURES.items()
    }
    return (
        outage_stats.withColumn("earlier", F.expr(prior_months_sql))
        .join(detections.filter(is_alert()), ["period", "unit_id"], "left_semi")
        .withColumns(sorted_measures)
        .withColumns({name: sorted_quantile(name, 0.5) for name in _BASELINE_MEASURES})
        .drop("earlier")
    )


def compute_indicators_net_of_exclusions(
    indicators: DataFrame, facts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute DEC and FEC net of excluded outages, for the periods that record exclusions.

    Outages with a null ``excluded`` flag are kept.
    """
    period_filter = f"period >= {rules.new_layout_since}"
    net_totals = (
        facts.filter(period_filter)
        .groupBy(*UNIT_MONTH_KEY)
        .agg(
            F.expr("count_if(excluded) AS excluded_events"),
            F.expr("sum(IF(excluded, 0, affected * minutes)) / 60 AS net_hours"),
            F.expr("sum(IF(excluded, 0, affected)) AS net_affected"),
        )
    )
    return indicators.join(net_totals, UNIT_MONTH_KEY).selectExpr(
        *UNIT_MONTH_KEY,
        "events",
        "excluded_events",
        "dec_approx",
        "IF(dec_approx IS NULL, NULL, net_hours / active) AS net_dec",
        "IF(dec_approx IS NULL, NULL, net_affected / active) AS net_fec",
    )


def compute_state_impact(
    facts: DataFrame, detections: DataFrame, state_prefixes: DataFrame
) -> DataFrame:
    """Aggregate outages and alerts per state and period, using the facts that record a location.

    A unit is counted in every state where it has outages. Alerts from several utilities in one
    state indicate an event that spans their service areas.
    """
    unit_totals = (
        with_state(facts.filter("layout = 'new'"), state_prefixes)
        .groupBy(F.expr("coalesce(state, 'unknown') AS state"), *UNIT_MONTH_KEY)
        .agg(
            F.expr("count(*) AS events"),
            F.expr("sum(affected * minutes) AS impact"),
            F.expr("sum(affected) AS affected"),
        )
    )
    alerts = detections.filter(is_alert()).selectExpr(
        *UNIT_MONTH_KEY, "utility_id AS alert_owner"
    )
    return (
        unit_totals.join(alerts, UNIT_MONTH_KEY, "left")
        .groupBy("state", "period")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr("sum(affected) AS affected"),
            F.expr("sum(impact) / 60 AS customer_hours"),
            F.expr("count(*) AS units"),
            F.expr("count(alert_owner) AS alert_units"),
            F.expr("count(DISTINCT alert_owner) AS alert_utilities"),
        )
    )
