"""Aggregate detections per utility to report each fleet's alert rate and missing units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.functions.domain import is_alert
from darkhours.functions.periods import period_label
from darkhours.operators.dimensions import with_utility
from darkhours.operators.numbering import get_first_per_group, rank_rows
from darkhours.operators.skew import join_lookup
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.schemas import FLEET_KEY


def compute_fleet_saturation(
    detections_df: DataFrame, rules: Rules = DEFAULT_RULES, *aggregates: Column
) -> DataFrame:
    """Compute ``saturation``, the share of evaluated units with an alert, per period and utility.

    Simultaneous alerts across most of a fleet suggest a storm rather than local faults, but only
    if the fleet is large enough: a utility with one unit is saturated by a single alert. Any
    additional ``aggregates`` are computed in the same pass.
    """
    counts_df = detections_df.groupBy(*FLEET_KEY).agg(
        F.expr("count_if(status = 'evaluated') AS evaluated"),
        F.expr("count_if(severity = 'high') AS high"),
        F.expr("count_if(severity = 'moderate') AS moderate"),
        F.count_if(is_alert()).alias("alerts"),
        *aggregates,
    )
    is_regional = f"""evaluated >= {rules.regional_fleet}
                   AND coalesce(round(saturation, 4), 0) >= {rules.regional_saturation}"""
    saturation_df = counts_df.withColumn(
        "saturation", F.try_divide("alerts", "evaluated")
    )
    return saturation_df.withColumn("regional_event", F.expr(is_regional))


def with_saturation(df: DataFrame, fleets_df: DataFrame) -> DataFrame:
    """Add the fleet's ``saturation``, ``regional_event`` and ``fleet_evaluated`` to each row."""
    lookup_df = fleets_df.selectExpr(
        *FLEET_KEY, "saturation", "regional_event", "evaluated AS fleet_evaluated"
    )
    return join_lookup(df, lookup_df, FLEET_KEY)


def most_saturated(fleets_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each period's most saturated fleet among those that meet the minimum size.

    Ties are broken by highest alert count.
    """
    eligible_df = fleets_df.filter(f"evaluated >= {rules.regional_fleet}")
    return get_first_per_group(
        eligible_df, ["period"], [F.desc("saturation"), F.desc("alerts"), "utility_id"]
    )


def absent_utilities(absences_df: DataFrame, utilities_df: DataFrame) -> DataFrame:
    """Rank each period's utilities with a failed submission by missing unit count, descending.

    ``absences_df`` may contain only absent units or all detections.
    """
    counts_df = (
        absences_df.filter("absence_reason = 'utility_absent'")
        .groupBy(*FLEET_KEY)
        .agg(F.expr("count(*) AS units"))
    )
    ranked_df = rank_rows(counts_df, ["period"], ["-units", "utility_id"])
    return with_utility(ranked_df, utilities_df).selectExpr(
        *FLEET_KEY, "utility_code", "units", "last_submission", "int(place) AS place"
    )


def group_absences(absences_df: DataFrame, utilities_df: DataFrame) -> DataFrame:
    """Group missing units by period, utility and reason, ranked largest first, and add a note."""
    groups_df = (
        absences_df.filter("absence_reason IS NOT NULL")
        .groupBy(*FLEET_KEY, "absence_reason")
        .agg(
            F.expr("count(*) AS units"),
            F.expr("sort_array(collect_list(unit_id)) AS unit_ids"),
            F.expr("min(unit_id) AS first_unit"),
            F.expr("min_by(last_seen, unit_id) AS last_seen"),
        )
    )
    ranked_df = rank_rows(groups_df, ["period"], ["-units", "first_unit"])
    return with_absence_note(with_utility(ranked_df, utilities_df)).selectExpr(
        *FLEET_KEY, "absence_reason", "place", "units", "unit_ids", "since", "note"
    )


def with_absence_note(df: DataFrame) -> DataFrame:
    """Add ``since`` and a ``note`` that distinguishes missing data from a month with no outages."""
    since_expr = """
        CASE absence_reason WHEN 'utility_absent' THEN coalesce(last_submission, last_seen)
                            WHEN 'unit_retired' THEN last_seen END"""
    return df.withColumn("since", F.expr(since_expr)).withColumn(
        "note", _absence_note()
    )


def _absence_note() -> Column:
    reason = F.col("absence_reason")
    month = period_label("since")
    absent_template = "The utility has sent nothing since %s. Data is missing; there may have been outages."
    retired_template = (
        "The unit has no records since %s. Its code has probably been retired."
    )
    return (
        F.when(reason == "utility_absent", F.format_string(absent_template, month))
        .when(reason == "unit_retired", F.format_string(retired_template, month))
        .when(reason == "unit_isolated", "The unit had no outages in this period.")
    )
