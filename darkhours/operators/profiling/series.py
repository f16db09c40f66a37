"""Profile outage durations and monthly time series from raw, uncleaned rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.periods import calendar_month, period_from_timestamp
from darkhours.functions.times import clock_minutes
from darkhours.operators.statistics import most_frequent, aggregate_with_quantiles
from darkhours.rules import DEFAULT_RULES, Rules
from darkhours.sources.scratch import materialize

_MINUTES_PER_DAY = 1440


def duration_profile(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a one-row summary of outage durations, including invalid and extreme values.

    Durations are whole minutes, so the rows are first aggregated into a histogram. Its size depends
    on the range of durations rather than the row count, and its quantiles are exact.
    """
    histogram_df = rows.groupBy(clock_minutes().alias("minutes")).agg(
        F.expr("count(*) AS outages"), F.expr("count_if(ended_at IS NULL) AS unended")
    )
    conditions = {
        "dated": "minutes IS NOT NULL",
        "negative": "minutes < 0",
        "zero": "minutes = 0",
        "over_day": f"minutes > {_MINUTES_PER_DAY}",
        "over_week": f"minutes > {rules.long_outage_minutes}",
    }
    return histogram_df.selectExpr(
        "coalesce(sum(unended), 0) AS without_end",
        *(
            f"coalesce(sum(IF({condition}, outages, 0)), 0) AS {name}"
            for name, condition in conditions.items()
        ),
        "percentile(minutes, 0.5, outages) AS median_minutes",
        "percentile(minutes, 0.95, outages) AS p95_minutes",
        "max(minutes) AS max_minutes",
    )


def build_raw_series(rows: DataFrame) -> DataFrame:
    """Compute events, customer-hours, customer count and DEC per unit and start month.

    Outages that end before they start are excluded. The result is materialized.
    """
    totals_df = (
        rows.filter("ended_at >= started_at")
        .withColumns(
            {
                "start_month": period_from_timestamp("started_at"),
                "minutes": clock_minutes(),
            }
        )
        .groupBy("unit_id", "start_month", "active")
        .agg(F.expr("count(*) AS outages"), F.expr("sum(affected * minutes) AS impact"))
    )
    series_df = totals_df.groupBy("unit_id", "start_month").agg(
        F.expr("sum(outages) AS events"),
        F.expr("sum(impact) / 60 AS customer_hours"),
        most_frequent("active", "outages").alias("active"),
    )
    return materialize(
        series_df.withColumn("dec", F.try_divide("customer_hours", "active")), "series"
    )


def profile_months(series_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the unit count, medians and coverage per group and start month.

    Coverage is the unit count as a percentage of the largest unit count in the result.
    """
    monthly_df = aggregate_with_quantiles(
        series_df,
        [*group_cols, "start_month"],
        {"median_events": ("events", 0.5), "median_dec": ("dec", 0.5)},
        F.expr("count(*) AS units"),
    )
    return monthly_df.selectExpr(
        "*", "100 * units / max(units) OVER () AS coverage_pct"
    )


def compute_dec_quantiles(series_df: DataFrame) -> DataFrame:
    """Return a one-row summary of the DEC distribution over unit-months that have customers."""
    quantiles = {f"p{percent}_dec": ("dec", percent / 100) for percent in (50, 90, 99)}
    aggregates = [F.expr("count(*) AS unit_months"), F.expr("max(dec) AS max_dec")]
    stats_df = aggregate_with_quantiles(
        series_df.filter("active > 0"), [], quantiles, *aggregates
    )
    return stats_df.select("unit_months", *quantiles, "max_dec")


def compute_median_ratio(
    old_df: DataFrame, new_df: DataFrame, months: Collection[int]
) -> DataFrame:
    """Return one row of median new-to-old ratios, joining by unit and calendar month in ``months``.

    Ratios near 1 mean the two layouts count outages consistently and can share one history.
    """

    def select_measures(series_df: DataFrame, alias: str) -> DataFrame:
        monthly_df = series_df.withColumn("month", calendar_month("start_month"))
        measures = F.struct("events", "customer_hours").alias(alias)
        return monthly_df.filter(F.col("month").isin(*months)).select(
            "unit_id", "month", measures
        )

    joined_df = select_measures(old_df, "old").join(
        select_measures(new_df, "new"), ["unit_id", "month"]
    )
    ratios_df = joined_df.selectExpr(
        "new.events / old.events AS events",
        "try_divide(new.customer_hours, old.customer_hours) AS hours",
    )
    medians = {"events_ratio": ("events", 0.5), "hours_ratio": ("hours", 0.5)}
    return aggregate_with_quantiles(ratios_df, [], medians, F.expr("count(*) AS pairs"))
