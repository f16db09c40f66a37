"""Find each utility's monthly peak of concurrently affected customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.periods import period_from_timestamp
from darkhours.operators.numbering import get_first_per_group
from darkhours.operators.skew import join_lookup
from darkhours.sources.scratch import materialize

_UTILITY_DAY_KEY = ["utility_id", "day"]
_PEAK_COLUMNS = ["utility_id", "start_month", "peak_affected", "peak_at"]


def compute_monthly_peaks(facts: DataFrame) -> DataFrame:
    """Return the peak per utility and start month, with open outage and unit counts at that time.

    An outage is open during ``[started_at, ended_at)``, including across month boundaries.
    Zero-duration outages are ignored. The peak is the maximum sum of ``affected`` over open
    outages, evaluated at each outage start. Ties are broken by earliest timestamp.
    """
    outages = facts.filter("ended_at > started_at")
    peaks = materialize(_find_peak_times(outages), "peaks")
    # A utility has one peak per month, so the array size is bounded by the number of months.
    peaks_by_utility = peaks.groupBy("utility_id").agg(
        F.collect_list(F.struct(*_PEAK_COLUMNS[1:])).alias("peaks")
    )
    overlapping_peaks_sql = (
        "filter(peaks, peak -> started_at <= peak.peak_at AND peak.peak_at < ended_at)"
    )
    outages_at_peak = join_lookup(outages, peaks_by_utility, ["utility_id"]).selectExpr(
        "utility_id", "unit_id", f"inline({overlapping_peaks_sql})"
    )
    unit_counts = outages_at_peak.groupBy(*_PEAK_COLUMNS, "unit_id").count()
    return unit_counts.groupBy(*_PEAK_COLUMNS).agg(
        F.expr("sum(count) AS open_facts"), F.expr("count(*) AS open_units")
    )


def _find_peak_times(outages: DataFrame) -> DataFrame:
    """Find peaks with a sweep line per utility and day, spreading large utilities across tasks.

    Outages carried over from earlier days add a constant offset to a day, so it is applied afterwards.
    """
    endpoints_sql = "stack(2, started_at, affected, true, ended_at, -affected, false)"
    deltas = outages.selectExpr(
        "utility_id", f"{endpoints_sql} AS (moment, step, starts)"
    )
    net_deltas = deltas.groupBy("utility_id", "moment").agg(
        F.expr("sum(step) AS step"), F.expr("bool_or(starts) AS starts")
    )
    running_total_sql = "sum(step) OVER (PARTITION BY utility_id, day ORDER BY moment)"
    daily_stats = (
        net_deltas.withColumn("day", F.to_date("moment"))
        .withColumn("fall", -F.expr(running_total_sql))
        .groupBy(*_UTILITY_DAY_KEY)
        .agg(
            F.expr("sum(step) AS step"),
            F.expr("min(IF(starts, struct(fall, moment), NULL)) AS best"),
        )
    )
    carryover_sql = "sum(step) OVER (PARTITION BY utility_id ORDER BY day) - step"
    daily_peaks = daily_stats.select(
        "utility_id",
        period_from_timestamp("day").alias("start_month"),
        F.expr(f"{carryover_sql} - best.fall AS peak_affected"),
        F.expr("best.moment AS peak_at"),
    )
    highest_first = [F.desc("peak_affected"), "peak_at"]
    return get_first_per_group(
        daily_peaks.filter("peak_at IS NOT NULL"), _PEAK_COLUMNS[:2], highest_first
    )
