"""Measure monthly data completeness, overall and per utility."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.functions.periods import lookup_by_period, in_periods, period_array
from darkhours.rules import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class Calendar:
    """The periods that have data, oldest first: twelve entries a year, regardless of data volume.

    ``units`` holds the row count per period. ``covered`` periods meet the coverage threshold, and
    ``detectable`` periods have enough prior periods for a baseline.
    """

    units: Mapping[int, int]
    covered: tuple[int, ...]
    detectable: tuple[int, ...]

    @classmethod
    def of(cls, unit_months: DataFrame, rules: Rules = DEFAULT_RULES) -> "Calendar":
        """Build a calendar from any table with one row per unit and period."""
        unit_counts = dict(sorted(unit_months.groupBy("period").count().collect()))
        min_units = rules.min_period_coverage * max(unit_counts.values(), default=0)
        return cls(
            units=unit_counts,
            covered=tuple(
                period for period, count in unit_counts.items() if count >= min_units
            ),
            detectable=tuple(unit_counts)[rules.min_baseline_points :],
        )

    @property
    def periods(self) -> tuple[int, ...]:
        """All periods, oldest first."""
        return tuple(self.units)

    @property
    def unit_months(self) -> int:
        """The total row count across all periods."""
        return sum(self.units.values())

    @property
    def most_units(self) -> int:
        """The row count of the largest period."""
        return max(self.units.values(), default=0)

    def detectable_in(self, year: int | None) -> tuple[int, ...]:
        """Return the detectable periods in ``year``, or in all years if it is None."""
        return tuple(
            period for period in self.detectable if year in (None, period // 100)
        )


def period_coverage(indicators: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each period's coverage relative to the largest, unusable rows and history length."""
    prior_period_counts = {
        period: position for position, period in enumerate(calendar.periods)
    }
    return indicators.groupBy("period").agg(
        F.expr("count(*) AS units"),
        F.expr("count(DISTINCT utility_id) AS utilities"),
        F.expr(f"count(*) / {calendar.most_units} AS coverage"),
        in_periods("period", calendar.covered).alias("period_covered"),
        F.expr("count_if(active_outlier) AS outlier_units"),
        F.expr("count_if(dec_approx IS NULL) AS units_without_dec"),
        lookup_by_period(prior_period_counts).alias("earlier_periods"),
        in_periods("period", calendar.detectable).alias("detectable"),
    )


def submission_failures(
    unit_months: DataFrame, periods: Iterable[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag incomplete submissions per utility for each of ``periods`` since it first reported.

    A submission has ``failed`` if it contains too small a share of ``typical_units``, the median
    over the months in which the utility submitted data. A missing submission counts as zero units.
    """
    submissions = unit_months.groupBy("utility_id", "period").agg(
        F.expr("count(*) AS units")
    )
    utility_stats = submissions.groupBy("utility_id").agg(
        F.expr("min(period) AS first_period"),
        F.expr("median(units) AS typical_units"),
        F.expr("map_from_entries(collect_list(struct(period, units))) AS units_in"),
    )
    return (
        utility_stats.withColumn("period", F.explode(period_array(periods)))
        .filter("period >= first_period")
        .withColumn("units", F.expr("coalesce(units_in[period], 0)"))
        .selectExpr("utility_id", "period", "units", "typical_units")
        .withColumn(
            "failed", F.expr(f"units < {rules.min_utility_coverage} * typical_units")
        )
    )
