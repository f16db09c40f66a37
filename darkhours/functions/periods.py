"""Arithmetic on monthly reporting periods, encoded as ``yyyymm`` integers."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from darkhours.errors import InvalidRequest


def period_from_timestamp(timestamp_col: str) -> Column:
    """Return the period containing a timestamp."""
    return F.expr(f"year({timestamp_col}) * 100 + month({timestamp_col})")


def period_from_year_month(year_col: str, month_col: str) -> Column:
    """Return the period for a year and month, or null unless both are in range."""
    in_range = f"{year_col} BETWEEN 1 AND 9999 AND {month_col} BETWEEN 1 AND 12"
    return F.expr(f"CASE WHEN {in_range} THEN int({year_col} * 100 + {month_col}) END")


def calendar_month(period: str) -> Column:
    """Extract the month (1 to 12) from a period."""
    return F.expr(f"{period} % 100")


def calendar_year(period: str) -> Column:
    """Extract the year from a period."""
    return F.expr(f"int({period} div 100)")


def _month_index_sql(period: str) -> str:
    return f"({period} div 100 * 12 + {period} % 100 - 1)"


def month_index(period: str) -> Column:
    """Return a month index in which consecutive periods differ by 1, even across year boundaries."""
    return F.expr(_month_index_sql(period))


def months_apart(end_period: str, start_period: str) -> Column:
    """Return the number of calendar months between two periods, e.g. 1 from 202512 to 202601."""
    return F.expr(f"{_month_index_sql(end_period)} - {_month_index_sql(start_period)}")


def shift_period(period: str, months: int) -> Column:
    """Shift a period forward by ``months`` calendar months, or backward if negative."""
    shifted_index = f"({_month_index_sql(period)} + {months})"
    return F.expr(f"int({shifted_index} div 12 * 100 + {shifted_index} % 12 + 1)")


def period_label(period: str) -> Column:
    """Format a period as a string such as ``2026-07``, preserving nulls."""
    label = f"format_string('%04d-%02d', {period} div 100, {period} % 100)"
    return F.expr(f"CASE WHEN {period} IS NOT NULL THEN {label} END")


def period_array(periods: Iterable[int]) -> Column:
    """Return an array literal of the distinct periods, oldest first."""
    periods_sql = ", ".join(str(int(period)) for period in sorted(set(periods)))
    return F.expr(f"CAST(array({periods_sql}) AS array<int>)")


def in_periods(period: str, periods: Iterable[int]) -> Column:
    """Build an ``IN`` predicate on the given periods that allows partition and row group pruning."""
    periods_sql = ", ".join(str(int(value)) for value in sorted(periods))
    return F.expr(f"{period} IN ({periods_sql})" if periods_sql else "false")


def lookup_by_period(values_by_period: Mapping[int, int]) -> Column:
    """Look up the row's ``period`` in a small mapping, returning null if it is missing."""
    entries_sql = ", ".join(
        f"{int(period)}, {int(value)}" for period, value in values_by_period.items()
    )
    return F.expr(f"map({entries_sql})[period]" if entries_sql else "int(NULL)")


def parse_period(text: str) -> int:
    """Parse a period from a string such as ``2026-07`` or ``202607``."""
    match = re.fullmatch(r"(\d{4})-?(0[1-9]|1[0-2])", text)
    if not match:
        raise InvalidRequest(f"{text!r} is not a month written as YYYY-MM")
    return int(match[1]) * 100 + int(match[2])


def trailing_periods(period: int, months: int) -> list[int]:
    """Return the ``months`` consecutive periods ending with ``period``, oldest first."""
    end_index = period // 100 * 12 + period % 100 - 1
    return [
        index // 12 * 100 + index % 12 + 1
        for index in range(end_index - months + 1, end_index + 1)
    ]
