"""Tests for column expressions on periods, timestamps, strings and small arrays."""

from datetime import datetime, timedelta

import pytest

from darkhours.errors import InvalidRequest
from darkhours.functions import periods, text, times
from darkhours.functions.arrays import sorted_quantile
from darkhours.sources.frames import create_local_df


def evaluate(spark, expression, data_type: str, *values) -> list:
    """Evaluate an expression for each value, bound to column ``x`` (``x`` and ``y`` for pairs)."""
    records = [
        dict(zip("xy", value if isinstance(value, tuple) else [value]))
        for value in values
    ]
    df = create_local_df(spark, records, f"x {data_type}, y {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_elapsed_minutes_rounds_half_away_from_zero(spark):
    start = datetime(2026, 1, 1)
    durations_seconds = [0, 29.999, 30, 89, 90, 150, -29.999, -30, -90]
    pairs = [
        (start, start + timedelta(seconds=duration)) for duration in durations_seconds
    ]
    minutes = evaluate(spark, times.elapsed_minutes("x", "y"), "timestamp_ntz", *pairs)
    assert minutes == [0, 0, 1, 1, 2, 3, 0, -1, -2]


@pytest.mark.parametrize("year", [1960, 2026])
def test_clock_minutes_counts_minute_boundaries(spark, year):
    start = datetime(year, 1, 1, 10, 0, 50)
    end = datetime(year, 1, 1, 10, 1, 10)
    pairs = [
        (start, end),
        (end, start),
        (start, start.replace(second=1)),
        (start, None),
    ]
    minutes = evaluate(spark, times.clock_minutes("x", "y"), "timestamp_ntz", *pairs)
    assert minutes == [1, -1, 0, None]


@pytest.mark.parametrize("length", [times.elapsed_minutes, times.clock_minutes])
def test_durations_ignore_daylight_saving(spark, length):
    dst_interval = (datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 2, 30))
    assert evaluate(spark, length("x", "y"), "timestamp_ntz", dst_interval) == [60]


def test_parse_timestamp_returns_null_for_invalid_or_malformed_input(spark):
    invalid_values = [
        "",
        "2026-02-30 08:15:00",
        "2026-04-11 24:00:00",
        "2026-4-1 08:15:00",
        "2026-04-11",
    ]
    invalid_values += [
        " 2024-02-29 08:15:00",
        "2024-02-29 08:15:00\n",
        "2024-02-29 08:15:00.5",
    ]
    parsed = evaluate(
        spark,
        times.parse_timestamp("x"),
        "string",
        "2024-02-29 08:15:00",
        *invalid_values,
    )
    assert parsed == [datetime(2024, 2, 29, 8, 15)] + [None] * len(invalid_values)


def test_period_arithmetic_handles_year_boundaries(spark):
    assert evaluate(spark, periods.months_apart("x", "y"), "int", (202601, 202512)) == [
        1
    ]
    assert evaluate(spark, periods.shift_period("x", -1), "int", 202601, 202612) == [
        202512,
        202611,
    ]
    assert evaluate(spark, periods.shift_period("x", 12), "int", 202512) == [202612]
    assert evaluate(spark, periods.period_label("x"), "int", 202607, None) == [
        "2026-07",
        None,
    ]
    assert periods.trailing_periods(202602, 3) == [202512, 202601, 202602]


def test_periods_are_parsed_strictly():
    assert periods.parse_period("2026-07") == periods.parse_period("202607") == 202607
    for invalid_period in ("2026-13", "2026-7", "July"):
        with pytest.raises(InvalidRequest):
            periods.parse_period(invalid_period)


def test_trim_spaces_strips_non_breaking_spaces_but_not_tabs(spark):
    names = ["\u00a0 a b\u3000", "\ta ", "a \n", "  ", None]
    trimmed = evaluate(spark, text.trim_spaces("x"), "string", *names)
    assert trimmed == ["a b", "\ta", "a \n", "", None]


def test_cause_variants_normalize_to_same_value(spark):
    decomposed = "rede própria\t; operação"
    variants = ["Rede própria - Operação", "REDE PROPRIA;OPERACAO", decomposed]
    normalized = evaluate(
        spark, text.normalize_cause("x"), "string", *variants, " a / b--c"
    )
    assert normalized == ["REDE PROPRIA|OPERACAO"] * 3 + [" A / B||C"]


def test_tax_ids_are_zero_padded_without_truncation(spark):
    padded = evaluate(spark, text.tax_id("x"), "bigint", 123, 10**15)
    assert padded == ["00000000000123", "1000000000000000"]


@pytest.mark.parametrize(
    ("fraction", "expected"), [(0.25, 3.75), (0.5, 6.5), (0.75, 9.25)]
)
def test_array_quantiles_interpolate(spark, fraction, expected):
    arrays = [[float(value) for value in range(1, 13)], [0.1], []]
    quantiles = evaluate(
        spark, sorted_quantile("x", fraction), "array<double>", *arrays
    )
    assert quantiles == [expected, 0.1, None]
