"""Tests for lossless CSV and JSON round trips."""

import csv
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from darkhours.sources.exports import read_csv, write_csv, write_documents
from darkhours.sources.frames import create_local_df
from tests.builders import collect_sorted_tuples

SCHEMA = "id int, first string, moment timestamp_ntz, last string"
SAMPLE_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 1)

# Synthetic strings that exercise edge cases in CSV writing and parsing.
EDGE_CASE_STRINGS = [None, "", " ", "NULL", "\\N", '""', '"', "\\", '\\"', ",", "#x"]
EDGE_CASE_STRINGS += ["\n", "\r", "a\r\nb\r", "\0", '"\0']
EDGE_CASE_STRINGS += [" 007 ", "\ufeffação", "x" * 100_000]
TEXTS_STRATEGY = st.lists(
    st.none() | st.text('a ,"\\\r\n\t\0N#é') | st.text(), min_size=50, max_size=200
)


def make_export_df(spark, texts):
    records = [
        {"id": i, "first": text, "moment": SAMPLE_TIMESTAMP, "last": text}
        for i, text in enumerate(texts)
    ]
    return create_local_df(spark, records, SCHEMA)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS_STRATEGY)
@example(texts=EDGE_CASE_STRINGS)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    df = make_export_df(spark, texts)
    write_csv(df, path)
    assert collect_sorted_tuples(
        read_csv(spark, path, SCHEMA)
    ) == collect_sorted_tuples(df)


def test_csv_is_readable_by_a_standard_parser(spark, tmp_path):
    texts = ["", 'a "b", c\\', "two\nlines", "a\rb"]
    write_csv(make_export_df(spark, texts).coalesce(1), str(tmp_path / "out"))
    with next(tmp_path.glob("out/*.csv")).open(newline="", encoding="utf-8") as file:
        parsed_rows = list(csv.reader(file))
    timestamp = "2026-03-08 02:30:00.000001"
    assert parsed_rows == [
        [str(i), text, timestamp, text] for i, text in enumerate(texts)
    ]


def test_json_round_trip_preserves_strings(spark, tmp_path):
    df = make_export_df(spark, EDGE_CASE_STRINGS).selectExpr(
        "id", "array(struct(first, id / 7)) AS nested"
    )
    assert collect_sorted_tuples(
        write_documents(df, str(tmp_path / "out"))
    ) == collect_sorted_tuples(df)


@pytest.mark.parametrize("write", [write_csv, write_documents])
def test_export_does_not_overwrite_existing_path(spark, tmp_path, write):
    (tmp_path / "precious").touch()
    with pytest.raises(AnalysisException):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").exists()
