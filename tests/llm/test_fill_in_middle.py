"""Tests for fill-in-the-middle: comparison with a string-slicing reference, and round trips."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from darkhours.errors import InvalidRequest
from darkhours.llm.code_points import CodePointIndex
from darkhours.llm.fill_in_middle import (
    Sentinels,
    fill_in_middle,
    restore_original_text,
)
from darkhours.llm.support.batches import to_byte_buffer
from tests.llm.corpus import bag, documents, table, with_conflicting_columns


def reference_infill(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(token in text for token in ("<P>", "<S>", "<M>"))
        or draws[2] % 100 >= 90
    ):
        return len(text), "plain", None, None, text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    if draws[3] % 100 < 20:
        return len(text), "spm", start, end - start, suffix + prefix + middle
    return len(text), "psm", start, end - start, prefix + suffix + middle


def is_restored(sentinels: Sentinels = Sentinels()):
    restored_text = restore_original_text(
        F.col("infill.output"), F.col("infill.form"), sentinels
    )
    return restored_text.eqNullSafe(F.coalesce("text", F.lit("")))


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=8))
def test_rank_and_select_match_utf8_offsets(texts):
    index = CodePointIndex(*to_byte_buffer(pa.array(texts)))
    joined = "".join(texts)
    offsets = [len(joined[:count].encode()) for count in range(len(joined) + 1)]
    assert index.select(np.arange(len(offsets))).tolist() == offsets
    assert index.rank(np.array(offsets)).tolist() == list(range(len(offsets)))


def test_edge_cases_match_reference_and_round_trip(spark):
    rng = random.Random(11)
    rows = [
        (n, "".join(rng.choices("aé€😀́<>PSM\n\0", k=n % 40))) for n in range(-50, 600)
    ]
    rows += [
        (None, "no id"),
        (1, None),
        (2, "a <M> b"),
        (3, "é😀 long " * 400_000),
        rows[9],
    ]
    result_df = fill_in_middle(
        with_conflicting_columns(documents(spark, rows), "infill", "form", "output")
    )
    actual = bag(result_df, "doc_id", "infill.*")
    assert actual == Counter(
        (doc_id, *reference_infill(doc_id, text)) for doc_id, text in rows
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in actual)
    assert bag(result_df.select(is_restored().alias("same"), "form")) == {
        (True, "mine"): len(rows)
    }


def test_round_trip_with_custom_settings(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "«é»")
    docs_df = documents(spark, [(n, "<|fim_ <P> «é " * n) for n in range(1, 60)])
    result_df = fill_in_middle(
        docs_df, 7, percent=100, suffix_first_percent=100, sentinels=sentinels
    )
    assert bag(
        result_df.select(is_restored(sentinels).alias("same"), "infill.form")
    ) == {(True, "spm"): 59}


def test_invalid_utf8_does_not_affect_adjacent_rows(spark):
    # The leading continuation bytes are deliberately invalid UTF-8.
    rows = [(n, data) for n in range(30) for data in (b"abc", b"\x80\x80x")]
    docs_df = table(spark, rows, "doc_id bigint, data binary").selectExpr(
        "*", "string(data) AS text"
    )
    result_df = fill_in_middle(docs_df).select(is_restored().alias("same"), "infill.n")
    assert bag(result_df) == {(True, 3): 30, (True, 2): 30}


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("<a>", "<<a>>", "c"), ("|p|", "s", "m")]
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(InvalidRequest):
        Sentinels(*marks)
