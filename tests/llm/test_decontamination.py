"""Tests for positional-index phrase search against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from darkhours.llm.decontamination import drop_contaminated, find_contamination
from darkhours.llm.postings import PositionalIndex
from darkhours.llm.support.tables import BROADCAST_SETTING
from darkhours.sources.scratch import materialize
from tests.llm.corpus import (
    bag,
    documents,
    table,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.plans import executed_plan, measure_shuffle_bytes

BENCHMARK_ITEM = " ".join(f"w{n}" for n in range(13))


def benchmark(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def words_of(text: str) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def reference_overlap(text: str, items: list[str], window: int) -> tuple:
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in enumerate(map(words_of, items)):
        size = min(window, len(item))
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1) if item]
        for i in range(len(words)):
            if words[i : i + size] in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(("large_joins", "stop_words"), [(False, 40), (True, 3)])
def test_overlap_matches_sliding_window_reference(
    spark, request, monkeypatch, large_joins, stop_words
):
    monkeypatch.setattr("darkhours.llm.postings.STOP_WORDS", stop_words)
    if large_joins:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(22)

    def make_text(count: int) -> str:
        words = rng.choices(["a", "A", "b", "é", "É", "7", "x😀", "c d"], k=count)
        return "".join(word + rng.choice([" ", "_", ",\n", "`", "{"]) for word in words)

    items = [make_text(count) for count in (0, 3, 4, 5, 6, 12, 20)] + [
        "never seen",
        "a a a a a a a",
    ]
    texts = [
        make_text(rng.randint(0, 150)) + rng.choice(items)[2:] + make_text(3)
        for _ in range(120)
    ]
    report_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items)), window=5
    )
    rows = sorted(
        report_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect()
    )
    assert [row[1:] for row in rows] == [
        reference_overlap(text, items, 5) for text in texts
    ]
    assert {row.contaminated for row in rows} == {True, False}


def test_contamination_threshold_boundary_and_long_document(spark):
    texts = ["x " * padding + BENCHMARK_ITEM for padding in (247, 248, 300_000)] + [
        BENCHMARK_ITEM.replace("w6", "y")
    ]
    report_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert sorted(report_df.select("doc_id", "hits", "contaminated").collect()) == [
        (0, [(247, 260)], True),
        (1, [(248, 261)], False),
        (2, [(300_000, 300_013)], False),
        (3, [], False),
    ]


def test_slop_matches_phrases_with_gaps_or_reordered_terms(spark):
    texts = ["rare b c d", "rare b x c d", "rare c b d", "rare b x x c d", "b c d"]
    index = PositionalIndex.build(documents(spark, enumerate(texts)))
    phrases_df = table(
        spark, [(1, ["rare", "b", "c", "d"])], "phrase_id bigint, terms array<string>"
    )
    for slop, expected in enumerate([[0], [0, 1, 2], [0, 1, 2, 3]]):
        matches_df = index.search(phrases_df, slop).join(index.documents(), "doc")
        assert bag(matches_df, "doc_id", "start") == Counter(
            (doc_id, 0) for doc_id in expected
        )
        assert not uses_python_udf(matches_df)


def test_shuffle_join_does_not_shuffle_frequent_terms(
    spark, no_broadcasts, monkeypatch
):
    rare_terms = [f"r{n}" for n in range(20)]
    texts = [" ".join([*rare_terms, "the"]), *["the " * 10_000] * 30]
    index = PositionalIndex.build(documents(spark, enumerate(texts)))
    phrase_rows = enumerate([*pair, "the"] for pair in product(rare_terms, rare_terms))
    phrases_df = table(spark, phrase_rows, "phrase_id bigint, terms array<string>")
    shuffle_bytes = []

    def materialize_spy(rows, label):
        shuffle_bytes.append(measure_shuffle_bytes(rows))
        return materialize(rows, label)

    spark.conf.set(BROADCAST_SETTING, "100")
    monkeypatch.setattr("darkhours.llm.postings.materialize", materialize_spy)
    assert bag(index.search(phrases_df), "phrase_id", "start") == {
        (18 * len(rare_terms) + 19, 18): 1
    }
    assert sum(shuffle_bytes) < 300_000


def test_stop_words_are_read_only_to_confirm_candidates(spark, monkeypatch):
    items = ["the a of the b the", "of the c of the", "the of d e of"]
    texts = [
        *items,
        "the a the the b the",
        "of the c of",
        f"x {items[1]} {items[2]} the",
    ]
    partition_filters = {}

    def materialize_spy(rows, label, *partition_by):
        partition_filters[label] = set(
            re.findall(r"PartitionFilters: .*= (\w+)", executed_plan(rows))
        )
        return materialize(rows, label, *partition_by)

    monkeypatch.setattr("darkhours.llm.postings.STOP_WORDS", 2)
    monkeypatch.setattr("darkhours.llm.postings.materialize", materialize_spy)
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    report_df = find_contamination(docs_df, benchmark_df, window=5)
    rows = sorted(
        report_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect()
    )
    assert [row[1:] for row in rows] == [
        reference_overlap(text, items, 5) for text in texts
    ]
    assert (
        partition_filters["phrase-plans"]
        == partition_filters["rare-postings"]
        == {"other"}
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, BENCHMARK_ITEM),
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (3, "clean"),
        (4, "unnamed"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "item_id", "hits")
    benchmark_df = with_conflicting_columns(
        benchmark(
            spark,
            [(7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM), (8, None), (None, "unnamed")],
        )
    )
    report_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id", "n_hit", "size(item_ids)"
    )
    assert Counter(map(tuple, report_df.collect())) == Counter(
        [
            (None, 13, 1),
            (1, 0, 0),
            (2, 0, 0),
            (3, 13, 1),
            (3, 13, 1),
            (3, 0, 0),
            (4, 1, 0),
        ]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert bag(clean_df, "doc_id", "text") == Counter(
        [(1, None), (2, ""), (3, "clean")]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    report_df = find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert bag(report_df, "n_words", "n_hit", "contaminated") == {(13, 0, False): 1}
