"""Tests for each corpus pipeline stage, using synthetic low-quality and duplicate documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from darkhours.sources.scratch import materialize
from tests.llm.corpus import bag, random_text, table, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

RNG = random.Random(23)
CLEAN_DOCS = {n: random_text(RNG, 150) for n in range(40)}
LOW_QUALITY_DOCS = {n: random_text(RNG, 80).replace(" ", " | ") for n in range(40, 60)}
FOOTER = random_text(RNG, 60)
ITEM = random_text(RNG, 30)
LINES = [random_text(RNG, 40) for _ in range(8)]
EDITED_LINES = [
    f"{line} edited" if n % 3 == 0 else line for n, line in enumerate(LINES)
]
INJECTED_DOCS = {
    100: CLEAN_DOCS[0],
    101: f"{CLEAN_DOCS[1]} {random_text(RNG, 4)}",
    102: f"{random_text(RNG, 100)} {ITEM}",
    103: f"{random_text(RNG, 100)}\n{FOOTER}",
    104: f"{random_text(RNG, 100)}\n{FOOTER}x",
    105: None,
    106: "",
    107: "\n".join(LINES),
    108: "\n".join(EDITED_LINES),
    None: random_text(RNG, 100),
}


def corpus(spark, texts):
    rows = [
        (n, text, None, "web", None if text is None else len(text)) for n, text in texts
    ]
    return table(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | LOW_QUALITY_DOCS]
    tables = {
        "documents": corpus(
            spark,
            [
                *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
                (2, CLEAN_DOCS[2]),
            ],
        ),
        "labels": table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": table(spark, [(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_expected_documents(spark, folder):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet"), "n_lines", "quality"
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, folder), name)
        assert filtered.dtypes == docs.dtypes
        dropped_ids[name] = sorted(
            n for (n,) in (bag(docs, "doc_id") - bag(filtered, "doc_id")).elements()
        )
        docs = filtered
    assert dropped_ids == {
        "quality": [*LOW_QUALITY_DOCS, 105, 106],
        "line_dedup": [100],
        "near_duplicates": [2, 101, 108],
        "decontamination": [102],
    }
    texts = (
        CLEAN_DOCS
        | {n: INJECTED_DOCS[n] for n in (103, 107, None)}
        | {104: INJECTED_DOCS[104].split("\n")[0]}
    )
    expected = {(n, text, len(text), "mine"): 1 for n, text in texts.items()}
    assert bag(docs, "doc_id", "text", "n_chars", "n_lines") == expected
    assert bag(corpus_pipeline.pack_sequences(spark, docs, folder), "doc_id") == bag(
        docs, "doc_id"
    )


def test_end_to_end_run_packs_retained_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == {*CLEAN_DOCS, 103, 104, 107, None}
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


LONG_TEXT = random_text(RNG, 60_000)

# Ids 107 and 108 are near-duplicates in the `folder` fixture, but have unrelated texts here.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    (4, f"{LONG_TEXT}x"),
    (5, CLEAN_DOCS[5]),
    (5, CLEAN_DOCS[5]),
    (6, CLEAN_DOCS[5]),
    (None, CLEAN_DOCS[6]),
    (107, CLEAN_DOCS[7]),
    (108, CLEAN_DOCS[8]),
]


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("quality", [1, 2]),
        ("line_dedup", [4, 6]),
        ("near_duplicates", [4, 5, 6]),
        ("decontamination", []),
    ],
)
def test_filter_stage_handles_edge_case_rows_in_isolation(spark, folder, name, lost):
    docs = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS), "lines", "kept", "component_id"
    )
    output_rows = bag(dict(corpus_pipeline.STAGES)[name](spark, docs, folder))
    assert not output_rows - bag(docs)
    assert sorted(row[0] for row in (bag(docs) - output_rows).elements()) == lost


def test_packing_stage_handles_edge_case_rows_in_isolation(spark, folder):
    docs = with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        n for n, _ in EDGE_CASE_ROWS
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )
    lengths = {piece.doc_id: piece.length for piece in first_pieces}
    assert [lengths[n] for n in (1, 2, 3)] == [1, 1, 4096]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_produces_empty_output(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, corpus(spark, []), folder).collect()
        == []
    )
