"""Tests for token ids against the tokenizer, and for packing via round trips and linear search."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from darkhours.llm.packing import (
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from darkhours.llm.tokens import Encoder, tokenize
from tests.llm.corpus import documents, random_text, with_conflicting_columns

END = 2


def ids_of(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()


def reference_token_ids(path, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, END] for encoding in encodings]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(tokenizer_dir, name):
    rng = random.Random(14)
    parts = [
        "Hello",
        "WORLD",
        "it",
        "'s",
        "'",
        ".",
        ",",
        "?!",
        "É",
        "ß",
        "İ",
        "Σ",
        "J",
        "42",
        "😀",
    ]
    parts += [
        " ",
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\u0085",
        "\u00a0",
        "\u2003",
        "\u200b",
    ]
    parts += ["\u0301", "\u030c", "한", "\u1161", "<|endoftext|>", "<|ENDOFTEXT|>"]
    encoder = Encoder((tokenizer_dir / name).read_text("utf-8"), END)
    for size in (400, 1, 400):
        texts = [
            "",
            *(
                "".join(rng.choices(parts, k=rng.randint(0, 30)))
                for _ in range(size - 1)
            ),
        ]
        actual = list(map(ids_of, encoder.encode(pa.array(texts)).to_pylist()))
        assert actual == reference_token_ids(tokenizer_dir / name, texts)


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 40))
def test_best_fit_matches_linear_search(data, window):
    lengths = data.draw(st.lists(st.integers(1, window), max_size=80))
    used_tokens = []
    for length, (sequence_id, offset) in zip(
        lengths, best_fit(lengths, window), strict=True
    ):
        assert offset == max(
            (used for used in used_tokens if used + length <= window), default=0
        )
        if offset == 0:
            used_tokens.append(0)
        assert used_tokens[sequence_id] == offset
        used_tokens[sequence_id] += length


def test_best_fit_rejects_piece_longer_than_window():
    with pytest.raises(ValueError, match="window"):
        list(best_fit([9], 8))


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_dir):
    rng = random.Random(15)
    window = 100
    path = tokenizer_dir / "word_bpe_49k.json"
    texts = [random_text(rng, rng.randint(0, 90)) for _ in range(400)] + [
        random_text(rng, 30_000)
    ]
    tokenized = tokenize(documents(spark, enumerate(texts)), str(path), END)
    packed = pack_pieces(split_into_pieces(tokenized, window), window, shard_pieces=500)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, window).collect()
    }

    reconstructed = [[] for _ in texts]
    for piece in sorted(packed.collect()):
        assert piece.start == len(reconstructed[piece.doc_id])
        assert piece.length == min(window, piece.doc_tokens - piece.start)
        ids = ids_of(sequences[piece.sequence_id].ids)
        reconstructed[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    assert reconstructed == reference_token_ids(path, texts)
    total_tokens = sum(map(len, reconstructed))
    assert sum(row.n_tokens for row in sequences.values()) == total_tokens
    assert total_tokens / (window * len(sequences)) > 0.98


@pytest.mark.parametrize(("words", "stored"), [(3, 4), (4, 16), (15, 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer_dir, words, stored
):
    docs = documents(spark, [(1, "a " * words)])
    pieces = split_into_pieces(
        tokenize(docs, str(tokenizer_dir / "word_bpe_49k.json"), END), 16
    )
    (sequence,) = assemble_sequences(pack_pieces(pieces, 16), 16, pad_id=7).collect()
    assert ids_of(sequence.ids)[words:] == [END] + [7] * (stored - words - 1)


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer_dir):
    def pack_rows(rows):
        docs = with_conflicting_columns(documents(spark, rows), "ids")
        pieces = split_into_pieces(
            tokenize(docs, str(tokenizer_dir / "word_bpe_49k.json"), END), 16
        )
        return pack_pieces(
            with_conflicting_columns(pieces, "sequence_id"), 16
        ).collect()

    pieces = pack_rows([(None, "a b c"), (2, ""), (1, None), (3, "a"), (3, "a")])
    assert Counter((row.doc_id, row.length, row.offset) for row in pieces) == Counter(
        [(None, 4, 0), (3, 2, 4), (3, 2, 6), (1, 1, 8), (2, 1, 9)]
    )
    assert {(row.sequence_id, row.n, row.shard) for row in pieces} == {
        (0, "mine", "mine")
    }
    assert pack_rows([]) == []
