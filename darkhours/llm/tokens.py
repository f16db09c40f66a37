"""Encode texts as token ids using a public ``tokenizers`` vocabulary."""

import json
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from darkhours.llm.support.batches import (
    Words,
    to_byte_buffer,
    from_byte_buffer,
    apply_text_udf,
    iter_text_slices,
)

ID_BYTES = 4

# Tokenizer settings that drop whitespace, lowercase text, and split letters from punctuation.
# With these settings, a word's token ids do not depend on its context.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_SLICE_BYTES = 6 << 20
_WORD_CACHE_BYTES = 32 << 20
_WORD_BATCH_SIZE = 64


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Add ``ids``: the text's token ids followed by ``end_id``, packed as little-endian uint32.

    No other special tokens are added, and nothing is truncated. Null or empty text yields only
    ``end_id``. The tokenizer file is read on the driver and broadcast, so executors need no copy.
    All rows are preserved regardless of id. An existing ``ids`` column is replaced.
    """
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"), end_id)
    ids = apply_text_udf(docs.sparkSession, encoder.encode, "binary", _SLICE_BYTES)
    return docs.withColumn("ids", ids)


class Encoder:
    """Batch text encoder that encodes each distinct word only once if the tokenizer allows it.

    Each worker keeps a size-limited cache of encoded words. Caching does not affect the ids.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._is_wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as binary, terminated by the end id."""
        ids, offsets = (
            self._by_word(texts) if self._is_wordwise else self._by_text(texts)
        )
        # Arrow would otherwise retain freed pages, which count against executor memory.
        pa.default_memory_pool().release_unused()
        terminated_ids = np.insert(ids, offsets[1:], self._end_id).astype(
            "<u4", copy=False
        )
        return from_byte_buffer(
            terminated_ids, ID_BYTES * (offsets + np.arange(len(offsets)))
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            for chunk in iter_text_slices(texts)
        )
        id_lists = pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings], _ID_LIST_TYPE
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        ids_by_part = self._look_up(_split_trailing_punctuation(words.vocabulary))
        ids_by_code = pa.ListArray.from_arrays(
            ids_by_part.offsets.to_numpy()[::2], ids_by_part.values
        )
        id_lists = ids_by_code.take(words.codes)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[words.bounds]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        # The cache is the larger side, so build the hash table on the batch's distinct words.
        dict_indices = (
            pc.index_in(self._known_words, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )

        all_words = pa.concat_arrays([self._known_words, new_words])
        all_ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if all_words.nbytes + all_ids.nbytes <= _WORD_CACHE_BYTES:
            self._known_words, self._known_ids = all_words, all_ids
        return all_ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in space-joined batches, mapping tokens back to words by start offset."""
        word_strings = words.to_numpy(zero_copy_only=False)
        word_starts = np.cumulative_sum(
            pc.utf8_length(words).to_numpy() + 1, include_initial=True
        )
        ids, token_starts = array("I"), array("q")
        for batch_start in range(0, len(words), _WORD_BATCH_SIZE):
            line = " ".join(word_strings[batch_start : batch_start + _WORD_BATCH_SIZE])
            encoding = self._tokenizer.encode(line, add_special_tokens=False)
            line_start = int(word_starts[batch_start])
            ids.fromlist(encoding.ids)
            token_starts.fromlist([line_start + start for start, _ in encoding.offsets])
        offsets = np.searchsorted(token_starts, word_starts).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.uint32))


def _is_wordwise(config: dict) -> bool:
    normalizers = (config.get("normalizer") or {}).get("normalizers")
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        normalizers == _WORDWISE_NORMALIZERS
        and pre_tokenizers[:1] == [_WORDWISE_SPLIT]
        and all(token["special"] for token in config["added_tokens"])
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings, e.g. "Hello," into "hello" and ",".

    A word that does not match the plain-word pattern is returned unchanged, followed by "".
    """
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    trimmed_words = pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), words)
    data, offsets = to_byte_buffer(pc.if_else(is_plain, pc.ascii_lower(words), words))
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(trimmed_words).to_numpy()
    return from_byte_buffer(data, split_offsets).cast(pa.string())
