"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts. A text is assigned the language whose static
tree encodes it in the fewest bits. The coder is PPM with escape method C and exclusion (Moffat 1990).

A tree node is packed into one integer: a leading 1, the context bytes, then the next byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.errors import InvalidRequest
from darkhours.llm.support.batches import (
    SLICE_BYTES,
    to_byte_buffer,
    apply_text_udf,
    iter_text_slices,
)
from darkhours.llm.support.examples import sample_examples, text_key
from darkhours.llm.support.tables import workspace
from darkhours.operators.skew import join_lookup
from darkhours.sources.scratch import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

# This byte never occurs in UTF-8, so it can pad the context before the start of a text.
_START_BYTE = 0xFF
_PADDING_BYTES = 7


def _node_key(grams, order):
    """Return the node key for each n-gram's last byte and its context of ``order`` bytes."""
    marker = 1 << 8 * (order + 1)
    return grams % marker + marker


def _gram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams (each byte plus ``order`` preceding bytes) and their text indices."""
    data, offsets = to_byte_buffer(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], _PADDING_BYTES), _START_BYTE)
    offsets = offsets + _PADDING_BYTES * np.arange(len(offsets))
    for start in range(_PADDING_BYTES, len(padded), 2 * SLICE_BYTES):
        stop = min(start + 2 * SLICE_BYTES, len(padded))
        int64_windows = np.ndarray(
            stop - start, ">i8", padded, start - _PADDING_BYTES, strides=(1,)
        )
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        )
        is_text = padded[start:stop] != _START_BYTE
        yield (int64_windows & ((1 << 8 * (order + 1)) - 1))[is_text], text_indices[
            is_text
        ]


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up ``query_keys`` in sorted ``keys`` and return their ``values`` columns, 0 if missing."""
    positions = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return values[..., positions] * (keys[positions] == query_keys)


class ContextTree:
    """Static PPM counts for one language. Every node's shorter-context parent is also stored."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(nodes)
        self.order = order
        self._nodes = nodes[sort_indices]
        self._counts = counts[sort_indices]
        self._contexts, starts, n_symbols = np.unique(
            self._nodes >> 8, return_index=True, return_counts=True
        )
        depths = np.searchsorted(
            256 ** np.arange(2, MAX_ORDER + 2), self._nodes, side="right"
        )
        parent_counts = _lookup_sorted(
            self._nodes, self._counts, _node_key(self._nodes, depths - 1)
        )
        self._sums = np.stack(
            [
                n_symbols,
                np.add.reduceat(self._counts, starts),
                np.add.reduceat(parent_counts, starts),
            ]
        )

    def __len__(self) -> int:
        return len(self._nodes)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte.

        Backs off from the longest context. A byte unseen in a context costs an escape, whose count
        is the number of distinct bytes seen there. Those are then excluded in the shorter context.
        """
        bits = np.zeros(len(grams))
        pending = np.ones(len(grams), bool)
        n_excluded_symbols = excluded_count = np.zeros(len(grams), np.int64)
        for order in range(self.order, -1, -1):
            nodes = _node_key(grams, order)
            n_symbols, total, parent_counts = _lookup_sorted(
                self._contexts, self._sums, nodes >> 8
            )
            count = _lookup_sorted(self._nodes, self._counts, nodes)
            escape_count = n_symbols - n_excluded_symbols
            is_coded = pending & (escape_count > 0)
            denominator = total - excluded_count + escape_count
            bits[is_coded] += np.log2(
                denominator[is_coded]
                / np.where(count > 0, count, escape_count)[is_coded]
            )
            pending &= count == 0
            n_excluded_symbols = n_symbols
            excluded_count = parent_counts
        bits[pending] += np.log2(256 - n_excluded_symbols[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (rows) for each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, text_indices in _gram_windows(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            gram_indices = encoded.indices.to_numpy().astype(np.intp)
            starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            for column, tree in enumerate(self.trees.values()):
                gram_bits = tree.code_lengths(unique_grams)[gram_indices]
                bits[text_indices[starts], column] += np.add.reduceat(gram_bits, starts)
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely ``lang`` and its normalized probability as ``score``."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.trees and has_letter.any():
            bits = self.code_lengths(texts.filter(has_letter))
            labels[has_letter] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            scores[has_letter] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
        fields = [pa.array(labels, pa.string()), pa.array(scores.round(9))]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])


def fit_language_model(
    examples: DataFrame, order: int = 3, max_examples: int = 20_000
) -> LanguageModel:
    """Fit a model by counting contexts of up to ``order`` bytes in each full ``text``, per ``lang``.

    At most ``max_examples`` rows are sampled by a hash of the text, and no contexts are pruned. The
    sample is roughly balanced across languages, so rare ones are still represented. Texts are
    deduplicated within each language, and rows with a null in either column are ignored. Empty
    input gives a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise InvalidRequest(f"order must be from 0 to {MAX_ORDER}")
    count_grams = partial(_count_grams, order=order)
    suffixes = F.array(*(_node_key(F.col("gram"), depth) for depth in range(order + 1)))
    with workspace(examples.sparkSession):
        sample = _stratified_sample(examples, max_examples)
        grams = sample.mapInArrow(count_grams, "lang string, gram long, n long")
        nodes = grams.select("lang", F.explode(suffixes).alias("node"), "n")
        node_counts = nodes.groupBy("lang", "node").agg(F.sum("n").alias("n")).toArrow()
    trees = {}
    for lang in sorted(node_counts["lang"].unique().to_pylist()):
        lang_counts = node_counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_counts["node"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``: a struct of the full text's ``lang`` and a ``score`` from 0 to 1.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties are broken alphabetically. All rows are preserved regardless of id, so
    empty input gives empty output. No shuffle is needed. An existing ``language`` column is replaced.
    """
    prediction = apply_text_udf(
        docs.sparkSession, model.predict, "lang string, score double"
    )
    return docs.withColumn("language", prediction)


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            partial_counts = [
                pc.value_counts(grams)
                for chunk in iter_text_slices(texts)
                for grams, _ in _gram_windows(chunk, order)
            ]
            if partial_counts:
                counts_table = pa.Table.from_struct_array(
                    pa.concat_arrays(partial_counts)
                )
                sums = counts_table.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                columns = [
                    pa.repeat(lang, len(sums)),
                    sums["values"],
                    sums["counts_sum"],
                ]
                yield from pa.table(columns, ["lang", "gram", "n"]).to_batches()


def _stratified_sample(examples: DataFrame, sample_size: int) -> DataFrame:
    """Sample texts evenly across languages, ordered by their hash's expected rank within each."""
    texts = examples.select(F.col("lang").cast("string"), "text").dropna()
    keys = materialize(texts.select("lang", text_key()).distinct(), "labelled-keys")
    keys_with_counts = join_lookup(keys, keys.groupBy("lang").count(), ["lang"])
    expected_rank = F.abs(F.col("text_key").cast("double")) * F.col("count")
    return sample_examples(texts, keys_with_counts, expected_rank, sample_size).select(
        "lang", "text"
    )
