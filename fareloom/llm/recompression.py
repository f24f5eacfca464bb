"""Deduplicate word sequences using recompression (Jeż, "Recompression: a simple and powerful technique for word
equations", JACM 2016).

The first round (block compression) replaces each run of identical words with one symbol. Each later round (pair
compression) partitions the symbols into left and right sets and replaces every adjacent left-right pair with a new
symbol. A symbol's id is a hash of what it replaces, so ids are consistent across tasks without shuffling a dictionary.

Only a window's boundary symbols can merge with the surrounding text. Interior symbols are the same wherever the window
occurs, so the widest one is an anchor for all its occurrences. Windows that share an anchor are then compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from fareloom.llm import arrays, repeats
from fareloom.llm.corpus import Corpus

WIDTH_BITS = 8


def remove_repeated_words(
    docs: DataFrame,
    length: int,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of `length` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. If `keep_first` is false, the first
    occurrence is also removed. Occurrences may overlap or share a document, but never cross document boundaries.

    Adds `kept_text` (original formatting preserved), `removed_spans` (in bytes, including each word's trailing
    whitespace), `n_words` and `n_removed` to every row. A null text has no words and yields an empty `kept_text`.
    Duplicate rows count as occurrences of each other, but none counts as earlier. See `fareloom.llm.corpus` for null
    or duplicate ids, column name collisions, long texts and empty tables.
    """
    if length < 1:
        raise ValueError("length must be at least 1.")
    corpus = Corpus(docs, id_column, text_column)
    schema = f"kept_text string, removed_spans {repeats.SPANS_TYPE}, n_words long, n_removed long"
    remove_words_udf = arrow_udf(_remove_words, schema).asNondeterministic()
    df = repeats.with_repeats(corpus, _RecompressionMethod(length), keep_first)
    df = df.withColumn(
        "cut", remove_words_udf(corpus.content.cast("binary"), "repeats")
    )
    return corpus.restored(
        df, {name: col("cut")[name] for name in df.schema["cut"].dataType.names}
    )


def find_widest_stable_symbols(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and start position of the widest context-independent symbol in each window of word hashes."""
    n_windows = len(word_hashes) - window + 1
    best_keys = word_hashes[:n_windows] >> WIDTH_BITS
    best_starts = np.arange(n_windows)

    is_start = arrays.changes(word_hashes)
    bounds = np.append(np.flatnonzero(is_start), len(word_hashes))
    symbol_indices = np.cumsum(is_start) - 1
    symbols = arrays.paired(np.diff(bounds).view(np.uint64), word_hashes[is_start])
    # Exclude the first and last runs, which may extend beyond the window.
    windows = np.arange(n_windows)
    first = symbol_indices[:n_windows] + 1
    last = symbol_indices[window - 1 :] - 1

    for partition_bit in range(min(3 * window.bit_length(), 64)):
        active = np.flatnonzero(first <= last)
        if len(active) < len(windows):
            windows = windows[active]
            first = first[active]
            last = last[active]
        widths = np.minimum(np.diff(bounds), (1 << WIDTH_BITS) - 1).view(np.uint64)
        keys = widths << (64 - WIDTH_BITS) | symbols >> WIDTH_BITS
        # Each interior symbol either merges into a wider one or becomes an endpoint, so checking endpoints is enough.
        for endpoint in (first, last):
            improved = np.flatnonzero(keys[endpoint] > best_keys[windows])
            best_keys[windows[improved]], best_starts[windows[improved]] = (
                keys[endpoint[improved]],
                bounds[endpoint[improved]],
            )

        is_right = (symbols >> partition_bit & 1).astype(bool)
        is_start = np.append(True, is_right[:-1] | ~is_right[1:])
        right_indices = np.flatnonzero(~is_start)
        symbol_indices = np.cumsum(is_start) - 1
        symbols[right_indices - 1] = arrays.paired(
            symbols[right_indices - 1], symbols[right_indices]
        )
        symbols = symbols[is_start]
        bounds = bounds[np.append(is_start, True)]
        first = (symbol_indices + is_right)[first]
        last = (symbol_indices - ~is_right)[last]
    return best_keys, best_starts


@dataclass(frozen=True)
class _RecompressionMethod:
    window: int
    levels = 2

    def units(self, data: np.ndarray, bounds: np.ndarray) -> repeats.WindowUnits:
        words = arrays.split_on_whitespace(data, bounds)
        return repeats.WindowUnits(
            arrays.hash_ranges(data, words.starts, words.ends), words.bounds, words
        )

    def anchors(self, values: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        if level == 0:
            return find_widest_stable_symbols(values, self.window)
        window_hashes = arrays.reduce_windows(arrays.paired, values, self.window)
        return window_hashes, np.arange(len(window_hashes))

    def repeated(
        self, data: np.ndarray, units: repeats.WindowUnits, keep_first: bool
    ) -> np.ndarray:
        starts = units.window_starts(self.window)
        ranks = arrays.rank_windows(arrays.dense_ranks(units.values), self.window)[-1][
            1
        ][starts]
        if not keep_first:
            return starts[np.bincount(ranks)[ranks] > 1]
        first_occurrence = np.full(len(units.values), len(units.values))
        np.minimum.at(first_occurrence, ranks, starts)
        return starts[first_occurrence[ranks] < starts]


def _remove_words(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    data, bounds = arrays.flatten_bytes(texts)
    words = arrays.split_on_whitespace(data, bounds)
    start_indices, end_indices = np.searchsorted(
        words.starts, repeats.flatten_ranges(ranges, bounds)
    )
    row_indices, start_indices, end_indices = arrays.merge_ranges(
        start_indices, end_indices, words.bounds
    )
    end_offsets = np.minimum(
        np.append(words.starts, len(data))[end_indices], bounds[row_indices + 1]
    )
    kept_bytes, spans = repeats.remove_ranges(
        data, bounds, words.starts[start_indices], end_offsets
    )
    n_removed = np.bincount(
        row_indices, end_indices - start_indices, len(texts)
    ).astype(np.int64)
    return arrays.to_struct_array(
        kept_text=kept_bytes.view(pa.string()),
        removed_spans=spans,
        n_words=np.diff(words.bounds),
        n_removed=n_removed,
    )
