"""Deduplicate byte substrings using suffix arrays and longest-previous-factor arrays.

Suffixes are partitioned by the minimizer of their first `length` bytes (Schleimer, Wilkerson and Aiken, "Winnowing",
SIGMOD 2003), so all suffixes sharing that prefix end up in the same suffix array. Within it, a suffix's longest
previous match is with the nearest suffix on either side that starts earlier in the corpus (Crochemore and Ilie,
"Computing longest previous factor in linear time and applications", 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from fareloom.llm import arrays, repeats
from fareloom.llm.corpus import Corpus

FINE_GRAMS_PER_WINDOW = 16

# The low 32 bits of a key store the n-gram's position, so the minimum key also gives the minimizer's position.
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int,
    keep_first: bool = True,
    whole_characters: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that also starts earlier in the corpus.

    If `keep_first` is false, the first occurrence is removed too. Occurrences may overlap or be in the same document,
    but never cross document boundaries. With `whole_characters`, removed ranges are expanded to character boundaries
    so the remaining text is valid UTF-8.

    Adds `kept_bytes` and `removed_spans` (the merged removed byte ranges) to every row. Null or empty texts have no
    kept bytes or removed spans. Duplicate rows count as occurrences of each other, but not as earlier ones. See
    `fareloom.llm.corpus` for the handling of null or tied ids, column name collisions, long texts and empty tables.
    """
    if length < 1:
        raise ValueError("length must be at least 1.")
    corpus = Corpus(docs, id_column, text_column)

    @arrow_udf(f"kept_bytes binary, removed_spans {repeats.SPANS_TYPE}")
    def remove_ranges_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        data, bounds = arrays.flatten_bytes(texts)
        starts, ends = repeats.flatten_ranges(ranges, bounds)
        if whole_characters:
            starts, ends = _widened(data, bounds, starts, ends)
        kept_bytes, removed_spans = repeats.remove_ranges(data, bounds, starts, ends)
        return arrays.to_struct_array(
            kept_bytes=kept_bytes, removed_spans=removed_spans
        )

    df = repeats.with_repeats(corpus, _SuffixArrayMethod(length), keep_first)
    df = df.withColumn(
        "cut",
        remove_ranges_udf.asNondeterministic()(
            corpus.content.cast("binary"), "repeats"
        ),
    )
    return corpus.restored(
        df, {name: col("cut")[name] for name in ("kept_bytes", "removed_spans")}
    )


def longest_previous_factors(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and start position of each suffix's longest match among the earlier `suffixes`.

    `suffixes` must be ascending positions with at least `depth` bytes remaining. Match lengths are capped at `depth`.
    """
    levels = [(1, data)]
    if depth >= 8:
        levels += arrays.rank_windows(
            arrays.dense_ranks(arrays.uint64_windows(data, ">").astype(np.uint64)),
            depth,
            8,
        )
    else:
        levels += arrays.rank_windows(data, depth)[1:]
    order = np.argsort(levels[-1][1][suffixes])
    suffix_array = suffixes[order]
    previous_smaller = _previous_smaller(suffix_array)
    next_smaller = len(order) - 1 - _previous_smaller(suffix_array[::-1])[::-1]

    lengths = np.zeros(len(order), np.int64)
    match_starts = np.full(len(order), -1)
    for neighbours in (previous_smaller, next_smaller):
        ranks = np.flatnonzero((neighbours >= 0) & (neighbours < len(order)))
        indices = order[ranks]
        candidate_starts = suffix_array[neighbours[ranks]]
        lcp_lengths = _common_prefix_lengths(
            levels, suffix_array[ranks], candidate_starts
        )
        is_longer = lcp_lengths > lengths[indices]
        lengths[indices[is_longer]], match_starts[indices[is_longer]] = (
            lcp_lengths[is_longer],
            candidate_starts[is_longer],
        )
    return lengths, match_starts


@dataclass(frozen=True)
class _SuffixArrayMethod:
    window: int
    levels = 3

    def units(self, data: np.ndarray, bounds: np.ndarray) -> repeats.WindowUnits:
        return repeats.WindowUnits(data, bounds)

    def anchors(self, values: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        ngram_size = max(
            1,
            self.window // 4,
            (0, self.window - FINE_GRAMS_PER_WINDOW + 1, self.window)[level],
        )
        packed, packed_width = (
            (arrays.uint64_windows(values)[:-7], 8)
            if ngram_size >= 8
            else (values.astype(np.uint64), 1)
        )
        hashes = arrays.reduce_windows(
            arrays.paired, arrays.mix64(packed), ngram_size, packed_width
        )
        keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        positions = (
            arrays.reduce_windows(np.minimum, keys, self.window - ngram_size + 1)
            & _POSITION_MASK
        ).view(np.int64)
        return hashes[positions], positions

    def repeated(
        self, data: np.ndarray, units: repeats.WindowUnits, keep_first: bool
    ) -> np.ndarray:
        suffixes = units.window_starts(self.window)
        lengths, match_starts = longest_previous_factors(data, suffixes, self.window)
        is_repeat = lengths >= self.window
        # The first occurrence is the only earlier match for the second, so it always appears in `match_starts`.
        return (
            suffixes[is_repeat]
            if keep_first
            else np.concatenate([suffixes[is_repeat], match_starts[is_repeat]])
        )


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each element, or -1, using pointer jumping."""
    pointers = np.arange(-1, len(values) - 1)
    active = np.arange(1, len(values))
    while len(active):
        active = active[values[pointers[active]] > values[active]]
        pointers[active] = pointers[pointers[active]]
        active = active[pointers[active] >= 0]
    return pointers


def _common_prefix_lengths(
    levels: list[tuple[int, np.ndarray]], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's longest common prefix (LCP) length, comparing window ranks from widest to one byte."""
    depth = levels[-1][0]
    lengths = np.zeros(len(left), np.int64)
    for width, ranks in reversed(levels):
        active = np.flatnonzero(lengths + width <= depth)
        while len(active):
            offsets = lengths[active]
            active = active[
                ranks[left[active] + offsets] == ranks[right[active] + offsets]
            ]
            lengths[active] += width
            active = active[lengths[active] + width <= depth]
    return lengths


def _widened(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
    is_continuation_byte[bounds] = False
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    return starts, ends
