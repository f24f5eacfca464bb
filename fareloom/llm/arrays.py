"""Array helpers for work inside a task.

Many texts or lists are held as one flat array and its `bounds`: item i lies between `bounds[i]` and `bounds[i + 1]`.
All ranges include their start and exclude their end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CACHE_BYTES = 1 << 18

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """The byte range of every word, and which words belong to which text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries, and their bounds. A null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of each item."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each flat position, the item it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it. The first always does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def chunk_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items that add up to at most `size`. A larger item stands alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield first, last
        first = last


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CACHE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the bytes of a text column, by default so that arrays made from it fit the processor's cache."""
    for batch in batches:
        for first, last in chunk_ranges(flatten_bytes(batch[column])[1], size):
            yield batch.slice(first, last - first)


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges that overlap or touch within one item. Gives the item, start and end of each, in order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    items = np.searchsorted(bounds, starts, "right") - 1
    opens = changes(items)
    opens[1:] |= starts[1:] > ends[:-1]
    return items[opens], starts[opens], ends[np.roll(opens, -1)]


def find_words(in_word: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """The runs of word bytes, which never continue from one text into the next."""
    edge = np.append(changes(in_word), True)
    edge[bounds] = True
    starts = np.flatnonzero(edge[:-1] & in_word)
    return WordSpans(
        starts, np.flatnonzero(edge[1:] & in_word) + 1, np.searchsorted(starts, bounds)
    )


def split_on_whitespace(data: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """The words between ASCII white space."""
    return find_words(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), bounds
    )


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two hashes in this order."""
    return mix64(left * _GOLDEN + right)


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """The eight bytes from each position on, as one number. Zeros follow the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each non-empty range."""
    limbs = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(limbs[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    if len(long):
        counts = (lengths[long] - 1) // 8
        owner = np.repeat(long, counts)
        skipped = 8 * expand_ranges(np.ones_like(long), counts)
        rest = (
            limbs[starts[owner] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - skipped, 8)]
        )
        hashes[long] += np.add.reduceat(
            paired(skipped.view(np.uint64), mix64(rest)), lengths_to_bounds(counts)[:-1]
        )
    return paired(lengths.view(np.uint64), hashes)


def reduce_windows(
    combine, values: np.ndarray, length: int, covered: int = 1
) -> np.ndarray:
    """Combine every `length` consecutive positions by doubling, given values that each cover `covered` of them."""
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(changes(keys[order]), dtype=np.uint32) - 1
    return ranks


def rank_windows(
    ranks: np.ndarray, length: int, covered: int = 1
) -> list[tuple[int, np.ndarray]]:
    """Rank ever longer windows in lexical order, by packing the ranks of shorter ones into one key.

    Takes the ranks of the windows of `covered` positions, and gives (width, ranks) for each width up to `length`.
    """
    levels = [(covered, ranks)]
    while covered < length:
        bits = max(1, int(ranks.max()).bit_length())
        width = min(length, covered * (64 // bits))
        keys = np.zeros(len(ranks) - (width - covered), np.uint64)
        for shift in [*range(0, width - covered, covered), width - covered]:
            keys <<= bits
            keys |= ranks[shift : shift + len(keys)]
        covered, ranks = width, dense_ranks(keys)
        levels.append((covered, ranks))
    return levels
