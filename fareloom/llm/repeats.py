"""Find duplicate windows in a corpus without shuffling every window.

A dedup method assigns each window an *anchor*: a grouping key that depends only on the window's content and is usually
shared by adjacent windows. Consecutive windows with the same anchor form a *segment*, and only segments are shuffled:

1. Segments with a unique anchor cannot contain a duplicate and are filtered out.
2. Segments with the same anchor and 64-bit digest are exact duplicates. An aggregation resolves them regardless of
   group size, and only the first occurrence proceeds to the next step.
3. The text of the remaining segments is fetched, and the method compares segments sharing an anchor within one task.
4. Skewed anchors with too many distinct segments are split by a finer anchor, and the steps repeat. The finest anchor
   is a hash of the entire window, so the process always terminates and no window is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    struct,
)

from fareloom.llm import arrays
from fareloom.llm.corpus import DOC_KEY, Corpus
from fareloom.llm.runtime import Workspace, estimate_write_partitions
from fareloom.operators.unions import union_by_name

SEGMENTS_PER_ANCHOR = 2048
COMPARED_BYTES = 1 << 16
SPANS_TYPE = "array<struct<start: long, end: long>>"

_SOURCE_KEY = [*DOC_KEY, "base"]
_RANGES_SCHEMA = "doc long, tag long, base int, start int, length int"
_SEGMENTS_SCHEMA = f"{_RANGES_SCHEMA}, anchor long, digest long"
_EXCERPTS_SCHEMA = (
    "doc long, tag long, base int, anchor long, crowded boolean, text binary"
)


class WindowUnits(NamedTuple):
    """The units that windows are measured in: raw bytes, or one value per word when `words` is set."""

    values: np.ndarray
    bounds: np.ndarray
    words: arrays.WordSpans | None = None

    def window_starts(self, window: int) -> np.ndarray:
        return arrays.expand_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - window + 1, 0)
        )

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            (self.words.starts[starts], self.words.ends[ends - 1])
            if self.words
            else (starts, ends)
        )


class DedupMethod(Protocol):
    window: int
    levels: int

    def units(self, data: np.ndarray, bounds: np.ndarray) -> WindowUnits: ...

    def anchors(self, values: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and the anchor's position. Identical windows have it at the same offset."""

    def repeated(
        self, data: np.ndarray, units: WindowUnits, keep_first: bool
    ) -> np.ndarray:
        """Return the start positions of duplicate windows, excluding first occurrences if `keep_first` is set."""


def with_repeats(corpus: Corpus, method: DedupMethod, keep_first: bool) -> DataFrame:
    """Return the corpus rows with a `repeats` column of byte ranges covering the duplicate windows (null if none)."""
    num_partitions = estimate_write_partitions(corpus.rows)
    with Workspace(corpus.spark, "repeats", num_partitions) as workspace:
        sources_df, range_dfs = corpus.texts.withColumn("base", lit(0)), []
        for level in range(method.levels):
            # Most segments are filtered out immediately. Segmenting the texts twice avoids materializing them all.
            anchors_df = sources_df.select("text").mapInArrow(
                partial(_extract_anchors, method, level), "anchor long"
            )
            shared_anchors_df = workspace.table(
                anchors_df.groupBy("anchor")
                .count()
                .filter("count > 1")
                .select("anchor")
            )
            segments_df = sources_df.mapInArrow(
                partial(_split_into_segments, method, level), _SEGMENTS_SCHEMA
            )
            segments_df = workspace.table(
                segments_df.join(shared_anchors_df, "anchor", "left_semi")
            )

            position = struct(*DOC_KEY, "start", "length", "base")
            digest_groups = segments_df.groupBy("anchor", "digest")
            distinct_df = workspace.table(
                digest_groups.agg(
                    F.min(position).alias("first"), count("*").alias("copies")
                )
            )
            duplicates_df = segments_df.join(
                distinct_df.filter("copies > 1"), ["anchor", "digest"]
            )
            duplicates_df = (
                duplicates_df.filter(position != col("first"))
                if keep_first
                else duplicates_df
            )
            range_dfs.append(
                workspace.table(duplicates_df.select(*_SOURCE_KEY, "start", "length"))
            )

            anchor_counts_df = workspace.table(
                distinct_df.groupBy("anchor").count().filter("count > 1")
            )
            is_skewed = (col("count") > SEGMENTS_PER_ANCHOR) & lit(
                level + 1 < method.levels
            )
            candidates_df = distinct_df.join(anchor_counts_df, "anchor").select(
                "first.*", "anchor", is_skewed.alias("crowded")
            )
            excerpts_df = workspace.table(_fetch_excerpts(sources_df, candidates_df))
            range_dfs.append(
                _find_repeated_ranges(
                    excerpts_df.filter("not crowded"), method, keep_first
                )
            )

            sources_df = excerpts_df.filter("crowded").select(*_SOURCE_KEY, "text")
            if sources_df.isEmpty():
                break
        ranges = collect_set(struct("start", "length")).alias("repeats")
        repeats_df = workspace.result(
            union_by_name(range_dfs).groupBy(*DOC_KEY).agg(ranges)
        )
    return corpus.rows.join(repeats_df, DOC_KEY, "left").coalesce(num_partitions)


def flatten_ranges(
    range_lists: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each text's (start, length) ranges to start and end offsets in the flattened byte buffer."""
    ranges = range_lists.flatten()
    starts = (
        bounds[range_lists.value_parent_indices().to_numpy()]
        + ranges.field("start").to_numpy()
    )
    return starts, starts + ranges.field("length").to_numpy()


def remove_ranges(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove byte ranges and return each text's remaining bytes and merged removed spans."""
    text_indices, starts, ends = arrays.merge_ranges(starts, ends, bounds)
    run_lengths = np.diff(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_bounds = np.searchsorted(text_indices, np.arange(len(bounds)))
    spans = arrays.to_struct_array(
        start=starts - bounds[text_indices], end=ends - bounds[text_indices]
    )
    cumulative_removed = arrays.lengths_to_bounds(ends - starts)[span_bounds]
    return arrays.to_binary_array(
        kept_bytes, bounds - cumulative_removed
    ), arrays.to_list_array(spans, span_bounds)


def _extract_anchors(
    method: DedupMethod, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        for _, _, anchors in _find_segments(
            method, level, method.units(*arrays.flatten_bytes(batch["text"]))
        ):
            yield pa.record_batch({"anchor": anchors.view(np.int64)})


def _split_into_segments(
    method: DedupMethod, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        data, bounds = arrays.flatten_bytes(batch["text"])
        units = method.units(data, bounds)
        values = memoryview(units.values)
        for unit_starts, unit_ends, anchors in _find_segments(method, level, units):
            contents = (
                values[start:end]
                for start, end in zip(unit_starts.tolist(), unit_ends.tolist())
            )
            digests = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64)
            starts, ends = units.in_bytes(unit_starts, unit_ends)
            row_indices = np.searchsorted(bounds, starts, "right") - 1
            # Periodic text produces runs of identical segments. Extend the second to cover the rest of the run.
            is_run_start = arrays.changes(digests) | arrays.changes(row_indices)
            keep_mask = is_run_start | np.roll(is_run_start, 1)
            range_columns = _to_document_ranges(
                batch,
                bounds,
                row_indices[keep_mask],
                starts[keep_mask],
                ends[np.roll(keep_mask, -1)],
            )
            hash_columns = {
                "anchor": anchors[keep_mask].view(np.int64),
                "digest": digests[keep_mask].view(np.int64),
            }
            yield pa.record_batch(range_columns | hash_columns)


def _find_segments(
    method: DedupMethod, level: int, units: WindowUnits
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield unit ranges whose windows share one anchor occurrence and are therefore distinct from each other."""
    overlap = method.window - 1
    for offset in range(0, len(units.values) - overlap, arrays.CACHE_BYTES // 4):
        anchors, positions = method.anchors(
            units.values[offset : offset + arrays.CACHE_BYTES // 4 + overlap], level
        )
        is_start = arrays.changes(positions) | arrays.changes(anchors)
        is_start[np.clip(units.bounds - offset, 0, len(is_start)) % len(is_start)] = (
            True
        )
        starts = np.flatnonzero(is_start) + offset
        text_ends = units.bounds[np.searchsorted(units.bounds, starts, "right")]
        ends = np.minimum(
            np.append(starts[1:], offset + len(is_start)) + overlap, text_ends
        )
        has_full_window = ends - starts > overlap
        yield starts[has_full_window], ends[has_full_window], anchors[
            starts[has_full_window] - offset
        ]


def _fetch_excerpts(sources_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Fetch the text of candidate segments, grouping by source first so the join doesn't copy a text per segment."""
    segments_by_source_df = candidates_df.groupBy(*_SOURCE_KEY).agg(
        collect_list(
            struct(expr("start - base").alias("start"), "length", "anchor", "crowded")
        ).alias("wanted")
    )
    return (
        sources_df.join(segments_by_source_df, _SOURCE_KEY)
        .dropDuplicates(_SOURCE_KEY)
        .mapInArrow(_slice_excerpts, _EXCERPTS_SCHEMA)
    )


def _slice_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        data, bounds = arrays.flatten_bytes(batch["text"])
        starts, ends = flatten_ranges(batch["wanted"], bounds)
        row_indices, candidates = (
            batch["wanted"].value_parent_indices().to_numpy(),
            batch["wanted"].flatten(),
        )
        content = data.tobytes()
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in DOC_KEY},
                "base": batch["base"].to_numpy()[row_indices]
                + candidates.field("start").to_numpy(),
                "anchor": candidates.field("anchor"),
                "crowded": candidates.field("crowded"),
                "text": pa.array(
                    [
                        content[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ],
                    pa.binary(),
                ),
            }
        )


def _find_repeated_ranges(
    excerpts_df: DataFrame, method: DedupMethod, keep_first: bool
) -> DataFrame:
    sorted_df = excerpts_df.repartition("anchor").sortWithinPartitions(
        "anchor", *_SOURCE_KEY
    )
    return sorted_df.mapInArrow(
        partial(_find_repeats_in_batches, method, keep_first), _RANGES_SCHEMA
    )


def _find_repeats_in_batches(
    method: DedupMethod, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_anchor(batches):
        data, bounds = arrays.flatten_bytes(batch["text"])
        units = method.units(data, bounds)
        repeat_starts = method.repeated(data, units, keep_first)
        row_indices, unit_starts, unit_ends = arrays.merge_ranges(
            repeat_starts, repeat_starts + method.window, units.bounds
        )
        yield pa.record_batch(
            _to_document_ranges(
                batch, bounds, row_indices, *units.in_bytes(unit_starts, unit_ends)
            )
        )


def _to_document_ranges(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    """Convert ranges in a batch's flattened bytes to document-relative ranges, using each text's `base` offset."""
    return {
        **{name: batch[name].take(row_indices) for name in _SOURCE_KEY},
        "start": (
            starts - bounds[row_indices] + batch["base"].to_numpy()[row_indices]
        ).astype(np.int32),
        "length": (ends - starts).astype(np.int32),
    }


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted excerpts into small batches without splitting an anchor group across batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = np.flatnonzero(arrays.changes(batch["anchor"].to_numpy()))
        for start, end in arrays.chunk_ranges(
            arrays.flatten_bytes(batch["text"])[1][group_starts], COMPARED_BYTES
        ):
            yield batch.slice(
                group_starts[start], group_starts[end] - group_starts[start]
            )
        pending = batch.slice(group_starts[-1])
    if pending is not None:
        yield pending
