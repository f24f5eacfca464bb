"""Pack examples into training sequences under three constraints using the dot-product heuristic (Panigrahy et al.,
"Heuristics for vector bin packing", 2011).

Each task packs its own partition in pools of bounded size, so no tokens are shuffled. The packing therefore depends on
input order: materialize the result before reading it more than once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from fareloom.llm import arrays
from fareloom.llm.corpus import Corpus
from fareloom.llm.encoders import Encoder

POOL_PIECES = 4096

_SEQUENCES_SCHEMA = (
    "n_tokens long, n_loss_tokens long, ids binary, loss_mask binary, "
    "pieces array<struct<id: long, start: long, length: long, example_tokens: long, offset: long>>"
)


class SequenceLimits(NamedTuple):
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int
    segments: int
    loss_tokens: int


def pack_sequences(
    examples: DataFrame,
    encoder: Encoder,
    limits: SequenceLimits,
    id_column: str = "doc_id",
    content_column: str = "text",
) -> DataFrame:
    """Pack examples so each token is in exactly one sequence. An example is split only if it exceeds the limits.

    Returns one row per sequence: a unique `sequence_id`, `n_tokens`, `n_loss_tokens`, the unpadded `ids` (little-endian
    uint32), a `loss_mask` with one byte per token, and its `pieces`. Each piece has its example's `id`, its `start` in
    that example, its `length`, the example's token count (`example_tokens`) and its `offset` in the sequence.

    All rows are packed, including duplicates and rows with null ids. Null content is treated as empty, and an example
    that encodes to no tokens produces no pieces. Other columns are ignored, and an empty table yields no sequences.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")
    corpus = Corpus(examples, id_column, content_column)
    inputs = corpus.rows.select(corpus.id.alias("id"), corpus.content.alias("content"))
    sequences = inputs.mapInArrow(partial(_packed, encoder, limits), _SEQUENCES_SCHEMA)
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Fill bins greedily with the feasible item that maximizes the dot product of demand and remaining capacity.

    `demands` has one row per resource and one column per item. Both vectors are normalized by `capacity`.
    """
    pending = np.arange(demands.shape[1])
    normalized_demands = demands / capacity[:, None]
    while len(pending):
        remaining = capacity.copy()
        candidates = pending
        bin_items = []
        while len(candidates):
            item = candidates[
                np.argmax(
                    (remaining / capacity) @ normalized_demands.take(candidates, axis=1)
                )
            ]
            bin_items.append(item)
            remaining -= demands[:, item]
            candidates = candidates[
                (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
                & (candidates != item)
            ]
        pending = np.delete(pending, np.searchsorted(pending, bin_items))
        yield bin_items


def _packed(
    encoder: Encoder, limits: SequenceLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, bounds, loss_mask = encoder(batch["content"])
        loss_mask = np.ones(len(ids), bool) if loss_mask is None else loss_mask
        pieces = np.array(list(_pieces(bounds, loss_mask, limits)), np.int64).reshape(
            -1, 4
        )
        n_pools = -(-len(pieces) // POOL_PIECES)
        for pool in (pieces[pool_index::n_pools] for pool_index in range(n_pools)):
            demands = np.stack([pool[:, 2], np.ones(len(pool), np.int64), pool[:, 3]])
            bins = list(pack_bins_by_dot_product(demands, np.array(limits)))
            row_indices, starts, lengths, loss_counts = np.ascontiguousarray(
                pool[np.concatenate(bins)].T
            )
            bin_bounds = arrays.lengths_to_bounds([len(items) for items in bins])
            piece_bounds = arrays.lengths_to_bounds(lengths)
            sequence_bounds, spans = piece_bounds[bin_bounds], list(
                map(slice, starts, starts + lengths)
            )
            piece_metadata = arrays.to_struct_array(
                id=batch["id"].take(row_indices),
                start=starts - bounds[row_indices],
                length=lengths,
                example_tokens=np.diff(bounds)[row_indices],
                offset=piece_bounds[:-1]
                - sequence_bounds[arrays.parent_indices(bin_bounds)],
            )
            yield pa.record_batch(
                {
                    "n_tokens": np.diff(sequence_bounds),
                    "n_loss_tokens": np.diff(
                        arrays.lengths_to_bounds(loss_counts)[bin_bounds]
                    ),
                    "ids": arrays.to_binary_array(
                        np.concatenate([ids[span] for span in spans], dtype="<u4"),
                        sequence_bounds,
                    ),
                    "loss_mask": arrays.to_binary_array(
                        np.concatenate(
                            [loss_mask[span] for span in spans], dtype=np.uint8
                        ),
                        sequence_bounds,
                    ),
                    "pieces": arrays.to_list_array(piece_metadata, bin_bounds),
                }
            )


def _pieces(
    bounds: np.ndarray, loss_mask: np.ndarray, limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Split examples into the longest pieces within the limits, yielding (row, start, length, loss token count)."""
    for row, (start, end) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        while start < end:
            piece_mask = loss_mask[start : min(end, start + limits.tokens)]
            if np.count_nonzero(piece_mask) > limits.loss_tokens:
                piece_mask = piece_mask[
                    : np.flatnonzero(piece_mask)[limits.loss_tokens]
                ]
            yield row, start, len(piece_mask), np.count_nonzero(piece_mask)
            start += len(piece_mask)
