"""Task-local union-find, which reduces the number of passes needed to compute connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from fareloom.llm import arrays
from fareloom.operators import components

EDGES_PER_BATCH = 1 << 20


def with_component(
    df: DataFrame, node_column: str, edges: DataFrame, spread_by: str
) -> DataFrame:
    """Add a `component` column for integer nodes and edges (`a`, `b`). Each pass contracts task-local components."""
    return components.with_component(
        df, node_column, edges, spread_by, _find_local_leaders
    )


def union_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the trees joined by edges (`a`, `b`), compressing paths so each node points to its tree's lowest index."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    roots = edges.mapInArrow(
        partial(_find_local_roots, seed), "node long, root long, priority long"
    )
    return roots.groupBy("node").agg(min_by("root", "priority").alias("leader"))


def _find_local_roots(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffered = [batch]
        while (
            sum(map(len, buffered)) < EDGES_PER_BATCH
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        endpoints = np.concatenate(
            [chunk[column].to_numpy() for column in ("a", "b") for chunk in buffered]
        )
        hashes = arrays.mix64(arrays.mix64(endpoints.view(np.uint64)) + seed).view(
            np.int64
        )
        priorities, first_idx, inverse_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = union_trees(np.arange(len(priorities)), *inverse_idx.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
        )
