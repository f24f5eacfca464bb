"""Exact near-duplicate search over embeddings, using tiled int8 matrix products with a proven error bound.

A unit vector x is quantised to x' = scale * codes, with int8 codes, and its error e = |x - x'| is stored. Since
x.y - x'.y' = (x - x').y + x'.(y - y'), the dot product of two quantised vectors is within e_x + e_y + e_x * e_y of the
true cosine similarity. Only candidate pairs whose upper bound reaches the threshold are rechecked in double precision.

Identical vectors are deduplicated first. Each group is hash-partitioned into blocks of bounded size, and each task
multiplies two blocks. It emits link counts and a spanning forest, so its output is never quadratic in cluster size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from fareloom.llm.corpus import Corpus
from fareloom.llm.forests import union_trees, with_component
from fareloom.llm.runtime import Workspace
from fareloom.operators.joins import lookup_join

STRIPE_ROWS = 256
RECHECK_BATCH_VALUES = 1 << 20
# Well above the floating-point error of computing the bound itself.
ROUNDING_TOLERANCE = 1e-9


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    block_rows: int = 4096,
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold` and cluster them into connected components.

    Only vectors with the same group and dimension are compared. Adds `n_links` (number of other rows directly linked),
    `component_id` (minimum id in the row's component) and `kept` (whether that is the row's own id) to every row.

    A vector has no links if it or its group is null, or if it is empty, all zeros, or contains a null or non-finite
    value. Duplicate rows link to each other and get the same result. `component_id` is null only if every id in the
    component is null. See `fareloom.llm.corpus` for column name collisions and empty input.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1.")
    corpus = Corpus(vectors, id_column, vector_column)
    group = corpus.column(group_column) if group_column else lit(0)
    df = corpus.rows.withColumns({"group": group, "vector": corpus.content})
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        group.isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )

    def link_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, key[-2].as_py(), key[-1].as_py(), threshold)

    with Workspace(corpus.spark, "embeddings") as workspace:
        nodes = valid_df.groupBy("group", "vector").agg(
            count("*").alias("copies"), F.min(corpus.id).alias("first")
        )
        nodes = workspace.table(
            nodes.withColumns(
                {"node": monotonically_increasing_id(), "length": size("vector")}
            )
        )
        block_counts = nodes.groupBy("group", "length").agg(
            ceil(count("*") / block_rows).alias("blocks")
        )
        tiled_df = lookup_join(
            nodes, workspace.table(block_counts), ["group", "length"], "node"
        )
        tiled_df = tiled_df.withColumn("block", pmod(xxhash64("node"), "blocks"))
        tiled_df = tiled_df.withColumn(
            "other", explode(sequence(lit(0), col("blocks") - 1))
        )
        tiled_df = tiled_df.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        tiles = tiled_df.groupBy("group", "length", "low", "high")
        tile_links = workspace.table(
            tiles.applyInArrow(link_tile, "node long, links long, root long")
        )

        degrees = nodes.join(
            tile_links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        members = workspace.table(
            with_component(
                degrees, "node", tile_links.selectExpr("node as a", "root as b"), "node"
            )
        )
        min_ids = workspace.table(
            members.groupBy("component").agg(F.min("first").alias("smallest"))
        )
        clusters = members.join(min_ids, "component")
        clusters = workspace.result(
            clusters.selectExpr(
                "group", "vector", "smallest", "nvl(links, 0) + copies - 1 as links"
            )
        )

    n_links = coalesce("links", lit(0))
    component_id = coalesce("smallest", corpus.id)
    added = {
        "n_links": n_links,
        "component_id": component_id,
        "kept": component_id.eqNullSafe(corpus.id),
    }
    return corpus.restored(df.join(clusters, ["group", "vector"], "left"), added)


class QuantisedVectors:
    """Double-precision vectors with their int8 codes and quantisation error bounds."""

    def __init__(self, vectors: np.ndarray):
        # Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when squaring.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        unit_vectors = self.vectors / self.norms[:, None]
        self.scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / self.scales[:, None]).astype(np.int8)
        self.errors = (
            np.linalg.norm(unit_vectors - codes * self.scales[:, None], axis=1)
            + ROUNDING_TOLERANCE
        )
        # BLAS has no integer matmul, but float arithmetic on integers is exact while the sums fit in the mantissa.
        self._codes = codes.astype(
            np.float32 if 127 * 127 * vectors.shape[1] < 1 << 24 else np.float64
        )

    def upper_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on cosine similarity for every pair of `left` and `right` rows."""
        products = (self._codes[left] @ self._codes[right].T) * np.outer(
            self.scales[left], self.scales[right]
        )
        return products + np.outer(1 + self.errors[left], 1 + self.errors[right]) - 1

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.vectors[left], self.vectors[right]) / (
            self.norms[left] * self.norms[right]
        )


def _compute_tile_links(
    tile: pa.Table, low: int, high: int, threshold: float
) -> pa.Table:
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    values = tile["vector"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    quantised = QuantisedVectors(values.reshape(len(nodes), -1))
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for a, b in _find_similar_pairs(
        quantised,
        np.flatnonzero(blocks == low),
        np.flatnonzero(blocks == high),
        threshold,
    ):
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = union_trees(roots, a, b)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    quantised: QuantisedVectors, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    same_block = np.array_equal(left, right)
    batch_size = max(1, RECHECK_BATCH_VALUES // quantised.vectors.shape[1])
    for offset in range(0, len(left), STRIPE_ROWS):
        left_rows = left[offset : offset + STRIPE_ROWS]
        right_rows = right[offset:] if same_block else right
        is_candidate = quantised.upper_bounds(left_rows, right_rows) >= threshold
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if same_block else is_candidate
        )
        for start in range(0, len(rows), batch_size):
            a = left_rows[rows[start : start + batch_size]]
            b = right_rows[columns[start : start + batch_size]]
            is_similar = quantised.cosines(a, b) >= threshold
            yield a[is_similar], b[is_similar]
