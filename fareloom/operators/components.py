"""Connected components by iterative graph contraction.

Each iteration maps every node to a leader, the node with the lowest hash among itself and its neighbours, and
relabels the edges. Each new hash seed reduces the expected node count by a constant factor regardless of graph
topology, so even a long chain converges in a logarithmic number of iterations, each on less data than the last
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Each seed is used for two
iterations, which is enough to contract a star graph of any size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from fareloom.operators.joins import lookup_join
from fareloom.session import materialize


def with_component(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    spread_by: str,
    choose_leaders: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Add a `component` column identifying each node's connected component in the graph of edges (`a`, `b`).

    Nodes must be non-null. An isolated node forms its own component. The label is an arbitrary node of the component.
    `choose_leaders` takes the edges and a seed, and may map each `node` to any connected `leader`, adjacent or not.
    """
    edges = materialize(_normalise_edges(edges), "edges")
    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = materialize(
            (choose_leaders or _choose_leaders)(edges, len(leader_mappings) // 2),
            "leaders",
        )
        leader_mappings.append(leaders)
        edges = materialize(
            _normalise_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", leaders, "b"), "b", leaders, "a"
                )
            ),
            "edges",
        )

    labelled = df.withColumn("component", col(node_col))
    if not leader_mappings:
        return labelled
    # Compose the mappings in reverse order so that the large early ones are each joined only once.
    final_mapping = leader_mappings.pop()
    while leader_mappings:
        final_mapping = materialize(
            _relabel_nodes(leader_mappings.pop(), "leader", final_mapping, "node"),
            "leaders",
        )
    return _relabel_nodes(labelled, "component", final_mapping, spread_by)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    preferred = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), preferred.alias("preferred")
    )
    return endpoints.groupBy("node").agg(
        min_by("preferred", hash_node("preferred")).alias("leader")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, leaders: DataFrame, spread_by: str
) -> DataFrame:
    leader_lookup = leaders.select(
        col("node").alias(node_col), col("leader").alias("_new_name")
    )
    joined = lookup_join(df, leader_lookup, [node_col], spread_by)
    return joined.withColumn(node_col, coalesce("_new_name", node_col)).drop(
        "_new_name"
    )
