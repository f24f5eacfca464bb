"""Exact Jaccard similarity self-join on word n-grams using vertical partitioning (Rong et al., "Fast and scalable
distributed set similarity joins for big data analytics", ICDE 2017).

N-grams are sorted in a global order, rarest first, and range-partitioned into fragments. The overlap of two documents
is computed per fragment and then summed. Only candidate pairs that pass a prefix filter and a parity sketch filter are
verified this way. Neither filter produces false negatives.

Documents with identical shingle sets collapse into one node. When only clusters are needed, pairs that are already
connected are skipped: each node is first compared with the most central node that shares an n-gram with it, which
connects a group of near-duplicates in linear time. Only the remaining nodes are compared with all the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from fareloom.llm import arrays
from fareloom.llm.corpus import DOC_KEY, NULL_ID, Corpus
from fareloom.llm.forests import with_component
from fareloom.llm.runtime import Workspace

# An n-gram's global sort key is its frequency tier followed by this many bits of its hash.
HASH_BITS = 58
FREQUENCY_SLOTS = 1 << 24
FRAGMENT_BITS = 3
TILE_NODES = 1024

_SETS_SCHEMA = "doc long, tag long, size long, digest binary, prefix array<long>, sketch array<long>"
_FRAGMENTS_SCHEMA = "node long, fragment int, grams array<long>"


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a Jaccard similarity of at least `threshold`.

    A document's shingle set contains its distinct n-grams of `words` words, split on ASCII whitespace with A-Z
    lowercased. A shorter text yields a single shingle. Shingles are compared by a 58-bit hash.

    Adds `n_shingles` (the set size) and `component_id` (the smallest id in the cluster, or null if all its ids are
    null) to every row. A text that is null or has no words matches nothing. Duplicate rows share a cluster. See
    `fareloom.llm.corpus` for duplicate ids, column name collisions, long texts and empty tables.
    """
    corpus = Corpus(docs, id_column, text_column)
    clustered = corpus.rows.join(_compute_clusters(corpus, words, threshold), DOC_KEY)
    return corpus.restored(
        clustered,
        {"n_shingles": col("size"), "component_id": _to_nullable_id(col("first.doc"))},
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the first document of each cluster from `cluster_near_duplicates`, dropping any duplicate rows."""
    corpus = Corpus(docs, id_column, text_column)
    representatives = _compute_clusters(corpus, words, threshold).filter(
        struct(*DOC_KEY) == col("first")
    )
    return corpus.restored(
        corpus.rows.join(representatives, DOC_KEY, "left_semi").dropDuplicates(DOC_KEY),
        {},
    )


class SimilarityGraph(NamedTuple):
    """Full similarity join result: each row's representative and the edges between distinct shingle sets."""

    members: DataFrame
    pairs: DataFrame


def build_similarity_graph(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarityGraph:
    """Build the full graph underlying `cluster_near_duplicates`. Identical shingle sets are not expanded into pairs.

    `members` adds `n_shingles`, `representative_id` (the smallest id with the same set) and `n_links` (the number of
    other rows that match directly) to every row. `pairs` has one row per edge between distinct sets: their
    representatives `id_a` and `id_b` in ascending order with nulls last, their `overlap` and their `similarity`.

    A text that is null or has no words is its own representative and has no edges. Duplicate rows match each other. See
    `fareloom.llm.corpus` for duplicate ids, column name collisions, long texts and empty tables.

    Work per task is bounded, but the edge count is quadratic in the number of distinct near-duplicates. Use this to
    review matches or tune the threshold, and `cluster_near_duplicates` to deduplicate.
    """
    corpus = Corpus(docs, id_column, text_column)
    with _open_similarity_join(corpus, words, threshold) as (workspace, join):
        by_digest = join.sets.filter("size > 0").groupBy("digest")
        nodes = by_digest.agg(
            F.min("node").alias("node"),
            F.min("doc").alias("first"),
            count("*").alias("copies"),
        )
        nodes = workspace.table(nodes)
        edges = join.links(
            join.open_pairs(join.postings(nodes).withColumn("component", col("node")))
        )
        for side in ("a", "b"):
            edges = edges.join(
                nodes.drop("digest").toDF(side, f"first_{side}", f"copies_{side}"), side
            )
        edges = workspace.result(edges)

        endpoints = edges.selectExpr(
            "stack(2, a, copies_b, b, copies_a) as (node, others)"
        )
        degrees = nodes.join(
            endpoints.groupBy("node").agg(F.sum("others").alias("others")),
            "node",
            "left",
        )
        degrees = workspace.table(
            degrees.selectExpr(
                "digest", "first", "copies - 1 + nvl(others, 0) as links"
            )
        )
        documents = workspace.table(
            join.sets.select(*DOC_KEY, "size", "digest").distinct()
        )
        members = workspace.result(
            documents.join(degrees, "digest", "left").drop("digest")
        )

    output_columns = {
        "n_shingles": col("size"),
        "representative_id": _to_nullable_id(coalesce("first", "doc")),
        "n_links": coalesce("links", lit(0)),
    }
    pairs = edges.select(
        _to_nullable_id(least("first_a", "first_b")).alias("id_a"),
        _to_nullable_id(greatest("first_a", "first_b")).alias("id_b"),
        "overlap",
        expr("overlap / (sizes - overlap)").alias("similarity"),
    )
    return SimilarityGraph(
        corpus.restored(corpus.rows.join(members, DOC_KEY), output_columns), pairs
    )


@dataclass(frozen=True)
class _Shingler:
    """Converts texts to sets of hashed n-grams, each sorted in the global order."""

    words: int
    threshold: Fraction
    tiers: Broadcast | None = None

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = arrays.flatten_bytes(texts)
        words = arrays.split_on_whitespace(data, bounds)
        word_counts = np.diff(words.bounds)
        # Pad short texts to one full n-gram with a sentinel value.
        padded_bounds = arrays.lengths_to_bounds(np.maximum(word_counts, self.words))
        hashes = np.ones(padded_bounds[-1], np.uint64)
        hashes[arrays.expand_ranges(padded_bounds[:-1], word_counts)] = (
            arrays.hash_ranges(arrays.ascii_lower(data), *words[:2])
        )
        sizes = np.where(word_counts > 0, np.diff(padded_bounds) - self.words + 1, 0)
        grams = arrays.reduce_windows(arrays.paired, hashes, self.words)[
            arrays.expand_ranges(padded_bounds[:-1], sizes)
        ]
        grams = (grams >> (64 - HASH_BITS)).view(np.int64)
        if self.tiers:
            grams |= (
                self.tiers.value[grams & (FREQUENCY_SLOTS - 1)].astype(np.int64)
                << HASH_BITS
            )

        bounds = arrays.lengths_to_bounds(sizes)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            grams[start:end].sort()
        distinct_mask = arrays.changes(grams)
        distinct_mask[bounds[:-1][sizes > 0]] = True
        return grams[distinct_mask], arrays.lengths_to_bounds(distinct_mask)[bounds]

    def frequencies(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count n-gram repeats across the documents of each batch, by hash slot. Other n-grams are treated as rare."""
        for batch in batches:
            grams = np.concatenate(
                [
                    self.sets(chunk["text"])[0]
                    for chunk in arrays.split_batches([batch], "text")
                ]
            )
            grams.sort()
            slots, counts = np.unique(
                grams[~arrays.changes(grams)] & (FREQUENCY_SLOTS - 1),
                return_counts=True,
            )
            yield pa.record_batch({"slot": slots.astype(np.int32), "repeats": counts})

    def summaries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            grams, bounds = self.sets(batch["text"])
            sizes = np.diff(bounds)
            min_overlap = -(
                -sizes * self.threshold.numerator // self.threshold.denominator
            )
            prefix_lengths = np.minimum(sizes - min_overlap + 1, sizes)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOC_KEY},
                    "size": sizes,
                    "digest": pa.array(
                        [
                            xxhash.xxh3_128_digest(doc_grams)
                            for doc_grams in np.split(grams, bounds[1:-1])
                        ]
                    ),
                    "prefix": arrays.to_list_array(
                        grams[arrays.expand_ranges(bounds[:-1], prefix_lengths)],
                        arrays.lengths_to_bounds(prefix_lengths),
                    ),
                    "sketch": _build_parity_sketches(grams, sizes),
                }
            )

    def fragments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition every set at the same boundaries: equal hash ranges for rare n-grams, one fragment for the rest."""
        for batch in arrays.split_batches(batches, "text"):
            grams, bounds = self.sets(batch["text"])
            row_indices = arrays.parent_indices(bounds)
            fragment_ids = np.minimum(
                grams >> (HASH_BITS - FRAGMENT_BITS), 1 << FRAGMENT_BITS
            )
            starts = np.flatnonzero(
                arrays.changes(row_indices) | arrays.changes(fragment_ids)
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].take(row_indices[starts]),
                    "fragment": fragment_ids[starts].astype(np.int32),
                    "grams": arrays.to_list_array(grams, np.append(starts, len(grams))),
                }
            )


class _SimilarityJoin:
    """Candidate generation and verification stages of the set similarity join."""

    def __init__(self, workspace: Workspace, texts: DataFrame, shingler: _Shingler):
        self._work = workspace
        self._texts = texts
        self._shingler = shingler
        self._above, self._below = shingler.threshold.as_integer_ratio()
        sets = texts.mapInArrow(shingler.summaries, _SETS_SCHEMA)
        self.sets = workspace.table(
            sets.withColumn("node", monotonically_increasing_id())
        )

    def postings(self, nodes: DataFrame) -> DataFrame:
        """Index shared prefix n-grams. `reach` is the maximum matching set size if this is the first shared n-gram."""
        entries = self.sets.select(
            "node", "size", posexplode("prefix").alias("place", "gram")
        )
        max_match_size = expr(
            f"(size - place) * {self._above + self._below} div {self._above} - size"
        )
        entries = entries.select("gram", "node", "size", max_match_size.alias("reach"))
        shared_grams = self._work.table(
            entries.groupBy("gram").count().filter("count > 1").select("gram")
        )
        return self._work.table(
            entries.join(shared_grams, "gram", "left_semi").join(
                nodes, "node", "left_semi"
            )
        )

    def with_centres(self, postings: DataFrame) -> DataFrame:
        """Pair each posting with its n-gram's centre: the node with the smallest fraction of preceding n-grams."""
        centre = F.max(
            struct(expr("reach / size").alias("rank"), "node", "size", "reach")
        )
        centres = postings.groupBy("gram").agg(
            centre.alias("centre"), count("*").alias("listed")
        )
        return postings.join(
            self._work.table(centres.filter("listed > 1")), "gram"
        ).filter("node != centre.node")

    def open_pairs(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs across components. Long posting lists are joined in tiles of bounded size."""
        component_stats = postings.groupBy("gram", "component").agg(
            count("*").alias("nodes"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("furthest"),
        )
        gram_stats = component_stats.groupBy("gram").agg(
            F.max(struct("nodes", "component"))["component"].alias("main"),
            ceil(F.sum("nodes") / TILE_NODES).alias("columns"),
            ceil((F.sum("nodes") - F.max("nodes")) / TILE_NODES).alias("rows"),
            F.min("smallest").alias("smallest"),
            F.max("furthest").alias("furthest"),
        )
        entries = postings.join(self._work.table(gram_stats.filter("rows > 0")), "gram")
        entries = self._work.table(
            entries.filter("reach >= smallest and size <= furthest")
        )

        def assign_tiles(
            df: DataFrame, salt_column: str, explode_column: str
        ) -> DataFrame:
            df = df.withColumn(salt_column, pmod(xxhash64("node"), salt_column))
            return df.withColumn(
                explode_column, explode(sequence(lit(0), col(explode_column) - 1))
            )

        non_main_entries = assign_tiles(
            entries.filter("component != main"), "rows", "columns"
        )
        pairs = non_main_entries.alias("a").join(
            assign_tiles(entries, "columns", "rows").alias("b"),
            ["gram", "rows", "columns"],
        )
        pairs = pairs.filter("b.component = b.main or a.component < b.component")
        return pairs.filter("a.size <= b.reach and b.size <= a.reach").selectExpr(
            "a.node as a", "b.node as b"
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their summed `sizes` and `overlap` across all fragments."""
        pairs = self._work.table(self._close_in_sketch(pairs.distinct()))
        if pairs.isEmpty():
            return pairs.withColumn("overlap", lit(0).cast("long"))
        candidate_sets = self.sets.join(
            pairs.select(explode(array("a", "b")).alias("node")).distinct(), "node"
        )
        texts = self._texts.join(
            candidate_sets.select(*DOC_KEY, "node"), DOC_KEY
        ).dropDuplicates(DOC_KEY)
        fragments = self._work.table(
            texts.mapInArrow(self._shingler.fragments, _FRAGMENTS_SCHEMA)
        )

        fragment_pairs = pairs.join(fragments.toDF("a", "fragment", "of_a"), "a")
        fragment_pairs = fragment_pairs.join(
            fragments.toDF("b", "fragment", "of_b"), ["b", "fragment"]
        )
        overlap = F.sum(size(array_intersect("of_a", "of_b"))).alias("overlap")
        overlaps = fragment_pairs.groupBy("a", "b", "sizes").agg(overlap)
        return self._work.table(
            overlaps.filter(
                f"overlap * {self._below} >= (sizes - overlap) * {self._above}"
            )
        )

    def _close_in_sketch(self, pairs: DataFrame) -> DataFrame:
        sketches = self.sets.select("node", "size", "sketch")
        pairs = pairs.join(sketches.toDF("a", "size_a", "of_a"), "a").join(
            sketches.toDF("b", "size_b", "of_b"), "b"
        )
        pairs = pairs.withColumn("sizes", col("size_a") + col("size_b"))
        min_difference = _min_symmetric_difference(col("of_a"), col("of_b"))
        is_candidate = min_difference * (self._above + self._below) <= col("sizes") * (
            self._below - self._above
        )
        return pairs.filter(is_candidate).select("a", "b", "sizes")


@contextmanager
def _open_similarity_join(
    corpus: Corpus, words: int, threshold: float
) -> Iterator[tuple[Workspace, _SimilarityJoin]]:
    """Yield a workspace and a similarity join over the corpus's sorted shingle sets, and clean up on exit."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and threshold above 0 and at most 1."
        )
    shingler = _Shingler(words, Fraction(threshold).limit_denominator(10**6))
    tiers = corpus.spark.sparkContext.broadcast(
        _estimate_frequency_tiers(corpus.texts, shingler)
    )
    try:
        with Workspace(corpus.spark, "similarity") as workspace:
            yield workspace, _SimilarityJoin(
                workspace, corpus.texts, replace(shingler, tiers=tiers)
            )
    finally:
        tiers.destroy()


def _compute_clusters(corpus: Corpus, words: int, threshold: float) -> DataFrame:
    """Return each document's key, its shingle set `size` and the key of the `first` document in its cluster."""
    with _open_similarity_join(corpus, words, threshold) as (workspace, join):
        nodes = workspace.table(
            join.sets.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("node").alias("node"))
        )

        postings = workspace.table(join.with_centres(join.postings(nodes)))
        centre_pairs = postings.filter("size <= centre.reach and centre.size <= reach")
        edges = join.links(centre_pairs.selectExpr("node as a", "centre.node as b"))
        nodes = workspace.table(with_component(nodes, "node", edges, "node"))

        remaining_postings = postings.filter("listed > 2").select(
            "gram", "node", "size", "reach"
        )
        components = nodes.select("node", "component")
        edges = join.links(
            join.open_pairs(
                workspace.table(remaining_postings.join(components, "node"))
            )
        )
        edges = edges.join(components.toDF("a", "of_a"), "a").join(
            components.toDF("b", "of_b"), "b"
        )
        nodes = nodes.selectExpr("digest", "component as star")
        nodes = workspace.table(
            with_component(
                nodes, "star", edges.selectExpr("of_a as a", "of_b as b"), "digest"
            )
        )

        documents = workspace.table(
            join.sets.groupBy(*DOC_KEY, "size", "digest").agg(
                F.min("node").alias("node")
            )
        )
        members = documents.join(nodes, "digest", "left")
        members = workspace.table(
            members.select(
                *DOC_KEY, "size", coalesce("component", "node").alias("component")
            )
        )
        representatives = workspace.table(
            members.groupBy("component").agg(F.min(struct(*DOC_KEY)).alias("first"))
        )
        return workspace.result(
            members.join(representatives, "component").drop("component")
        )


def _to_nullable_id(doc: Column) -> Column:
    return nullif(doc, lit(NULL_ID))


def _estimate_frequency_tiers(texts: DataFrame, shingler: _Shingler) -> np.ndarray:
    """Build a fixed-size table of n-gram frequency tiers. Tiers keep posting lists short but do not affect results."""
    repeat_counts = texts.select("text").mapInArrow(
        shingler.frequencies, "slot int, repeats long"
    )
    tier = least(floor(log2(F.sum("repeats"))) + 1, lit((1 << (63 - HASH_BITS)) - 1))
    slot_tiers = (
        repeat_counts.groupBy("slot").agg(tier.cast("byte").alias("tier")).toArrow()
    )
    tiers = np.zeros(FREQUENCY_SLOTS, np.int8)
    tiers[slot_tiers["slot"].to_numpy()] = slot_tiers["tier"].to_numpy()
    return tiers


def _build_parity_sketches(grams: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap per set, with two to four bits per n-gram. Each n-gram toggles the bit indexed by its hash."""
    widths = 1 << np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64)
    bounds = arrays.lengths_to_bounds(widths)
    flips = np.bincount(
        (grams & np.repeat(widths - 1, sizes)) + np.repeat(bounds[:-1], sizes),
        minlength=bounds[-1],
    )
    return arrays.to_list_array(
        np.packbits(flips.astype(np.uint8) & 1).view(np.int64), bounds // 64
    )


def _min_symmetric_difference(left: Column, right: Column) -> Column:
    """Return the Hamming distance of two sketches, a lower bound on the size of their sets' symmetric difference.

    Each differing bit implies an n-gram found in only one set. A sketch twice as wide as the other is XOR-folded in
    half. Larger width ratios give no bound, so the result is 0.
    """
    width = least(size(left), size(right))

    def add_differing_bits(acc: Column, index: Column) -> Column:
        upper_half = coalesce(
            get(left, index + width), get(right, index + width), lit(0)
        )
        return acc + bit_count(
            left[index].bitwiseXOR(right[index]).bitwiseXOR(upper_half)
        )

    hamming_distance = aggregate(
        sequence(lit(0), width - 1), lit(0).cast("long"), add_differing_bits
    )
    return when(size(left) + size(right) <= 3 * width, hamming_distance).otherwise(0)
