"""Tests for text and embedding near-duplicate detection, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fareloom.llm import jaccard
from fareloom.llm.embedding_dedup import QuantisedVectors, cluster_embeddings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    connected_components,
    documents,
    collect_in_order,
    edge_case_documents,
    random_text,
    table,
)
from tests.support import rows_of


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def min_id(ids, indices) -> int | None:
    return min((ids[i] for i in indices if ids[i] is not None), default=None)


def make_near_duplicates(seed: int) -> list[str]:
    """Generate texts by editing earlier ones, producing similarity chains and many pairs on both sides of a threshold."""
    rng = random.Random(seed)
    texts = [random_text(rng, count).split() for count in (12, 35, 66, 130)]
    for _ in range(200):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_text(
                rng, rng.randint(0, 1)
            ).split()
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 45)])
def test_near_duplicate_clusters_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "TILE_NODES", 5)
    unique_words = [f"w{i}" for i in range(23)]
    borderline_texts = [
        " ".join(unique_words),
        " ".join(unique_words[:20]).upper(),
        " ".join(unique_words[4:]),
    ]
    borderline_texts += ["ONE", "one two", "É", "é"]
    rows = [
        *edge_case_documents(),
        *enumerate([*make_near_duplicates(width), *borderline_texts], start=1000),
    ]
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, width) for _, text in rows]

    def are_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    actual = collect_in_order(
        jaccard.cluster_near_duplicates(documents(spark, rows), width, percent / 100)
    )
    assert [row["n_shingles"] for row in actual] == list(map(len, shingle_sets))
    assert [row["component_id"] for row in actual] == [
        min_id(ids, component)
        for component in connected_components(len(rows), are_similar)
    ]


def test_similarity_graph_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_NODES", 5)
    rows = [*edge_case_documents(), *enumerate(make_near_duplicates(0), start=1000)]
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [frozenset(shingles(text, 3)) for _, text in rows]
    representatives = {
        shingle_set: min_id(
            ids, [i for i, other in enumerate(shingle_sets) if other == shingle_set]
        )
        for shingle_set in shingle_sets
    }

    def are_similar(a: frozenset, b: frozenset) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 10 * overlap >= 7 * (len(a) + len(b) - overlap)

    def make_edge(a: frozenset, b: frozenset) -> tuple:
        endpoints = sorted(
            (representatives[a], representatives[b]),
            key=lambda doc_id: (doc_id is None, doc_id),
        )
        return *endpoints, len(a & b), round(len(a & b) / len(a | b), 9)

    members_df, edges_df = jaccard.build_similarity_graph(
        documents(spark, rows), 3, 0.7
    )
    expected = Counter(
        make_edge(a, b)
        for a, b in combinations(representatives, 2)
        if are_similar(a, b)
    )
    assert Counter(rows_of(edges_df)) == expected and len(expected) > 1000
    for row, shingle_set in zip(
        collect_in_order(members_df), shingle_sets, strict=True
    ):
        assert row["representative_id"] == (
            representatives[shingle_set] if shingle_set else row["doc_id"]
        )
        assert row["n_links"] == sum(
            are_similar(shingle_set, other) for other in shingle_sets
        ) - bool(shingle_set)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = random_text(random.Random(0), 99)
    rows = [
        (5, text),
        (2, text + "more"),
        (2, text + "more"),
        (None, text),
        (7, None),
        (8, None),
        (9, "other"),
    ]
    actual = collect_in_order(jaccard.drop_near_duplicates(documents(spark, rows)))
    assert [row["doc_id"] for row in actual] == [2, 7, 8, 9]


def test_embedding_clusters_match_brute_force(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(6, 12))[rng.integers(0, 6, 300)]
        + 0.35 * rng.normal(size=(300, 12))
    ).astype(np.float32)
    rows = [
        (vec_id, point.tolist(), int(vec_id % 5 == 0))
        for vec_id, point in enumerate(points)
    ]
    rows += [
        rows[1],
        rows[1],
        (400, rows[2][1], 0),
        (None, rows[3][1], 0),
        (401, [1.0, 2.0], 0),
        (402, [2.0, 4.0], 0),
    ]
    valid_count = len(rows)
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows += [(500 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(600, rows[1][1], None), (601, rows[1][1], None), (None, None, None)]
    ids = [row[0] for row in rows]

    def are_similar(a: int, b: int) -> bool:
        (_, x, label), (_, y, other_label) = rows[a], rows[b]
        comparable = (
            a != b
            and max(a, b) < valid_count
            and label == other_label
            and len(x) == len(y)
        )
        return (
            comparable
            and np.dot(x, y) / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.93
        )

    schema = "row int, vec_id long, embedding array<float>, label int"
    vectors_df = table(spark, schema, [(i, *row) for i, row in enumerate(rows)])
    vectors_df = vectors_df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    actual = collect_in_order(
        cluster_embeddings(vectors_df, 0.93, group_column="label", block_rows=64)
    )
    for row, component in zip(
        actual, connected_components(len(rows), are_similar), strict=True
    ):
        assert row["n_links"] == sum(
            are_similar(row["row"], other) for other in component
        )
        assert (row["component_id"], row["kept"]) == (
            min_id(ids, component),
            min_id(ids, component) == row["vec_id"],
        )
    assert collect_in_order(cluster_embeddings(vectors_df.filter("false"), 0.93)) == []


@pytest.mark.parametrize("length", [1, 3, 64, 2000])
def test_quantised_cosine_upper_bound_is_valid_and_tight(length):
    rng = np.random.default_rng(length)
    quantised = QuantisedVectors(
        rng.normal(size=(80, length)) * 10.0 ** rng.integers(-300, 300, (80, 1))
    )
    rows = np.arange(80)
    slack = quantised.upper_bounds(rows, rows).ravel() - quantised.cosines(
        np.repeat(rows, 80), np.tile(rows, 80)
    )
    assert 0 <= slack.min() and slack.max() < 0.03


def test_empty_input_produces_no_clusters_or_edges(spark):
    assert collect_in_order(jaccard.cluster_near_duplicates(documents(spark, []))) == []
    assert list(map(rows_of, jaccard.build_similarity_graph(documents(spark, [])))) == [
        [],
        [],
    ]
