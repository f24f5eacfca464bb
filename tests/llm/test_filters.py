"""Tests for decontamination, URL filtering and toxicity scoring. All questions, URLs and insults are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fareloom.llm import url_filter
from fareloom.llm.decontamination import find_contamination
from fareloom.llm.toxicity import fit_severity, predict_severity
from tests.llm.support import (
    documents,
    collect_in_order,
    edge_case_documents,
    random_text,
    table,
)

RULE_COLUMNS = "host string, path string, verdict string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


@pytest.mark.parametrize("automaton_bytes", [10**6, 500])
def test_contamination_matches_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rows = edge_case_documents()
    passage = rows[4][1]
    items = [
        (10, passage[:200].replace("k", "K")),
        (9, passage[150:]),
        (9, passage[150:]),
    ]
    items += [
        (3, "ab, AB"),
        (None, "one"),
        (4, None),
        (5, "?!"),
        (6, "a b c a"),
        (7, "b"),
    ]
    ngram_index = {}
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ):
        for start in range(max(1, len(words) - 9)):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)

    benchmark_df = table(spark, "item_id long, text string", items)
    ngram_sizes = set(map(len, ngram_index))
    actual = collect_in_order(
        find_contamination(
            documents(spark, rows), benchmark_df, automaton_bytes=automaton_bytes
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        words = split_words(row["text"])
        spans = [
            (start, start + size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ]
        spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        hit_positions = {pos for span in spans for pos in range(*span)}
        item_ids = {
            str(item_id)
            for start, end in spans
            for item_id in ngram_index[words[start:end]] - {None}
        }
        assert (row["n_words"], row["n_hit"], row["hit_items"]) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )
        assert split_words(row["clean_text"]) == tuple(
            word for pos, word in enumerate(words) if pos not in hit_positions
        )


def test_question_and_answer_hit_spans_use_original_text_offsets(spark):
    item = ("q", "Où est le café?", "Très loin")
    benchmark_df = table(
        spark, "item_id string, question string, answer string", [item]
    )
    docs_df = documents(
        spark, [(1, "日本: Où  est, LE café ou très loin."), (2, "où est le cafétéria")]
    )
    first, second = collect_in_order(
        find_contamination(docs_df, benchmark_df, fields=["question", "answer"])
    )
    assert [first["text"][slice(*span.values())] for span in first["hit_spans"]] == [
        "Où  est, LE café",
        "très loin",
    ]
    assert (first["clean_text"], second["n_hit"]) == ("日本:  ou .", 0)
    assert (
        find_contamination(docs_df, benchmark_df.limit(0), fields=["answer"])
        .filter("n_hit = 0")
        .count()
        == 2
    )
    assert (
        collect_in_order(
            find_contamination(docs_df.limit(0), benchmark_df, fields=["answer"])
        )
        == []
    )


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_longest_matching_url_rule_applies_despite_hash_collisions(
    spark, monkeypatch, digest_bits
):
    monkeypatch.setattr(url_filter, "FILE_BYTES", 150)
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("net", "/en/long-path", "block"),
        ("test", None, "allow"),
        ("test", "", "block"),
        ("ü.org", "/é", "allow"),
        (None, "/", "block"),
        ("com", "", None),
    ]
    expected = {
        "https://WWW.example.NET/en/1?x=/y#z": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://example.net/en/long-path!": (
            "example.net",
            "/en/long-path!",
            "net/en/long-path",
            "block",
        ),
        "http://example.net?to=http://a.net/": ("example.net", "", None, "review"),
        f"http://{'a.' * 50_000}test#": (f"{'a.' * 50_000}test", "", "test", "block"),
        "://ü.org/été\n": ("ü.org", "/été\n", "ü.org/é", "allow"),
        "://Ü.org/été": ("Ü.org", "/été", None, "review"),
        "http://a.com/": ("a.com", "/", None, "review"),
        "example.net/en/": ("", "", None, "review"),
        "": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    pages_df = documents(spark, [(1, url) for url in [*expected, *expected]])
    index = url_filter.build_url_index(table(spark, RULE_COLUMNS, rules), digest_bits)
    actual = collect_in_order(
        url_filter.classify_urls(pages_df, index, default="review", url_column="text")
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in actual
    ] == 2 * list(expected.values())
    assert (
        collect_in_order(
            url_filter.classify_urls(pages_df.limit(0), index, url_column="text")
        )
        == []
    )


def test_empty_url_index_allows_all_and_oversized_index_raises(spark):
    index = url_filter.build_url_index(table(spark, RULE_COLUMNS, []))
    (row,) = collect_in_order(
        url_filter.classify_urls(
            documents(spark, [(1, "http://a.net./")]), index, url_column="text"
        )
    )
    assert (row["rule"], row["verdict"]) == (None, "allow")
    with pytest.raises(ValueError, match="max_bytes"):
        url_filter.build_url_index(
            table(spark, RULE_COLUMNS, [("net", "/", "block")]), max_bytes=9
        )


def test_severity_model_distinguishes_four_grades_on_held_out_texts(spark):
    rng = random.Random(0)
    stems = {0: "", 1: "grumbl", 2: "Snarrk", 5: "ÜBELZ"}
    grades = [rng.choice([0, 0, 1, 2, 5]) for _ in range(900)]
    texts = [
        f"{random_text(rng, 30)}{stems[grade]}{random_text(rng, 20)}"
        for grade in grades
    ]
    labels_df = table(
        spark,
        "doc_id long, grade int",
        [*enumerate(grades[:600]), (0, 0), (None, 5), (1, None), (9999, 5)],
    )
    docs_df = documents(
        spark, [*enumerate(texts), *((None, text) for _, text in edge_case_documents())]
    )
    model = fit_severity(docs_df, labels_df, "grade", max_labelled=500)
    assert list(model.grades) == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()

    predictions = collect_in_order(predict_severity(docs_df, model))
    assert (
        np.mean(
            [
                row["grade"] == grade
                for row, grade in zip(predictions[600:], grades[600:])
            ]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                abs(row["expected_severity"] - grade)
                for row, grade in zip(predictions[600:], grades[600:])
            ]
        )
        < 0.2
    )
    assert all(
        row["grade"] == 0 and sum(row["grade_probabilities"]) == pytest.approx(1)
        for row in predictions[900:]
    )
    assert collect_in_order(predict_severity(docs_df.limit(0), model)) == []


@pytest.mark.parametrize(
    "labels, severity", [([], 0), ([(1, 3)], 3), ([(2, 0), (3, 1)], 0.5)]
)
def test_degenerate_training_data_yields_constant_severity(spark, labels, severity):
    docs_df = documents(spark, [(1, "text"), (2, None), (3, " ")])
    model = fit_severity(
        docs_df, table(spark, "doc_id long, grade int", labels), "grade"
    )
    assert [
        row["expected_severity"]
        for row in collect_in_order(predict_severity(docs_df, model))
    ] == [severity] * 3
