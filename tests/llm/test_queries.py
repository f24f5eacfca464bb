"""Tests for the LLM queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import random
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fareloom.definitions import render_definition
from fareloom.llm import queries
from fareloom.llm.toxicity import fit_severity, predict_severity
from fareloom.session import materialize
from tests.llm.support import (
    repeated_window_masks,
    documents,
    collect_in_order,
    random_text,
    token_ids,
)
from tests.support import assert_same, rows_of


@pytest.fixture(scope="module")
def data_dir(samples):
    return samples / "sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(
        sorted(
            rows_of(
                pq.read_table(
                    data_dir / "documents.parquet", columns=["doc_id", "text"]
                )
            )
        )
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "name",
    [
        "embedding_duplicates",
        "benchmark_overlap",
        "url_verdicts",
        "repeated_words",
        "near_duplicate_classes",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings", "pages", "benchmark"):
        connection.read_parquet(str(data_dir / f"{table_name}.parquet")).create_view(
            table_name
        )
    assert_same(
        getattr(queries, name)(spark, data_dir),
        pa.table(connection.sql(render_definition(name))),
    )


def test_repeated_bytes_match_brute_force(spark, data_dir, texts):
    contents = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, content, mask in zip(
        texts, contents, repeated_window_masks(texts, contents, 400, keep_first=False)
    ):
        kept_bytes = np.frombuffer(content, np.uint8)[~mask]
        boundaries = np.diff(mask, prepend=False, append=False)
        expected.append(
            (
                doc_id,
                len(content),
                mask.sum(),
                boundaries.sum() // 2,
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(rows_of(queries.repeated_bytes(spark, data_dir))) == expected


def test_stored_token_ids_match_tokenizer_output(spark, data_dir, texts):
    ids = token_ids(queries.BYTE_VOCABULARY, list(texts.values()), 0)
    lengths = list(map(len, ids))
    expected = zip(texts, accumulate(lengths, initial=0), lengths, map(checksum, ids))
    assert sorted(rows_of(queries.stored_token_ids(spark, data_dir))) == list(expected)


def test_packed_segments_cover_documents_with_little_padding(spark, data_dir, texts):
    ids = dict(zip(texts, token_ids(queries.WORD_VOCABULARY, list(texts.values()), 1)))
    segments = sorted(rows_of(queries.packed_documents(spark, data_dir)))
    offsets = dict.fromkeys(texts, 0)
    for doc_id, start, length, crc, total, _, _ in segments:
        assert (start, crc, total) == (
            offsets[doc_id],
            checksum(ids[doc_id][start : start + length]),
            len(ids[doc_id]),
        )
        offsets[doc_id] += length
    assert offsets == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert sum(offsets.values()) > 0.98 * 2048 * len(
        {segment[5] for segment in segments}
    )


def test_detects_toxicity_in_held_out_documents(spark, samples):
    docs_df, labels_df = (
        queries.read_table(spark, samples / "sf0.1", name)
        for name in ("documents", "labels")
    )
    scores_df = predict_severity(
        docs_df, fit_severity(docs_df, labels_df.filter("doc_id % 3 > 0"), "toxic")
    )
    held_out_df = scores_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").select(
        "doc_id", "expected_severity", "toxic"
    )
    ids, severity, toxic = np.array(rows_of(held_out_df)).T
    rejected = severity > queries.TOXICITY_THRESHOLD
    assert rejected[toxic == 1].mean() > 0.93 and rejected[toxic == 0].mean() < 0.005
    # Manually reviewed: junk texts labelled toxic that contain no toxic words, so no text-based model can detect them.
    mislabelled = np.isin(
        ids, [396, 852, 1098, 2514, 2838, 3351, 7392, 8112, 8847, 9303]
    )
    assert rejected[(toxic == 1) & ~mislabelled].mean() > 0.97


def test_each_stage_filters_expected_cases_and_preserves_clean_documents(
    spark, samples
):
    # The documents, including the insults in one of them, are synthetic test data.
    rng = random.Random(0)
    data_dir = samples / "sf0.01"
    question = pq.read_table(data_dir / "benchmark.parquet")["text"][0].as_py()
    original = random_text(rng, 200)
    passage = f"[{random_text(rng, 51)}]"
    unique_text = random_text(rng, 90)
    rows = [
        (1, original),
        (2, original),
        (3, original + "edited"),
        (4, "You stupid idiot, you worthless pathetic moron."),
        (5, f"{random_text(rng, 90)}<{passage}>"),
        (6, unique_text + passage),
        (7, f"{random_text(rng, 90)} {question}"),
        (8, passage),
        (9, None),
        (10, ""),
        (None, "no id"),
        (1, original),
    ]
    docs_df, ids_per_stage = (
        documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) as n_chars", "-1 as n_hit"
        ),
        [],
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == expected_dtypes
        ids_per_stage.append(
            sorted(row["doc_id"] or 0 for row in collect_in_order(docs_df))
        )
    assert ids_per_stage == [
        [0, 1, 1, 2, 3, 5, 6, 7, 8, 9, 10],
        [0, 1, 5, 6, 7, 8, 9, 10],
        [0, 1, 5, 6, 7, 9, 10],
        [0, 1, 5, 6, 9, 10],
    ]
    for row in collect_in_order(docs_df):
        text = unique_text if row["doc_id"] == 6 else rows[row["row"]][1]
        assert (row["text"], row["n_chars"], row["n_hit"]) == (
            text,
            None if text is None else len(text),
            -1,
        )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert {doc_id for (doc_id,) in rows_of(packed_df.select("doc_id"))} == {
        None,
        1,
        5,
        6,
        9,
        10,
    }


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(data_dir / f"{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
