"""Tests for byte- and word-level substring deduplication, checked against a brute-force index of all windows."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import arrays, repeats
from fareloom.llm.recompression import remove_repeated_words, find_widest_stable_symbols
from fareloom.llm.runtime import (
    INPUT_BYTES_PER_WRITER,
    Workspace,
    estimate_write_partitions,
)
from fareloom.llm.suffix_dedup import longest_previous_factors, remove_repeated_bytes
from tests.llm.support import (
    repeated_window_masks,
    documents,
    collect_in_order,
    edge_case_documents,
)
from tests.support import setting


@pytest.mark.parametrize(
    "length, keep_first, per_anchor", [(70, False, 3), (24, True, 2048)]
)
def test_remove_repeated_bytes_matches_brute_force(
    spark, monkeypatch, length, keep_first, per_anchor
):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_ANCHOR", per_anchor)
    ids, texts = zip(*(rows := edge_case_documents()))
    texts = [(text or "").encode() for text in texts]
    actual = collect_in_order(
        remove_repeated_bytes(
            documents(spark, rows), length, keep_first, whole_characters=False
        )
    )
    for row, text, mask in zip(
        actual,
        texts,
        repeated_window_masks(ids, texts, length, keep_first),
        strict=True,
    ):
        assert row["kept_bytes"] == np.frombuffer(text, np.uint8)[~mask].tobytes()
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        assert [
            offset for span in row["removed_spans"] for offset in span.values()
        ] == boundaries


@pytest.mark.parametrize(
    "length, keep_first, per_anchor", [(20, True, 3), (6, False, 2048)]
)
def test_remove_repeated_words_matches_brute_force(
    spark, monkeypatch, length, keep_first, per_anchor
):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_ANCHOR", per_anchor)
    ids, texts = zip(*(rows := edge_case_documents(seed=1)))
    texts = [tuple((text or "").encode().split()) for text in texts]
    actual = collect_in_order(
        remove_repeated_words(documents(spark, rows), length, keep_first)
    )
    for row, words, mask in zip(
        actual,
        texts,
        repeated_window_masks(ids, texts, length, keep_first),
        strict=True,
    ):
        assert row["kept_text"].encode().split() == [
            word for word, is_removed in zip(words, mask) if not is_removed
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), mask.sum())
        assert mask.any() or row["kept_text"] == (row["text"] or "")


@pytest.mark.parametrize(
    "remove, length", [(remove_repeated_bytes, 70), (remove_repeated_words, 6)]
)
def test_high_shuffle_partition_count_does_not_create_many_small_files(
    spark, monkeypatch, as_if_large, remove, length
):
    docs_df = documents(spark, edge_case_documents())
    cores = spark.sparkContext.defaultParallelism
    expected = collect_in_order(remove(docs_df, length))
    original_write = Workspace._written
    file_counts = []

    def write_and_count_files(*args):
        written_df = original_write(*args)
        file_counts.append(len(written_df.inputFiles()))
        return written_df

    monkeypatch.setattr(Workspace, "_written", write_and_count_files)
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(4 * cores)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        actual = collect_in_order(
            remove(docs_df, length).selectExpr("*", "spark_partition_id() as part")
        )
    partition_ids = {row.pop("part") for row in actual}
    assert actual == expected
    assert max(file_counts) <= cores and len(partition_ids) <= cores


def test_write_partitions_scale_with_input_and_unknown_size_does_not_coalesce(spark):
    cores = spark.sparkContext.defaultParallelism
    longs_per_writer = INPUT_BYTES_PER_WRITER // 8
    assert estimate_write_partitions(spark.range(0)) == cores
    assert (
        estimate_write_partitions(spark.range(100 * cores * longs_per_writer))
        == 100 * cores
    )
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    with Workspace(
        spark, "unsized", estimate_write_partitions(unknown_size_df)
    ) as workspace:
        assert (
            len(
                workspace.table(
                    spark.range(2 * cores, numPartitions=2 * cores)
                ).inputFiles()
            )
            == 2 * cores
        )


def test_removes_whole_utf8_characters_and_overwrites_existing_output_column(spark):
    # The two accented letters share the same leading UTF-8 byte.
    docs_df = documents(spark, [(1, "same é"), (2, "same è!")]).selectExpr(
        "*", "7 as kept_bytes"
    )
    actual = collect_in_order(remove_repeated_bytes(docs_df, length=6))
    assert [row["kept_bytes"].decode() for row in actual] == ["same é", "!"]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_rejects_zero_length(spark, remove):
    assert collect_in_order(remove(documents(spark, []), 20)) == []
    with pytest.raises(ValueError, match="length"):
        remove(documents(spark, []), 0)


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=30, max_size=90), st.integers(1, 30))
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(len(text) - depth + 1)
    lengths, sources = longest_previous_factors(
        np.frombuffer(text.encode(), np.uint8), starts, depth
    )
    for start, length, source in zip(starts, lengths, sources):
        match_lengths = [
            len(commonprefix([text[start : start + depth], text[prev_start:]]))
            for prev_start in range(start)
        ]
        assert length == max(match_lengths, default=0)
        assert not length or match_lengths[source] == length


WORDS = st.lists(st.integers(0, 4), max_size=30)


@settings(deadline=None, database=None, max_examples=300)
@given(WORDS, WORDS.filter(bool), WORDS)
def test_stable_symbol_is_independent_of_window_context(prefix, window, suffix):
    def find_symbols(words):
        return find_widest_stable_symbols(
            arrays.mix64(np.array(words, np.uint64) + 1), len(window)
        )

    ((expected_symbol,), (offset,)), (symbols, positions) = find_symbols(
        window
    ), find_symbols(prefix + window + suffix)
    assert (symbols[len(prefix)], positions[len(prefix)] - len(prefix)) == (
        expected_symbol,
        offset,
    )
