"""Exact round-trip tests for encoding, packing, counting and storing token IDs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from fareloom.llm import encoders, patched_frames
from fareloom.llm.encoders import (
    ChatEncoder,
    TextEncoder,
    pretokenized,
    resolve_tokenizer_path,
)
from fareloom.llm.packing import (
    SequenceLimits,
    pack_bins_by_dot_product,
    pack_sequences,
)
from fareloom.llm.queries import (
    BYTE_VOCABULARY,
    END_OF_TEXT_ID,
    WORD_VOCABULARY,
    flat_token_counts,
)
from fareloom.llm.token_counts import count_tokens, list_files
from fareloom.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    table,
    token_ids,
)
from tests.support import rows_of, setting

# Fragments that tokenizers split differently: whitespace variants, contractions, combining accents, special tokens.
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u1680",
    "\u2003",
    "\u205f",
    "\u3000",
    ".",
    ",",
    "'",
    "'s",
    "Word",
    "a",
    "é",
    "\u0301",
    "Σ",
    "à",
    "7",
    "!",
    "\x00",
    "<|endoftext|>",
]


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def encode_texts(encoder, texts) -> list[list[int]]:
    ids, offsets, _ = encoder(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_cached_encoding_matches_full_text_tokenization(monkeypatch, vocabulary):
    monkeypatch.setattr(encoders, "REMEMBERED_PIECES", 300)
    rng = random.Random(0)
    encoder = TextEncoder(resolve_tokenizer_path(vocabulary), end_id=1)
    batches = [
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(500)
        ]
        for _ in range(10)
    ]
    for texts in [[None], [" "], *batches]:
        assert encode_texts(encoder, texts) == token_ids(vocabulary, texts, 1)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_tokenization(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "spaced.json"))
    text = "One, two.\nThree"
    assert encode_texts(TextEncoder(path, 0), [text, None]) == [
        [*tokenizer.encode(text).ids, 0],
        [0],
    ]


def validate_and_count_tokens(sequences: list[dict], limits: SequenceLimits) -> Counter:
    """Validate sequences against the limits and count (example ID, example length, position, token, loss mask) tuples."""
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    token_counts = Counter()
    for sequence in sequences:
        ids, mask, segments = (
            unpack_ids(sequence["ids"]),
            sequence["loss_mask"],
            sequence["pieces"],
        )
        assert (
            len(ids) == sequence["n_tokens"] <= limits.tokens
            and len(segments) <= limits.segments
        )
        assert sum(mask) == sequence["n_loss_tokens"] <= limits.loss_tokens
        assert [*(segment["offset"] for segment in segments), len(ids)] == [
            0,
            *accumulate(segment["length"] for segment in segments),
        ]
        for segment in segments:
            for i, pos in enumerate(
                range(segment["offset"], segment["offset"] + segment["length"])
            ):
                token_counts[
                    segment["id"],
                    segment["example_tokens"],
                    segment["start"] + i,
                    ids[pos],
                    mask[pos],
                ] += 1
    return token_counts


def test_every_document_token_is_packed_exactly_once(spark):
    rows = edge_case_documents()
    limits = SequenceLimits(tokens=512, segments=4, loss_tokens=512)
    encoder = TextEncoder(resolve_tokenizer_path(WORD_VOCABULARY), end_id=1)
    tokenized_rows = zip(
        rows, token_ids(WORD_VOCABULARY, [text for _, text in rows], 1)
    )
    expected = Counter(
        (row[0], len(ids), *token, 1)
        for row, ids in tokenized_rows
        for token in enumerate(ids)
    )
    assert (
        validate_and_count_tokens(
            pack_sequences(documents(spark, rows), encoder, limits)
            .toArrow()
            .to_pylist(),
            limits,
        )
        == expected
    )
    assert pack_sequences(documents(spark, []), encoder, limits).isEmpty()


def test_conversation_packing_respects_loss_token_limit(spark):
    # The chat turns are synthetic test data.
    rng = random.Random(0)
    limits = SequenceLimits(tokens=256, segments=3, loss_tokens=60)
    roles = ["user", "assistant", "assistant", None]
    chats = [
        [
            (rng.choice(roles), random_text(rng, rng.randrange(20)))
            for _ in range(rng.randrange(4))
        ]
        for _ in range(200)
    ]
    chats += [None, [("assistant", None)]]
    expected = Counter()
    for conv_id, turns in enumerate(chats):
        tokenized_turns = zip(
            turns or [],
            token_ids(BYTE_VOCABULARY, [text for _, text in turns or []], 0),
        )
        tokens = [
            (token, role == "assistant")
            for (role, _), ids in tokenized_turns
            for token in ids
        ]
        expected.update(
            (conv_id, len(tokens), pos, *token) for pos, token in enumerate(tokens)
        )

    chats_df = table(
        spark,
        "conv_id long, turns array<struct<role: string, text: string>>",
        enumerate(chats),
    )
    encoder = ChatEncoder(
        TextEncoder(resolve_tokenizer_path(BYTE_VOCABULARY), end_id=0)
    )
    assert (
        validate_and_count_tokens(
            pack_sequences(chats_df, encoder, limits, "conv_id", "turns")
            .toArrow()
            .to_pylist(),
            limits,
        )
        == expected
    )


def test_items_with_complementary_demands_share_a_bin():
    demands = np.array([[70, 1, 5], [65, 1, 5], [30, 1, 28], [30, 1, 30], [30, 1, 1]]).T
    assert list(pack_bins_by_dot_product(demands, np.array([100, 4, 35]))) == [
        [3, 0],
        [2, 1],
        [4],
    ]


def test_count_tokens_handles_documents_spanning_block_boundaries(spark, tmp_path):
    files = {
        "a": [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 0],
        "b c": [1, 2, 3, 0, 5],
        "d": [7] * 8,
        "e": [],
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, "<u4").tobytes() + b"\x00" * (name == "a")
        )
    files_df = list_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(
        table(spark, "path string, length long", [(None, 4), ("gone", None)])
    )
    counts_df = count_tokens(
        files_df.selectExpr("*", "1 as first"), end_id=0, id_type="<u4", block_ids=4
    )
    assert sorted(
        (path.rpartition("/")[2], *rest) for path, *rest in rows_of(counts_df)
    ) == [
        ("a", 0, 0, 1, True),
        ("a", 1, 1, 1, True),
        ("a", 2, 2, 10, True),
        ("a", 3, 12, 1, True),
        ("b%20c", 0, 0, 4, True),
        ("b%20c", 1, 4, 1, False),
        ("d", 0, 0, 8, False),
    ]
    assert count_tokens(files_df.limit(0), end_id=0).isEmpty()


def test_flat_files_contain_one_separator_per_document(spark, tmp_path):
    texts = [text for _, text in edge_case_documents()]
    encoder = TextEncoder(
        resolve_tokenizer_path(BYTE_VOCABULARY), END_OF_TEXT_ID, plain_specials=True
    )
    encoder(pa.array([*texts, "<|endoftext|>"])).ids.astype("<u2").tofile(
        tmp_path / "a 100%"
    )
    lengths = map(len, token_ids(BYTE_VOCABULARY, texts, END_OF_TEXT_ID))
    counts_df = flat_token_counts(spark, str(tmp_path)).select("position", "n_tokens")
    assert sorted(rows_of(counts_df)) == list(enumerate([*lengths, 8]))


@settings(deadline=None, database=None)
@given(st.integers(0, 32), st.integers(0, 32), st.integers(1, 700), st.floats(0, 100))
def test_pfor_round_trip_is_lossless(typical_bits, outlier_bits, count, percentile):
    rng = np.random.default_rng(count)
    ids = np.where(
        rng.random(count) < 0.9,
        *(rng.integers(0, 1 << bits, count) for bits in (typical_bits, outlier_bits)),
    )
    data, offsets = patched_frames.encode(ids, percentile)
    assert patched_frames.decode(data, offsets[:-1])[:count].tolist() == ids.tolist()


def test_outlier_does_not_increase_block_bit_width():
    ids = 50_000 + np.arange(256) % 8
    ids[9] += 1 << 18
    header_bytes = 7
    bit_plane_bytes = 3 * 32
    exception_bytes = 1 + 2
    assert (
        len(patched_frames.encode(ids, 90)[0])
        == header_bytes + bit_plane_bytes + exception_bytes
    )


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path):
    rows = edge_case_documents()
    encoder = TextEncoder(resolve_tokenizer_path(BYTE_VOCABULARY), end_id=0)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        write_token_files(
            documents(spark, rows), encoder, f"{tmp_path}/all", ids_per_file=1000
        )
    actual = sorted(
        rows_of(read_token_files(spark, f"{tmp_path}/all")), key=lambda row: row[1]
    )
    doc_ids, starts, lengths, contents = zip(*actual)
    tokenized_rows = zip(
        rows, token_ids(BYTE_VOCABULARY, [text for _, text in rows], 0)
    )
    assert Counter(zip(doc_ids, contents)) == Counter(
        (row[0], np.array(ids, "<u4").tobytes()) for row, ids in tokenized_rows
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(starts) == [0, *accumulate(lengths[:-1])]

    write_token_files(documents(spark, []), encoder, f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").isEmpty()


def test_reader_supports_range_reads_and_ignores_orphan_files(spark, tmp_path):
    ids = list(range(0, 3000, 3))
    tokens_df = table(
        spark, "doc_id long, ids array<long>", [(1, [*ids[:5], None, *ids[5:]])]
    )
    write_token_files(tokens_df, pretokenized, str(tmp_path), content_column="ids")
    (path,) = tmp_path.glob("*.pfor")
    assert (
        TokenFile(pa.BufferReader(path.read_bytes())).ids(250, 770).tolist()
        == ids[250:770]
    )

    # Simulate the truncated file a task leaves behind when its executor is lost.
    (tmp_path / "stray.pfor").write_bytes(truncated := path.read_bytes()[:-9])
    assert rows_of(read_token_files(spark, str(tmp_path)).drop("ids")) == [(1, 0, 1000)]
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(truncated))
