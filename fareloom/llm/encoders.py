"""Encoders that convert a column to token ids inside a task. All work with both the packer and the token writer."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fareloom.llm import arrays

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
REMEMBERED_PIECES = 1_500_000
PIECES_PER_CALL = 2048

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_PROBE_TEXT = " It's 12.5%,  isn't it?\n\n\tÉté,\u00a0 of the ΟΔΟΣ...\r\nU.S.A., x.y,z 'll \n 日本 <a b>.\n end.\n  "


class EncodedBatch(NamedTuple):
    """Concatenated token ids, per-example offsets and a loss mask. If `loss` is None, all tokens contribute to loss."""

    ids: np.ndarray
    bounds: np.ndarray
    loss: np.ndarray | None = None


Encoder = Callable[[pa.Array], EncodedBatch]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file, under TOKENIZER_DIR by default. Executors need it at the same path."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"Name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}.")
    return os.path.join(directory, name)


def pretokenized(lists: pa.Array) -> EncodedBatch:
    """Pass through a column of token id arrays. Null arrays are treated as empty, and null ids are dropped."""
    ids = lists.flatten()
    offsets = arrays.lengths_to_bounds(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    non_null_offsets = arrays.lengths_to_bounds(
        ids.is_valid().to_numpy(zero_copy_only=False)
    )
    return EncodedBatch(
        ids.drop_null().cast(pa.uint32()).to_numpy(), non_null_offsets[offsets]
    )


@dataclass(frozen=True)
class TextEncoder:
    """Encodes strings using a `tokenizers` file and appends `end_id` to each. Nulls are treated as empty.

    With `plain_specials`, special token strings are encoded as ordinary text, so input can't inject a separator.
    """

    path: str
    end_id: int
    plain_specials: bool = False

    def __call__(self, texts: pa.Array) -> EncodedBatch:
        ids, offsets = _load_tokenizer(self.path, self.plain_specials).encode(texts)
        return EncodedBatch(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )


@dataclass(frozen=True)
class ChatEncoder:
    """Encodes arrays of turns with `role` and `text` fields. Only `trained_role` turns contribute to the loss."""

    turns: TextEncoder
    trained_role: str = "assistant"

    def __call__(self, conversations: pa.Array) -> EncodedBatch:
        turns = conversations.flatten()
        ids, offsets, _ = self.turns(turns.field("text"))
        loss_mask = (
            pc.equal(turns.field("role"), self.trained_role)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        turn_offsets = arrays.lengths_to_bounds(
            pc.list_value_length(conversations).fill_null(0).to_numpy()
        )
        return EncodedBatch(
            ids, offsets[turn_offsets], np.repeat(loss_mask, np.diff(offsets))
        )


class _CachingTokenizer:
    """Splits texts into pieces at token boundaries and tokenizes only those missing from the per-worker cache.

    Falls back to tokenizing whole texts if splitting a probe text changes its token ids.
    """

    def __init__(self, path: str, plain_specials: bool):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.uint32)

        added_tokens = "".join(
            f"a {token.content} "
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT + added_tokens])
        self._by_pieces = (
            self._asked(_pretokenize(probe)[0]).flatten()
            == self._asked(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_pieces:
            pieces, offsets = _pretokenize(texts)
            dict_encoded = pieces.dictionary_encode()
            id_lists = self._recalled(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
        else:
            id_lists = self._asked(texts.fill_null(""))
            offsets = np.arange(len(texts) + 1)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[
            offsets
        ].astype(np.int64)

    def _recalled(self, pieces: pa.Array) -> pa.Array:
        if len(self._pieces) > REMEMBERED_PIECES:
            most_used = np.argsort(self._uses, kind="stable")[
                -(REMEMBERED_PIECES * 2 // 3) :
            ]
            self._pieces, self._ids = self._pieces.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used] // 2

        input_idx = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[input_idx[hits]] = hits
        self._uses[hits] += 1

        misses = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, self._asked(misses)])
        self._uses = np.append(self._uses, np.ones(len(misses), np.uint32))
        return self._ids.take(cache_idx)

    def _asked(self, pieces: pa.Array) -> pa.Array:
        chunks = [self._ids[:0]]
        for start in range(0, len(pieces), PIECES_PER_CALL):
            raw = pieces[start : start + PIECES_PER_CALL].cast(pa.binary()).to_pylist()
            texts = [piece.decode(errors="replace") for piece in raw]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _load_tokenizer(path: str, plain_specials: bool) -> _CachingTokenizer:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingTokenizer(path, plain_specials)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of whitespace, and between a letter and a following period or comma."""
    data, offsets = arrays.flatten_bytes(texts)
    candidates = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    prev_byte = data[candidates - 1]
    prev2_byte = data[np.maximum(candidates - 2, 0)]
    is_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    maybe_space = (prev_byte <= ord(" ")) | (prev_byte > 127) & np.isin(
        prev2_byte, _MULTIBYTE_SPACE_PENULTIMATE_BYTES
    )
    splits = np.zeros(len(data) + 1, bool)
    splits[
        candidates[np.where(data[candidates] <= ord(" "), ~maybe_space, is_letter)]
    ] = splits[offsets] = True
    splits = np.flatnonzero(splits)
    return arrays.to_binary_array(data, splits), np.searchsorted(splits, offsets)
