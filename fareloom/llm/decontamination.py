"""Find and remove benchmark passages with an Aho-Corasick automaton over their normalised word n-grams."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fareloom.llm import arrays
from fareloom.llm.corpus import DOC_KEY, Corpus
from fareloom.llm.repeats import SPANS_TYPE
from fareloom.llm.runtime import Workspace
from fareloom.operators.unions import union_by_name

# Digits, letters and non-ASCII bytes are word characters. A-Z are lowercased, and non-word bytes map to a space.
NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

_HITS_TYPE = "array<struct<first: long, end: long>>"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, hit_items array<string>, hit_spans {SPANS_TYPE}, hit_words {_HITS_TYPE}, cleaned string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    item_column: str = "item_id",
    id_column: str = "doc_id",
    text_column: str = "text",
    automaton_bytes: int = 1 << 19,
) -> DataFrame:
    """Find n-grams of `window` words that also occur in a benchmark item, ignoring case and punctuation.

    Each of an item's `fields`, such as its question and answer, is matched independently. A field shorter than
    `window` words is matched in full, and one that is null or has no words is ignored.

    Adds `n_words`, `n_hit`, `hit_items` (distinct matched item ids, as sorted strings), `hit_spans` (runs of matched
    words, as character offsets into the original text) and `clean_text` (with those spans removed) to every row. Null
    text has no words and stays null. An item with a null id still matches but isn't listed. Duplicate rows get the
    same result, and duplicate items count once. See `fareloom.llm.corpus` for column name collisions, long texts and
    empty input.

    An automaton uses about 500 times the size of its text in memory per worker. A benchmark of up to `automaton_bytes`
    builds one automaton, and each document is scanned once without a shuffle. A larger benchmark is split into shards
    of about that size, each requiring a pass over the documents.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    corpus = Corpus(docs, id_column, text_column)
    passages = benchmark.select(
        benchmark[item_column].cast("string").alias("item"),
        explode(array(*(benchmark[name].cast("binary") for name in fields))).alias(
            "text"
        ),
    ).where(F.length("text") > 0)
    num_shards = max(
        1,
        math.ceil(
            (passages.agg(F.sum(F.length("text"))).first()[0] or 0) / automaton_bytes
        ),
    )

    def scan_shard(shard: int, text: Column, prior_hits: Column) -> Column:
        shard_df = passages.where(
            pmod(xxhash64("item", "text"), lit(num_shards)) == shard
        ).distinct()
        return _scan_text(
            corpus,
            _BenchmarkScanner([tuple(row) for row in shard_df.collect()], window),
            text,
            prior_hits,
        )

    def get_shard_hits(shard: int) -> DataFrame:
        matched = corpus.texts.withColumn(
            "found", scan_shard(shard, col("text"), null_hits)
        ).where("found.n_hit > 0")
        return matched.select(
            *DOC_KEY, struct("found.hit_items", "found.hit_words").alias("hit")
        )

    null_hits = lit(None).cast(
        f"array<struct<hit_items: array<string>, hit_words: {_HITS_TYPE}>>"
    )
    df = corpus.rows.withColumn("earlier", null_hits)
    if num_shards > 1:
        with Workspace(corpus.spark, "contamination") as workspace:
            hits = union_by_name(
                workspace.table(get_shard_hits(shard)) for shard in range(1, num_shards)
            )
            prior_hits = workspace.result(
                hits.groupBy(*DOC_KEY).agg(collect_set("hit").alias("earlier"))
            )
        df = corpus.rows.join(prior_hits, DOC_KEY, "left")

    df = df.withColumn(
        "found", scan_shard(0, corpus.content.cast("binary"), col("earlier"))
    )
    added = {
        name: col("found")[name]
        for name in ("n_words", "n_hit", "hit_items", "hit_spans")
    }
    return corpus.restored(
        df, {**added, "clean_text": coalesce("found.cleaned", corpus.content)}
    )


class _BenchmarkScanner:
    """Matches text against benchmark passages, using an automaton built lazily on each worker."""

    def __init__(self, passages: list[tuple[str | None, bytes]], window: int):
        self._passages = passages
        self._window = window

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        ids_by_pattern = defaultdict(set)
        for item_id, text in self._passages:
            words = bytes(text).translate(NORMALISATION_TABLE).split()
            for start in range(max(len(words) - self._window + 1, bool(words))):
                ids_by_pattern[
                    _join_padded_words(words[start : start + self._window])
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for pattern, ids in ids_by_pattern.items():
            automaton.add_word(
                pattern, (pattern.count(" ") - 1, frozenset(ids - {None}))
            )
        automaton.make_automaton()
        return automaton

    def scan(self, text: bytes, prior_hits: list[dict]) -> dict:
        normalised = text.translate(NORMALISATION_TABLE)
        words = normalised.split()
        matches = (
            list(self._automaton.iter(_join_padded_words(words)))
            if len(self._automaton)
            else []
        )
        if not matches and not prior_hits:
            return {
                "n_words": len(words),
                "n_hit": 0,
                "hit_items": [],
                "hit_spans": [],
                "hit_words": [],
            }

        # Normalisation preserves byte offsets, and a match ends on the space after its last word.
        starts, ends, offsets = arrays.find_words(
            np.frombuffer(normalised, np.uint8) != ord(" "), np.array([0, len(text)])
        )
        hit_ends = np.searchsorted(
            arrays.lengths_to_bounds(ends - starts + 1), [end for end, _ in matches]
        ).tolist()
        hits = [(end - length, end) for end, (_, (length, _)) in zip(hit_ends, matches)]
        hits += [
            (span["first"], span["end"])
            for hit in prior_hits
            for span in hit["hit_words"]
        ]
        item_ids = set().union(
            *{ids for _, (_, ids) in matches}, *(hit["hit_items"] for hit in prior_hits)
        )

        _, hit_starts, hit_ends = arrays.merge_ranges(*np.array(hits).T, offsets)
        starts, ends = starts[hit_starts], ends[hit_ends - 1]
        char_offsets = arrays.lengths_to_bounds(
            np.frombuffer(text, np.uint8) & 0xC0 != 0x80
        )
        return {
            "n_words": len(words),
            "n_hit": int((hit_ends - hit_starts).sum()),
            "hit_items": sorted(item_ids),
            "hit_spans": list(
                zip(char_offsets[starts].tolist(), char_offsets[ends].tolist())
            ),
            "hit_words": list(zip(hit_starts.tolist(), hit_ends.tolist())),
            "cleaned": b"".join(
                text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
            ).decode(errors="replace"),
        }


def _scan_text(
    corpus: Corpus, scanner: _BenchmarkScanner, text: Column, prior_hits: Column
) -> Column:
    scanner_bc = corpus.spark.sparkContext.broadcast(scanner)
    result_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array, hit_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), hit_lists.to_pylist())
        return pa.array(
            [scanner_bc.value.scan(doc or b"", hits or []) for doc, hits in pairs],
            result_type,
        )

    return scan.asNondeterministic()(text, prior_hits)


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Latin-1 keeps one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")
