"""Synthetic edge-case documents and simple reference implementations for checking results."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fareloom.llm.encoders import resolve_tokenizer_path

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "tag",
    "_0",
    "size",
    "first",
    "repeats",
    "found",
    "content",
    "id",
    "given",
    "odd.name",
)

Document = tuple[int | None, str | None]


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a documents DataFrame with a `row` index and passthrough columns that operators must preserve."""
    indexed_df = table(
        spark,
        "row int, doc_id long, text string",
        [(index, *row) for index, row in enumerate(rows)],
    )
    return indexed_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_in_order(result_df: DataFrame) -> list[dict]:
    rows = sorted(result_df.toArrow().to_pylist(), key=lambda row: row["row"])
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = ("ka", "lo", "Mi", "ré", "ß", "ta", "日", "nu", "ver", "O")
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" ", " ", " ", ", ", ".\n", "  "]) for word in words
    )


def edge_case_documents(seed: int = 0) -> list[Document]:
    """Generate duplicate texts, shared passages, periodic and very long texts, nulls, and duplicate rows and IDs."""
    rng = random.Random(seed)
    passage = random_text(rng, 70)
    repeated_passage = random_text(rng, 60)
    overlapping_texts = [
        random_text(rng, rng.randrange(9))
        + passage[rng.randrange(40) :]
        + random_text(rng, 9)
        for _ in range(25)
    ]
    texts = [
        None,
        "",
        " \n\t",
        "one",
        passage,
        passage,
        passage.replace(" ", "\t "),
        *overlapping_texts,
        repeated_passage + "and " + repeated_passage,
        "a" * 700,
        "a" * 90 + "b" + "a" * 50,
        "ab " * 200,
        "x y " * 99 + "x x x y y",
        "é" * 99,
        "w" * 300 + " z",
        random_text(rng, 40_000) + passage,
        *(" ".join(rng.choices("abc", k=150)) for _ in range(6)),
    ]
    doc_ids = rng.sample(range(-20, 200), len(texts))
    duplicate_row = (300, random_text(rng, 50))
    return [
        *zip(doc_ids, texts),
        duplicate_row,
        duplicate_row,
        (301, random_text(rng, 50)),
        (301, passage),
        (None, repeated_passage),
        (None, None),
    ]


def repeated_window_masks(
    doc_ids, sequences, window_size: int, keep_first: bool
) -> list[np.ndarray]:
    """Return a boolean mask per sequence, marking the elements covered by a duplicate window."""
    occurrences_by_window = defaultdict(list)
    for row, (doc_id, sequence) in enumerate(zip(doc_ids, sequences)):
        for start in range(len(sequence) - window_size + 1):
            occurrences_by_window[sequence[start : start + window_size]].append(
                (float("inf") if doc_id is None else doc_id, start, row)
            )
    masks = [np.zeros(len(sequence), bool) for sequence in sequences]
    for occurrences in occurrences_by_window.values():
        first_occurrence = min(occurrences)[:2]
        for doc_id, start, row in occurrences:
            if (
                (doc_id, start) > first_occurrence
                if keep_first
                else len(occurrences) > 1
            ):
                masks[row][start : start + window_size] = True
    return masks


def connected_components(
    num_rows: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return each row's connected component as a set of row indices."""
    components = [{row} for row in range(num_rows)]
    for a, b in combinations(range(num_rows), 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return components


def token_ids(
    vocabulary: str, texts: Sequence[str | None], eos_token_id: int
) -> list[list[int]]:
    """Tokenize each text without chunking and append the EOS token ID."""
    encodings = _tokenizer(vocabulary).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_token_id] for encoding in encodings]


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
