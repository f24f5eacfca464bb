"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` tables. All
stages except the last preserve the input columns. Null and empty texts pass through every stage, extra columns are
preserved regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from fareloom.llm.decontamination import find_contamination
from fareloom.llm.jaccard import drop_near_duplicates
from fareloom.llm.queries import (
    TOXICITY_THRESHOLD,
    list_packed_pieces,
    read_table,
    fit_toxicity_model,
)
from fareloom.llm.suffix_dedup import remove_repeated_bytes
from fareloom.llm.toxicity import predict_severity
from fareloom.session import get_session, materialize

# Roughly 50 English tokens, well below the length of 50 words.
MIN_REPEAT_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labels. Duplicate rows are kept or dropped together."""
    scored_df = predict_severity(
        _stash_original_columns(docs), fit_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(col("expected_severity") <= TOXICITY_THRESHOLD).select(
        "given.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated passages, and drop documents that this reduces to whitespace.

    Duplicate rows have the same spans removed.
    """
    passthrough_struct = struct(
        *(_quoted_col(name) for name in docs.columns if name != "text")
    ).alias("given")
    deduped_df = remove_repeated_bytes(
        docs.select("doc_id", "text", passthrough_struct), MIN_REPEAT_BYTES
    )
    is_modified = size("removed_spans") > 0
    deduped_text = col("kept_bytes").cast("string")
    columns = {name: col("given")[name] for name in docs.columns}
    columns["text"] = when(is_modified, deduped_text).otherwise(col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length(deduped_text)).otherwise(
            columns["n_chars"]
        )
    return deduped_df.filter(~is_modified | deduped_text.rlike(r"\S")).select(
        *(column.alias(name) for name, column in columns.items())
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows are kept or dropped together."""
    contamination_df = find_contamination(
        _stash_original_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("n_hit = 0").select("given.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed pieces with token ids and sequence positions. Empty text yields only the end token."""
    return list_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _stash_original_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, plus the original row as a struct so operator output columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("given"))


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the pieces of the sequences"
    )
    options = parser.parse_args()
    run(get_session(), options.data_dir).write.parquet(options.output)
