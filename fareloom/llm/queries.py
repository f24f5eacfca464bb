"""Queries that run each operator with its production settings on a full table under `data_dir`."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    inline,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from fareloom.llm.decontamination import find_contamination
from fareloom.llm.embedding_dedup import cluster_embeddings
from fareloom.llm.encoders import TextEncoder, resolve_tokenizer_path
from fareloom.llm.jaccard import cluster_near_duplicates
from fareloom.llm.packing import SequenceLimits, pack_sequences
from fareloom.llm.recompression import remove_repeated_words
from fareloom.llm.suffix_dedup import remove_repeated_bytes
from fareloom.llm.token_counts import count_tokens, list_files
from fareloom.llm.token_files import read_token_files, write_token_files
from fareloom.llm.toxicity import SeverityModel, fit_severity, predict_severity
from fareloom.llm.url_filter import build_url_index, classify_urls
from fareloom.session import materialize, new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT_ID = 50256
# Every token of a plain document contributes to the loss, so the loss token limit equals the sequence length.
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=64, loss_tokens=2048)
TOXICITY_THRESHOLD = 0.5
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of 400-byte substrings duplicated in the corpus, and summarize the result per document."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_bytes(
        docs, length=400, keep_first=False, whole_characters=False
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.93, and flag the one kept per cluster."""
    clustered = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, group_column="label"
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("hit_items").cast("long").alias("n_items"),
        sha2(array_join("hit_items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of at most 2,048 tokens, and return the location of each piece."""
    pieces = list_packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    # A recomputed task may pack differently, so materialize to ensure readers never see a mix of two packings.
    return materialize(pieces.drop("ids"), "pieces")


def list_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return one row per piece, with its token ids and their checksum."""
    sequences = pack_sequences(
        docs,
        TextEncoder(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir), end_id=1),
        SEQUENCE_LIMITS,
    )
    piece_token_ids = expr("substring(ids, 4 * offset + 1, 4 * length)")
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        col("id").alias("doc_id"),
        "start",
        "length",
        crc32(piece_token_ids).alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        piece_token_ids.alias("ids"),
    )


def flat_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and token count of each document in a directory of flat files of 16-bit token ids."""
    return count_tokens(list_files(spark, data_dir), END_OF_TEXT_ID)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching URL rule. Pages that match no rule are allowed."""
    index = build_url_index(
        spark.createDataFrame(pa.table([*zip(*URL_RULES)], ["host", "path", "verdict"]))
    )
    return classify_urls(read_table(spark, data_dir, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping the first occurrence, and summarize the result per document."""
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir, "documents"), length=20
    )
    normalized_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word 4-gram sets have a Jaccard similarity of at least 0.85."""
    clustered = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to compressed token files, then read back each one's location and token id checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    encoder = TextEncoder(
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir), end_id=0
    )
    write_token_files(read_table(spark, data_dir, "documents"), encoder, output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on the labelled ones, and flag toxic documents."""
    predictions = predict_severity(
        read_table(spark, data_dir, "documents"), fit_toxicity_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id",
        "expected_severity",
        (col("expected_severity") > TOXICITY_THRESHOLD).alias("toxic"),
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    return fit_severity(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
        "toxic",
    )
