"""Count the tokens per document in flat token files, which contain only token ids and have no index.

Files are split into blocks, and each block is scanned independently for the end-of-document id. A prefix scan over one
summary row per block then computes the number of preceding documents and the end offset of the last one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence

from fareloom.llm import arrays
from fareloom.llm.runtime import Workspace, prepare_session
from fareloom.llm.storage import open_file
from fareloom.session import get_shuffle_parallelism

_BLOCKS_SCHEMA = "path string, first long, ends array<long>, open_tail boolean"


def count_tokens(
    files_df: DataFrame, end_id: int, id_type: str = "<u2", block_ids: int = 1 << 22
) -> DataFrame:
    """Count the tokens per document in the files that `files_df` lists by `path` (a URI) and `length` (in bytes).

    Returns one row per document with `path`, `position` (its index in the file), `start` (its token offset),
    `n_tokens` (including the end id) and `terminated`, which is false for trailing tokens after a file's last end id.

    Files are deduplicated by path. Empty files and rows with a null path or length produce no documents, and other
    columns are ignored. Trailing bytes that don't form a complete id aren't counted. A document may span any number
    of blocks, so memory is bounded by `block_ids`.
    """
    spark = files_df.sparkSession
    prepare_session(spark)
    sizes_df = (
        files_df.filter("path is not null")
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    sizes_df = sizes_df.selectExpr(
        "path", f"length div {np.dtype(id_type).itemsize} as total"
    ).filter("total > 0")
    blocks_df = sizes_df.withColumn(
        "first", explode(sequence(lit(0), col("total") - 1, lit(block_ids)))
    )
    blocks_df = blocks_df.repartition(get_shuffle_parallelism(spark), "path", "first")
    with Workspace(spark, "separators") as workspace:
        ends_df = workspace.result(
            blocks_df.mapInArrow(
                partial(_find_document_ends, end_id, np.dtype(id_type), block_ids),
                _BLOCKS_SCHEMA,
            )
        )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = ends_df.selectExpr(
        "path", "first", "size(ends) as documents", "array_max(ends) as last_end"
    ).select(
        "path",
        "first",
        coalesce(F.sum("documents").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(0)).alias("end_before"),
    )
    documents_df = ends_df.join(offsets_df, ["path", "first"]).selectExpr(
        "path",
        "documents_before",
        "if(open_tail, size(ends) - 1, -1) as open_place",
        "posexplode(arrays_zip(slice(array_prepend(ends, end_before), 1, size(ends)), ends)) as (place, span)",
    )
    start, end = col("span.0"), col("span.ends")
    return documents_df.select(
        "path",
        expr("documents_before + place").alias("position"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        expr("place != open_place").alias("terminated"),
    )


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` and `length` of files in a folder or matching a glob pattern, without reading their contents."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("_metadata.file_path as path", "length")
    )


def _find_document_ends(
    end_id: int, id_type: np.dtype, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for block in (row for batch in batches for row in batch.to_pylist()):
        start = block["first"]
        end = min(block["first"] + block_ids, block["total"])
        with open_file(block["path"]) as file:
            token_ids = np.frombuffer(
                file.read_at(
                    (end - start) * id_type.itemsize, start * id_type.itemsize
                ),
                id_type,
            )
        if len(token_ids) < end - start:
            raise OSError(f"{block['path']} is shorter than it is listed.")
        is_unterminated = bool(end == block["total"] and token_ids[-1] != end_id)
        document_ends = np.append(
            np.flatnonzero(token_ids == end_id) + start + 1,
            np.full(int(is_unterminated), end),
        )
        yield pa.record_batch(
            {
                "path": [block["path"]],
                "first": [start],
                "ends": arrays.to_list_array(document_ends, [0, len(document_ends)]),
                "open_tail": [is_unterminated],
            }
        )
