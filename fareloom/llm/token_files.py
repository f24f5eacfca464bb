"""Store the token ids of a corpus, sorted by document id, in indexed files of `patched_frames` blocks.

File layout, with all numbers stored as little-endian 64-bit integers:

    the encoded blocks
    the byte offset of each block, followed by the end offset of the last block
    the id of each document, with the maximum value as the null sentinel
    the token offset of each document, followed by the end offset of the last document
    the block count, the document count, and `MAGIC`

A Parquet manifest lists the files in order. Spark commits it last, so readers never see files from failed tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from fareloom.llm import arrays, patched_frames
from fareloom.llm.corpus import DOC_KEY, NULL_ID, Corpus
from fareloom.llm.encoders import Encoder
from fareloom.llm.patched_frames import IDS_PER_BLOCK
from fareloom.llm.runtime import Workspace, prepare_session
from fareloom.llm.storage import Location, create_file, open_file
from fareloom.session import get_shuffle_parallelism

MAGIC = b"PFORIDS1"
IDS_PER_BATCH = 1 << 18

_INT64_DTYPE = np.dtype("<i8")
_MANIFEST_SCHEMA = "name string, n_documents long, n_tokens long, start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    percentile: float = 90,
    ids_per_file: int = 1 << 27,
    id_column: str = "doc_id",
    content_column: str = "text",
) -> None:
    """Encode all rows and write them to a new folder, rolling over to a new file once `ids_per_file` is reached.

    Null content is treated as empty, and duplicate rows are preserved. Other columns are ignored, and an empty table
    produces an empty manifest. See `fareloom.llm.corpus` for the ordering of null or tied ids and for long texts.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must lie between 0 and 100.")
    corpus = Corpus(docs, id_column, content_column)
    df = corpus.rows.select(*DOC_KEY, corpus.content.alias("content"))
    df = df.repartitionByRange(
        get_shuffle_parallelism(corpus.spark), *DOC_KEY
    ).sortWithinPartitions(*DOC_KEY)
    write_partition = partial(
        _written, encoder, Location(corpus.spark, folder).uri, percentile, ids_per_file
    )
    files_df = df.mapInArrow(
        write_partition, "name string, n_documents long, n_tokens long"
    )
    with Workspace(corpus.spark, "token-files") as workspace:
        files_df = workspace.table(
            files_df.withColumn("place", monotonically_increasing_id())
        )
        # An unpartitioned window is safe here because there is only one row per file.
        running_total = F.sum("n_tokens").over(Window.orderBy("place"))
        files_df.withColumn("start", running_total - col("n_tokens")).drop(
            "place"
        ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
    prepare_session(spark)
    manifest_df = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .repartition(get_shuffle_parallelism(spark))
    )
    return manifest_df.mapInArrow(
        partial(_read_documents, Location(spark, folder).uri), _DOCUMENTS_SCHEMA
    )


class TokenFile:
    """Random-access reader for a single token file, for use in training data loaders."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = max(0, file.size() - 2 * _INT64_DTYPE.itemsize - len(MAGIC))
        trailer = file.read_at(file.size() - trailer_offset, trailer_offset)
        if not trailer.endswith(MAGIC):
            raise ValueError("This is no token file, or it is cut short.")
        n_blocks, n_documents = np.frombuffer(trailer, _INT64_DTYPE, 2).tolist()
        index_bytes = (n_blocks + 2 * n_documents + 2) * _INT64_DTYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_bytes, trailer_offset - index_bytes), _INT64_DTYPE
        )
        self._block_bounds, self.document_ids, self.document_bounds = np.split(
            index, [n_blocks + 1, -n_documents - 1]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in [start, end), reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.document_bounds[-1]:
            raise IndexError(f"The file has no ids from {start} to {end}.")
        if start == end:
            return np.zeros(0, np.uint32)
        bounds = self._block_bounds[
            start // IDS_PER_BLOCK : (end - 1) // IDS_PER_BLOCK + 2
        ]
        data = np.frombuffer(
            self._file.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return patched_frames.decode(data, bounds[:-1] - bounds[0])[
            start % IDS_PER_BLOCK :
        ][: end - start]


class _TokenFileWriter:
    def __init__(self, file: pa.NativeFile, percentile: float):
        self._file, self._percentile = file, percentile
        self._waiting = np.zeros(0, np.uint32)
        self._block_sizes = [np.zeros(0, np.int64)]
        self._document_ids = []
        self._document_sizes = []
        self.n_documents = self.n_tokens = 0

    def add(
        self, document_ids: np.ndarray, token_ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        self._document_ids.append(document_ids.copy())
        self._document_sizes.append(np.diff(bounds))
        self.n_documents += len(document_ids)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % IDS_PER_BLOCK]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        block_bounds, document_bounds = (
            arrays.lengths_to_bounds(np.concatenate(sizes))
            for sizes in (self._block_sizes, self._document_sizes)
        )
        index = np.concatenate(
            [
                block_bounds,
                *self._document_ids,
                document_bounds,
                [len(block_bounds) - 1, self.n_documents],
            ]
        )
        self._file.write(index.astype(_INT64_DTYPE).tobytes() + MAGIC)

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), IDS_PER_BATCH):
            data, bounds = patched_frames.encode(
                token_ids[start : start + IDS_PER_BATCH], self._percentile
            )
            self._file.write(data)
            self._block_sizes.append(np.diff(bounds))


def _written(
    encoder: Encoder,
    folder: str,
    percentile: float,
    ids_per_file: int,
    batches: Iterator,
) -> Iterator:
    for first_batch in batches:
        filename = f"{uuid.uuid4().hex}.pfor"
        with create_file(f"{folder}/{filename}") as file:
            writer = _TokenFileWriter(file, percentile)
            for batch in chain([first_batch], batches):
                writer.add(batch["doc"].to_numpy(), *encoder(batch["content"])[:2])
                if writer.n_tokens >= ids_per_file:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "name": [filename],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{entry['name']}") as file:
            reader = TokenFile(file)
            for start, end in arrays.chunk_ranges(
                reader.document_bounds, IDS_PER_BATCH
            ):
                document_ids, bounds = (
                    reader.document_ids[start:end],
                    reader.document_bounds[start : end + 1],
                )
                token_ids = reader.ids(bounds[0], bounds[-1]).astype("<u4", copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(document_ids, mask=document_ids == NULL_ID),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": arrays.to_binary_array(token_ids, bounds - bounds[0]),
                    }
                )
