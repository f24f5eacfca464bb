"""Edge-case handling shared by all corpus operators.

* Null text is treated as empty. Nulls in any other column are passed through unchanged.
* A document is identified by its id and text. Rows that match on both get the same result and tie in the ordering.
* Documents are ordered by integer id, nulls last. Different texts with the same id are ordered by hash.
* An output column overwrites an input column of the same name. No other name collisions are possible.
* Empty input produces an empty result with the usual schema.
* Text is never truncated. Task memory scales with the longest text, not with the number of texts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from fareloom.llm.runtime import repartition_small_input, prepare_session

DOC_KEY = ["doc", "tag"]
NULL_ID = 2**63 - 1


class Corpus:
    """Wraps a DataFrame, aliasing its columns by position to avoid collisions and adding the `DOC_KEY` columns."""

    def __init__(self, df: DataFrame, id_column: str | None, content_column: str):
        prepare_session(df.sparkSession)
        self.spark = df.sparkSession
        self._names = df.columns
        self._slots = [f"_{index}" for index in range(len(self._names))]
        self.id = (self.column(id_column) if id_column else lit(None)).cast("long")
        self.content = self.column(content_column)
        key_columns = {
            "doc": coalesce(self.id, lit(NULL_ID)),
            "tag": xxhash64(self.content),
        }
        self.rows = (
            repartition_small_input(df).toDF(*self._slots).withColumns(key_columns)
        )

    def column(self, name: str) -> Column:
        return col(self._slots[self._names.index(name)])

    @property
    def texts(self) -> DataFrame:
        return self.rows.select(*DOC_KEY, self.content.cast("binary").alias("text"))

    def restored(self, df: DataFrame, added: Mapping[str, Column]) -> DataFrame:
        """Select the input columns from `df` under their original names, followed by the `added` columns."""
        original = [
            col(slot).alias(name)
            for slot, name in zip(self._slots, self._names)
            if name.lower() not in added
        ]
        return df.select(
            *original, *(column.alias(name) for name, column in added.items())
        )
