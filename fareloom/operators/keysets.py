"""Filter a large table by the keys of a much smaller batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    unix_date,
    xxhash64,
)

from fareloom.operators.joins import join_on, salted_join
from fareloom.session import materialize

# Maximum number of rows a key set broadcasts, either as keys or as 64-bit bitmap words.
BROADCAST_KEYS = 1_000_000

# Bits per key in a hashed bitmap, up to the broadcast limit. Below two bits per key it isn't worth building.
BITS_PER_HASH = 16

# Filter ids by several ranges rather than one, so that an old outlier id doesn't force a scan of everything in
# between. Ranges are split at the gaps between blocks of ids.
MAX_RANGES = 16
BLOCK_BITS = 20
MAX_BLOCKS = 10_000


class KeySet:
    """A set of fixed-width keys, such as ids and timestamps. Duplicates are allowed and matching is null-safe.

    The constructor eagerly counts the keys and computes their ranges. The keys are re-read on every use, so they
    should come directly from files.

    A set that is too large to broadcast is encoded as a bitmap to avoid shuffling the target table. If the last key
    column holds densely clustered ids or dates, each key gets its own bit and the bitmap is exact. Otherwise keys are
    hashed to bits, and a semi join with the keys removes the false positives.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self.count, *column_stats = keys.agg(
            count("*"), *map(_key_bounds, keys.columns)
        ).collect()[0]
        self._has_null = any(stats.has_null for stats in column_stats)
        self._in_range = reduce(and_, map(self._covers, keys.columns, column_stats))
        self._bitmap, self._is_exact = (
            self._packed() if self.count > BROADCAST_KEYS else (None, False)
        )

    def pick(self, df: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Return the rows whose key is in the set. Pass a `spread_by` column to salt by if the keys may be skewed.

        The range filters are pushed down to the scan. Ids increase over time and changes affect recent records, so
        Parquet statistics prune nearly all of a table stored in key order. Poor pruning only affects performance.
        """
        candidates = df.filter(self._in_range)
        key = self._keys.columns
        if self.count <= BROADCAST_KEYS:
            return join_on(
                candidates, broadcast(self._keys), key, "left_semi", self._has_null
            )
        if self._bitmap:
            candidates = self._bitmap.pick(candidates)
        if self._is_exact:
            return candidates
        if spread_by:
            return salted_join(
                candidates,
                self._keys.distinct(),
                key,
                "left_semi",
                spread_by,
                self._has_null,
            )
        return join_on(
            candidates, self._keys.distinct(), key, "left_semi", self._has_null
        )

    def _packed(self) -> tuple[_Bitmap | None, bool]:
        """Return a bitmap small enough to broadcast, or None, and whether it is exact (has no false positives)."""
        (*leading_cols, last_col), dtypes = self._keys.columns, dict(self._keys.dtypes)
        max_bits = 64 * BROADCAST_KEYS
        if dtypes[last_col] in ("bigint", "date") and self.count <= max_bits:
            position = (
                unix_date(last_col) if dtypes[last_col] == "date" else col(last_col)
            )
            exact_bitmap = _Bitmap(self._keys, position, leading_cols, self._has_null)
            if exact_bitmap.words.count() <= BROADCAST_KEYS:
                return exact_bitmap, True
        if 2 * self.count > max_bits:
            return None, False
        key_hash = xxhash64(
            *(col(name).cast(data_type) for name, data_type in dtypes.items())
        )
        return (
            _Bitmap(
                self._keys,
                pmod(key_hash, lit(min(BITS_PER_HASH * self.count, max_bits))),
            ),
            False,
        )

    def _covers(self, name: str, stats: Row) -> Column:
        """Build a range predicate on one column that every key in the set satisfies."""
        data_type = dict(self._keys.dtypes)[name]
        ranges = [(stats.low, stats.high)]
        if (
            data_type == "bigint"
            and stats.low
            and (int(stats.high) - int(stats.low)) >> BLOCK_BITS
        ):
            blocks = self._keys.dropna(subset=name).groupBy(
                shiftright(name, BLOCK_BITS)
            )
            block_bounds = blocks.agg(F.min(name), F.max(name)).take(MAX_BLOCKS + 1)
            if len(block_bounds) <= MAX_BLOCKS:
                ranges = _split_at_widest_gaps(
                    sorted(block[1:] for block in block_bounds)
                )
        predicates = [
            col(name).between(*(lit(bound).cast(data_type) for bound in bounds))
            for bounds in ranges
        ]
        return reduce(
            or_, [*predicates, col(name).isNull()] if stats.has_null else predicates
        )


class _Bitmap:
    """A sparse bitmap of key positions per group, stored as one row per non-zero word. Null has its own word."""

    def __init__(
        self,
        keys: DataFrame,
        position: Column,
        group_cols: Sequence[str] = (),
        has_null: bool = False,
    ):
        self._word = shiftright(position, 6)
        self._address = [*group_cols, "_word"]
        self._has_null = has_null
        offset = coalesce(position.bitwiseAND(63), lit(0)).cast("int")
        self._bit = call_function("shiftleft", lit(1).cast("bigint"), offset)
        words = keys.groupBy(*group_cols, self._word.alias("_word")).agg(
            bit_or(self._bit).alias("_bits")
        )
        self.words = materialize(words, "bitmap")

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose bit is set.

        Uses a semi join because Spark overestimates the output of other join types and would shuffle downstream joins.
        """
        indexed = df.withColumn("_word", self._word)
        is_set = col("_bits").bitwiseAND(self._bit) != 0
        words = broadcast(self.words)
        return join_on(
            indexed, words, self._address, "left_semi", self._has_null, provided=is_set
        ).drop("_word")


def _key_bounds(name: str) -> Column:
    """Aggregate a column's min, max and null flag. Bounds are strings to avoid time zone conversion on collect."""
    return expr(
        f"struct(string(min(`{name}`)) as low, string(max(`{name}`)) as high, bool_or(`{name}` is null) as has_null)"
    )


def _split_at_widest_gaps(blocks: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    splits = nlargest(
        MAX_RANGES - 1,
        range(1, len(blocks)),
        key=lambda i: blocks[i][0] - blocks[i - 1][1],
    )
    return [
        (blocks[start][0], blocks[end - 1][1])
        for start, end in pairwise([0, *sorted(splits), len(blocks)])
    ]
