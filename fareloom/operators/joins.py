"""Skew-resistant joins that avoid sending all rows of a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fareloom.session import get_shuffle_parallelism
from fareloom.sources.files import input_size_at_most

BROADCAST_FILE_BYTES = 8 * 1024 * 1024
MAX_SALTED_KEYS = 64
SALTS_PER_TASK = 4


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    spread_by: str,
    null_matches: bool = False,
) -> DataFrame:
    """Left-join a dimension, using a broadcast join if its input files are small and a salted join otherwise.

    The dimension must have at most one row per join key, and no more rows than its input files.
    """
    if input_size_at_most(dimension, BROADCAST_FILE_BYTES):
        return join_on(df, broadcast(dimension), key, "left", null_matches)
    return salted_join(df, dimension, key, "left", spread_by, null_matches)


def salted_join(
    df: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    how: str,
    spread_by: str,
    null_matches: bool = False,
) -> DataFrame:
    """Shuffle-join a dimension that has at most one row per join key, salting the hot keys.

    Rows with the most frequent keys are distributed across all tasks by a hash of `spread_by`, and their dimension
    rows are replicated for each salt value. All other keys are joined as usual.
    """
    num_salts = SALTS_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    is_hot = array_contains(_hot_key_hashes(df, key), xxhash64(*key))
    salted = df.withColumn(
        "_salt", when(is_hot, pmod(F.hash(spread_by), lit(num_salts))).otherwise(0)
    )
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return join_on(salted, replicated, [*key, "_salt"], how, null_matches).drop("_salt")


def join_on(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    null_matches: bool = False,
    provided: Column | None = None,
) -> DataFrame:
    """Join on identically named key columns, keeping the left ones. `null_matches` enables null-safe equality.

    `provided` is an additional join condition.
    """
    right_aliases = {name: f"_other_{name}" for name in key}
    equality_op = "<=>" if null_matches else "="
    key_condition = " and ".join(
        f"`{name}` {equality_op} `{alias}`" for name, alias in right_aliases.items()
    )
    join_condition = (
        expr(key_condition) if provided is None else expr(key_condition) & provided
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def _hot_key_hashes(df: DataFrame, key: Sequence[str]) -> Column:
    """Return the hashes of the most frequent keys. Spark's adaptive skew join can handle the remaining keys."""
    counts = df.groupBy(xxhash64(*key).alias("key_hash")).count()
    return (
        counts.orderBy(desc("count"), "key_hash")
        .limit(MAX_SALTED_KEYS)
        .agg(collect_list("key_hash"))
        .scalar()
    )
