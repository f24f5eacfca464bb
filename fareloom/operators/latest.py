"""Deduplicate records, keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fareloom.operators.unions import align_to_schema


def version_sort_key(
    columns: Sequence[str], key: Sequence[str], order_by: str | None
) -> Column:
    """Build the version sort key: `order_by`, then the other non-key columns from left to right. Nulls sort lowest."""
    leading_cols = [order_by] if order_by else []
    sort_cols = [
        *leading_cols,
        *(name for name in columns if name not in key and name != order_by),
    ]
    return expr(f"struct(`{'`, `'.join(sort_cols)}`)")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Return the latest row for each key, as ranked by `version_sort_key`.

    The ordering is total, so input order and duplicates don't affect the result. Partial aggregation runs before
    the shuffle, so a key with millions of duplicates shuffles only one row per input task.
    """
    latest = df.groupBy(*key).agg(
        F.max(version_sort_key(df.columns, key, order_by)).alias("_winner")
    )
    return latest.selectExpr(
        *(f"`{name}`" if name in key else f"_winner.`{name}`" for name in df.columns)
    )


def filter_new_or_updated(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """Return incoming rows that have a new key or rank above the existing row. Both inputs must be unique by key."""
    sort_key = version_sort_key(incoming.columns, key, order_by)
    existing_versions = align_to_schema(incoming, existing).select(
        *key, sort_key.alias("_held")
    )
    return (
        incoming.join(existing_versions, list(key), "left")
        .filter(col("_held").isNull() | (sort_key > col("_held")))
        .select(*incoming.columns)
    )
