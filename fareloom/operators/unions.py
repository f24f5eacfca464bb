"""Helpers for unioning DataFrames and aligning their schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name.

    Spark analyses the whole plan at every union, so the inputs are combined as a balanced tree rather than a chain.
    """
    dfs = list(dfs)
    mid = len(dfs) // 2
    return (
        union_by_name(dfs[:mid]).unionByName(union_by_name(dfs[mid:]))
        if mid
        else dfs[0]
    )


def with_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def align_to_schema(template: DataFrame, df: DataFrame) -> DataFrame:
    """Select exactly the template's columns, filling missing ones with null to support schema evolution."""
    return (
        template.filter("false")
        .unionByName(df, allowMissingColumns=True)
        .select(*template.columns)
    )
