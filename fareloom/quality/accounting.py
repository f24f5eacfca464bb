"""Row count reconciliation between the raw and staging layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from fareloom.models import staging
from fareloom.operators.unions import with_labels, union_by_name
from fareloom.sources.raw import read_raw


def staging_row_accounting(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count each table's raw rows by outcome: null key, duplicate, superseded by a newer version, or staged.

    The four counts sum to the raw row count and explain why staging has fewer rows than the source.
    """
    return union_by_name(
        with_labels(
            _reconcile_row_counts(read_raw(spark, raw_dir, spec.source), spec),
            source_table=spec.source,
        )
        for spec in staging.ALL
    )


def _reconcile_row_counts(raw_df: DataFrame, spec: staging.StagingSpec) -> DataFrame:
    cleaned_df = spec.clean(raw_df)
    key_counts_df = (
        cleaned_df.groupBy(*cleaned_df.columns)
        .count()
        .groupBy(spec.key)
        .agg(F.sum("count").alias("rows"), count("*").alias("versions"))
    )
    null_key_df = raw_df.filter(col(spec.key).isNull()).select(lit(1).alias("rows"))
    row_count = col("rows")
    version_count = col("versions")
    return (
        key_counts_df.unionByName(null_key_df, allowMissingColumns=True)
        .agg(
            F.sum(row_count).alias("raw_rows"),
            count_if(version_count.isNull()).alias("rows_without_key"),
            F.sum(row_count - version_count).alias("repeated_rows"),
            F.sum(version_count - 1).alias("superseded_rows"),
            count(version_count).alias("staged_rows"),
        )
        .fillna(0)
    )
