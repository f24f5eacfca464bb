"""Query and maintenance tools for an existing warehouse."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareloom.defaults import AS_OF
from fareloom.plans.warehouse import Warehouse
from fareloom.session import in_parallel
from fareloom.sources.tables import find_tables


def sql(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    query: str,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run Spark SQL over the raw tables and models. Other tables are named `<area>_<name>`, e.g. live_fraud_alerts."""
    Warehouse(spark, raw_dir, warehouse_dir, as_of).register_views()
    return spark.sql(query)


def compact_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact each upserted table into a single folder for faster reads and compatibility with any Parquet reader.

    Stop any jobs that write to the tables first.
    """
    tables = find_tables(spark, warehouse_dir)
    versions = in_parallel(
        spark, (partial(table.compact, whole=True) for table in tables)
    )
    folders = [
        (table.path, folder)
        for table, version in zip(tables, versions)
        for folder in table.part_folders(version)
    ]
    return spark.createDataFrame(folders, "table_path string, parquet_folder string")


def unused_folders(
    spark: SparkSession, warehouse_dir: str, keep_versions: int = 10
) -> DataFrame:
    """List the folders not referenced by any table's latest `keep_versions` versions, for a retention job to delete.

    Retain enough versions to cover the longest-running reader and any derived table that has yet to catch up.
    """
    tables = find_tables(spark, warehouse_dir)
    folders = [
        (table.path, folder)
        for table in tables
        for folder in table.unused_folders(keep_versions)
    ]
    return spark.createDataFrame(folders, "table_path string, unused_folder string")
