"""Run the declared checks and count their failures. A failed check does not stop other checks or fail the job."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from fareloom.defaults import AS_OF
from fareloom.plans.catalog import MODELS
from fareloom.plans.snapshots import SNAPSHOT_TABLE_NAME, stored_snapshot
from fareloom.plans.warehouse import Warehouse
from fareloom.quality.checks import count_failures, required_tables
from fareloom.quality.declared import CHECKS
from fareloom.session import in_parallel


def checks_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check the raw tables as ingested, before cleaning and deduplication."""
    return run_checks(Warehouse(spark, raw_dir), "source")


def checks_staging(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the staging models, including their referential integrity."""
    return run_checks(Warehouse(spark, raw_dir, warehouse_dir), "staging")


def checks_intermediate(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Check the intermediate models."""
    return run_checks(Warehouse(spark, raw_dir, warehouse_dir, as_of), "intermediate")


def checks_marts(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Check the star schema's keys and accepted values, and three business rules on the fact table."""
    return run_checks(Warehouse(spark, raw_dir, warehouse_dir, as_of), "marts")


def checks_snapshot(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check all versions in the driver snapshot."""
    return run_checks(Warehouse(spark, raw_dir, warehouse_dir), "snapshot")


def warehouse_test_run(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the warehouse, run all checks against it, and return a summary per table.

    Individual check results are written to `audit/check_results`.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, as_of)
    in_parallel(
        spark, [partial(warehouse.build, MODELS), partial(stored_snapshot, warehouse)]
    )
    results_table = warehouse.stored_in(
        "audit", "check_results", ["table_name", "column_name", "check_name"]
    )
    layer = coalesce(
        *(
            when(col("table_name").isin(*tables), name)
            for name, tables in CHECKS.items()
        )
    )
    return (
        results_table.read(results_table.replace(run_checks(warehouse, *CHECKS)))
        .groupBy("table_name", layer.alias("layer"))
        .agg(
            count("*").alias("checks_run"),
            count_if(col("failures") > 0).alias("checks_failed"),
            F.sum("failures").alias("failures"),
        )
        .withColumn("status", _status())
    )


def run_checks(warehouse: Warehouse, *layers: str) -> DataFrame:
    """Return one row per declared check in the given layers, with its failure count and 'pass' or 'fail' status."""
    checks = {
        table: table_checks
        for layer in layers
        for table, table_checks in CHECKS[layer].items()
    }
    names = [name for name in required_tables(checks) if name != SNAPSHOT_TABLE_NAME]
    tables = dict(zip(names, warehouse.tables(*names)))
    if SNAPSHOT_TABLE_NAME in checks:
        tables[SNAPSHOT_TABLE_NAME] = stored_snapshot(warehouse)
    return count_failures(checks, tables).withColumn("status", _status())


def _status() -> Column:
    return when(col("failures") > 0, "fail").otherwise("pass")
