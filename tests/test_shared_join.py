"""Tests that a build joins trips and payments once and writes the same rows as a separate join per model."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrameWriter

from fareloom.plans.builds import warehouse_full_build
from fareloom.plans.warehouse import Warehouse
from tests.support import (
    assert_same,
    expected_result,
    write_raw_files,
    physical_plan,
    rows_of,
    stopped_before,
)

STAGING_MODELS = ("stg_trips", "stg_payments")
TRIP_PAYMENT_MODELS = ("int_trips_revenue", "int_trips_flagged", "fct_trips")
SYNC_METADATA = {"synced_at": datetime(2025, 4, 9)}


def test_full_build_joins_trips_and_payments_once(
    spark, messy_dir, warehouse_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet
    joins_by_table = {}

    def capture_joins_and_write(writer, path, **kwargs):
        table_name = re.search(r"(\w+)/parts/", path)[1]
        joins_by_table[table_name] = re.findall(
            r"^\(\d+\) (\w+Join)", physical_plan(writer._df), re.MULTILINE
        )
        original_write(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_joins_and_write)
    warehouse_full_build(spark, messy_dir, warehouse_dir)
    assert [joins_by_table[name] for name in TRIP_PAYMENT_MODELS] == [
        ["SortMergeJoin"],
        [],
        [],
    ]
    for name in TRIP_PAYMENT_MODELS:
        assert_same(
            Warehouse(spark, messy_dir, warehouse_dir).table(name),
            expected_result(messy_dir, name),
        )


def test_fact_table_does_not_reuse_join_of_stale_trips(spark, tmp_path, warehouse_dir):
    warehouse = Warehouse(
        spark,
        write_raw_files(tmp_path, trips_raw=[{"trip_id": 1, **SYNC_METADATA}]),
        warehouse_dir,
    )
    warehouse.build([*STAGING_MODELS, "int_trips_enriched"])
    write_raw_files(tmp_path, trips_raw=[{"trip_id": 2, **SYNC_METADATA}])
    built_models = warehouse.build([*STAGING_MODELS, *TRIP_PAYMENT_MODELS])
    assert [built_models[name].count() for name in TRIP_PAYMENT_MODELS] == [1, 1, 2]


def test_new_payments_are_flagged_even_if_revenue_model_fails(
    spark, tmp_path, warehouse_dir
):
    warehouse = Warehouse(
        spark,
        write_raw_files(tmp_path, trips_raw=[{"trip_id": 1, **SYNC_METADATA}]),
        warehouse_dir,
    )
    warehouse.build([*STAGING_MODELS, "int_trips_enriched", *TRIP_PAYMENT_MODELS])
    write_raw_files(
        tmp_path,
        payments_raw=[
            {"payment_id": payment_id, "trip_id": 1, **SYNC_METADATA}
            for payment_id in (1, 2)
        ],
    )
    with stopped_before("int_trips_revenue", version=2):
        warehouse.build(["stg_payments", *TRIP_PAYMENT_MODELS])
    assert rows_of(
        warehouse.table("int_trips_flagged").select("trip_id", "has_duplicate_payment")
    ) == [(1, True)]
