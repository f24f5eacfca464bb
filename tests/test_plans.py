"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from fareloom.jobs import JOBS
from fareloom.models import staging
from fareloom.plans.catalog import MODELS
from fareloom.plans.loads import filter_after_watermark
from fareloom.plans.warehouse import Warehouse
from tests.support import physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BroadcastExchange",
    "EvalPython",
    "CollectLimit",
)
REPORTS = [
    name for name, job in JOBS.items() if job.__module__.startswith("fareloom.reports")
]


def count_operators(plan: str, pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {pattern}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", [*MODELS, *REPORTS, "orphan_references", "trips_with_driver_version"]
)
def test_large_table_plans_have_no_unscalable_operators(
    spark, empty_dir, as_if_large, name
):
    plan = physical_plan(
        Warehouse(spark, empty_dir).table(name)
        if name in MODELS
        else JOBS[name](spark, empty_dir)
    )
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def test_staging_uses_partial_aggregation_before_single_shuffle(spark, empty_dir):
    plan = physical_plan(Warehouse(spark, empty_dir).table("stg_trips"))
    assert count_operators(plan, "Exchange") == 1 and "partial_max" in plan


def test_watermark_and_sync_cutoff_are_pushed_down(spark, empty_dir):
    raw_df = Warehouse(spark, empty_dir, synced_through=datetime(2025, 6, 1)).table(
        "trips_raw"
    )
    plan = physical_plan(
        staging.TRIPS.stage(
            filter_after_watermark(
                raw_df, "updated_at", datetime(2025, 5, 4), lookback_hours=72
            )
        )
    )
    assert (
        "LessThanOrEqual(synced_at,2025-06-01T00:00), GreaterThan(updated_at,2025-05-01T00:00)"
        in plan
    )


def test_fact_table_uses_one_join_and_reports_prune_unused_joins(spark, empty_dir):
    assert (
        count_operators(
            physical_plan(Warehouse(spark, empty_dir).table("fct_trips")), r"\w+Join"
        )
        == 1
    )
    assert (
        count_operators(physical_plan(JOBS["surge_impact"](spark, empty_dir)), "Scan")
        == 1
    )
    assert (
        count_operators(
            physical_plan(JOBS["driver_churn_tracking"](spark, empty_dir)), "Window"
        )
        == 0
    )


def test_stored_trips_are_enriched_and_written_without_a_shuffle(
    spark, messy_dir, monkeypatch
):
    warehouse = Warehouse(spark, messy_dir)
    original_write = DataFrameWriter.parquet
    plans = []
    warehouse.publish("stg_trips")

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    warehouse.publish("int_trips_enriched")
    assert re.findall(r"partitioning\((\w+)", plans[0]) == ["city_id"]


@pytest.mark.parametrize("name", ["checks_sources", "checks_staging"])
def test_checks_scan_each_table_once_without_joins(spark, empty_dir, name):
    plan = physical_plan(JOBS[name](spark, empty_dir))
    assert (count_operators(plan, "Scan"), count_operators(plan, r"\w+Join")) == (6, 0)
