"""Tests for persisted warehouse builds: which tables they write or skip, and what downstream jobs read."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest

from fareloom.defaults import MONTHLY_RUNS
from fareloom.definitions import is_defined
from fareloom.jobs import JOBS
from fareloom.plans import builds, catalog
from fareloom.plans.warehouse import Warehouse
from tests.support import (
    assert_same,
    expected_result,
    write_raw_files,
    physical_plan,
    rows_of,
    scan_metric,
    stopped_before,
    latest_versions,
)


@pytest.fixture(scope="module")
def built(spark, samples, tmp_path_factory):
    dirs = str(samples / "sf0.01"), str(tmp_path_factory.mktemp("built"))
    builds.warehouse_full_build(spark, *dirs)
    return dirs


def test_models_are_listed_in_topological_order():
    names = list(catalog.MODELS)
    assert all(
        catalog.upstream(name) <= set(names[:index]) for index, name in enumerate(names)
    )


def test_unknown_tags_and_models_are_rejected_before_building(
    spark, empty_dir, warehouse_dir
):
    with pytest.raises(ValueError, match="marketing"):
        builds.warehouse_build_by_tag(
            spark, empty_dir, warehouse_dir, ["finance", "marketing"]
        )
    with pytest.raises(ValueError, match="stg_trip"):
        builds.warehouse_build_downstream(spark, empty_dir, warehouse_dir, ["stg_trip"])
    assert not Path(warehouse_dir).exists()


def test_each_layer_and_domain_has_its_own_directory(spark, built):
    assert {path.rpartition("/")[0] for path in latest_versions(spark, built[1])} == {
        "staging",
        "marts",
        "intermediate/operations",
        "intermediate/finance",
        "intermediate/drivers",
        "intermediate/riders",
    }


def test_partial_build_rebuilds_only_selected_tables(spark, built):
    versions_before = latest_versions(spark, built[1])
    builds.warehouse_build_by_tag(spark, *built, tags=["finance"])
    builds.warehouse_build_downstream(spark, *built, models=["int_driver_activity"])
    rebuilt = {
        Path(path).name
        for path, version in latest_versions(spark, built[1]).items()
        if version > versions_before[path]
    }
    assert rebuilt == {
        "int_trips_revenue",
        "int_rider_lifetime_value",
        "int_driver_activity",
        "dim_drivers",
    }


def test_downstream_build_rebuilds_dependent_marts(spark, built):
    assert catalog.select_with_downstream(["int_trips_flagged"]) == [
        "int_trips_flagged",
        "fct_trips",
    ]
    assert {"fct_trips", "dim_drivers", "dim_riders"} < set(
        catalog.select_with_downstream(["int_trips_enriched"])
    )
    versions_before = latest_versions(spark, built[1])
    builds.warehouse_build_downstream(spark, *built, models=["int_trips_revenue"])
    rebuilt = {
        Path(path).name
        for path, version in latest_versions(spark, built[1]).items()
        if version > versions_before[path]
    }
    assert rebuilt == {"int_trips_revenue", "fct_trips"}


def test_date_filter_prunes_fact_table_files(spark, built):
    fact_df = Warehouse(spark, *built).table("fct_trips")
    assert (
        scan_metric(
            fact_df.filter("trip_date between '2025-03-04' and '2025-03-06'"),
            "numFiles",
        )
        == 3
    )


def test_stored_tables_match_fresh_run_for_different_as_of_date(spark, built):
    def assert_matches_fresh_run(name: str) -> None:
        later_date = date(2025, 7, 20)
        stored_df = JOBS[name](spark, *built, as_of=later_date)
        fresh_df = JOBS[name](spark, built[0], as_of=later_date)
        assert_same(stored_df.drop("segment"), fresh_df.drop("segment"))

    reports = (
        "top_drivers_by_revenue",
        "driver_churn_tracking",
        "rider_value_by_activity",
        "referral_performance",
        "star_revenue_breakdown",
        "rider_segments",
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(assert_matches_fresh_run, reports))
        list(pool.map(assert_matches_fresh_run, ("dim_drivers", "dim_riders")))
    december_warehouse = Warehouse(spark, *built, as_of=date(2025, 12, 1))
    assert december_warehouse.table("dim_riders").filter("is_active").isEmpty()
    assert (
        december_warehouse.table("dim_drivers")
        .filter("not is_churned and last_trip_date is not null")
        .isEmpty()
    )


def test_reports_and_checks_on_stored_tables_match_expected_results(spark, built):
    def assert_matches_expected(name: str) -> None:
        assert_same(JOBS[name](spark, *built), expected_result(built[0], name))

    job_names = [
        name
        for name, job in JOBS.items()
        if job.__module__.startswith(("fareloom.reports", "fareloom.quality"))
        and "warehouse_dir" in inspect.signature(job).parameters
        and is_defined(name)
    ]
    assert_matches_expected(job_names.pop(job_names.index("warehouse_test_run")))
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(assert_matches_expected, job_names))


def test_report_prunes_unused_columns_of_stored_fact_table(spark, built):
    plan = physical_plan(JOBS["corporate_personal_revenue"](spark, *built))
    assert (
        "struct<net_revenue:decimal(18,2),revenue_type:string,is_revenue_realised:boolean>"
        in plan
    )
    assert "Join" not in plan


def test_interrupted_scheduled_run_completes_on_restart(
    spark, messy_dir, warehouse_dir
):
    with stopped_before("int_surge_thresholds", version=2):
        builds.warehouse_scheduled_run(spark, messy_dir, warehouse_dir)
    versions = latest_versions(spark, warehouse_dir)
    assert (versions["marts/fct_trips"], versions["marts/dim_riders"]) == (1, 2)

    resumed_df = builds.warehouse_scheduled_run(
        spark, messy_dir, warehouse_dir, MONTHLY_RUNS[1:2]
    )
    expected_df = spark.createDataFrame(
        expected_result(messy_dir, "warehouse_scheduled_run")
    ).filter("run_number = 2")
    assert_same(resumed_df.drop("run_number"), expected_df.drop("run_number"))
    assert "Join" not in physical_plan(
        Warehouse(spark, messy_dir, warehouse_dir).table("stg_trips")
    )


def test_scheduled_run_does_not_rewrite_unchanged_month_partitions(
    spark, tmp_path, warehouse_dir
):
    def load_batch(*trip_months):
        raw_trips = [
            {"trip_id": trip_id, "updated_at": datetime(2025, month, 9)}
            for trip_id, month in trip_months
        ]
        return builds.run_scheduled_build(
            Warehouse(
                spark, write_raw_files(tmp_path, trips_raw=raw_trips), warehouse_dir
            )
        )["stg_trips"]

    first_df = load_batch((1, 1), (2, 2), (3, 2))
    second_df = load_batch((2, 3))
    assert sorted(rows_of(second_df.selectExpr("trip_id", "month(updated_at)"))) == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    (shared_file,) = set(first_df.inputFiles()) & set(second_df.inputFiles())
    assert "2025-01-01" in shared_file


def test_restarted_full_build_skips_completed_tables(spark, messy_dir, warehouse_dir):
    with stopped_before("stg_payments", version=1):
        builds.warehouse_full_build(spark, messy_dir, warehouse_dir, build_id="monday")
    assert "marts/fct_trips" not in latest_versions(spark, warehouse_dir)

    totals_df = builds.warehouse_full_build(
        spark, messy_dir, warehouse_dir, build_id="monday"
    )
    assert_same(totals_df, expected_result(messy_dir, "warehouse_full_build"))
    assert set(latest_versions(spark, warehouse_dir).values()) == {1}
