"""Tests for data quality checks on invalid data, including violations that never occur in the warehouse tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from fareloom.plans.warehouse import Warehouse
from fareloom.quality import checks
from fareloom.quality.declared import CHECKS
from fareloom.quality.freshness import source_freshness
from fareloom.quality.gates import warehouse_gated_build
from tests.support import (
    RAW_SCHEMAS,
    expected_result,
    connect_duckdb,
    make_df,
    write_raw_files,
    rows_of,
    latest_versions,
)


def test_each_layer_declares_expected_number_of_checks():
    counts = {layer: sum(map(len, tables.values())) for layer, tables in CHECKS.items()}
    assert counts == {
        "source": 33,
        "staging": 44,
        "intermediate": 31,
        "marts": 21,
        "snapshot": 4,
    }


def test_each_check_type_counts_failures(spark):
    rows = [
        (1, 10, "it's", 0.0),
        (1, 11, "a", 5.0),
        (1, 11, "A", 5.5),
        (2, None, None, None),
        (None, 12, "", -0.1),
        (None, 10, "a", None),
        (0, 0, "a", 1.0),
        (0, 0, "a", 1.0),
    ]
    tables = {
        "rides": make_df(
            spark, "id int, owner bigint, kind string, stars double", rows
        ),
        "owners": make_df(spark, "owner bigint", [(0,), (10,), (10,), (99,), (None,)]),
        "nothing": make_df(spark, "id int", []),
    }
    checks_by_table = {
        "rides": [
            *checks.primary_key("id"),
            *checks.not_null("stars", where="kind = 'a'"),
            checks.ForeignKey("owner", "owners"),
            checks.accepted_values("kind", ["a", "it's"]),
            checks.accepted_range("stars", 0, 5),
        ],
        "nothing": [checks.Unique("id")],
    }
    assert sorted(rows_of(checks.count_failures(checks_by_table, tables))) == [
        ("nothing", "id", "unique", 0),
        ("rides", "id", "not_null", 2),
        ("rides", "id", "unique", 2),
        ("rides", "kind", "accepted_values", 2),
        ("rides", "owner", "relationships", 3),
        ("rides", "stars", "accepted_range", 2),
        ("rides", "stars", "not_null", 1),
    ]


def test_unique_check_supports_string_keys(spark):
    tables = {
        "codes": make_df(
            spark,
            "id int, code string",
            [(1, "a"), (1, "a"), (2, "01"), (3, "1"), (3, "b")],
        )
    }
    failures_df = checks.count_failures(
        {"codes": [checks.Unique("id"), checks.Unique("code")]}, tables
    )
    assert dict(rows_of(failures_df.select("column_name", "failures"))) == {
        "id": 2,
        "code": 1,
    }


def test_unique_versions_allows_repeated_ids_but_not_duplicate_versions(spark):
    versions = [
        (1, 1, 2),
        (1, 2, None),
        (2, 1, None),
        (2, 2, None),
        (3, 1, 2),
        (3, 1, 3),
        (4, 1, None),
        (4, 1, None),
    ]
    history_df = make_df(spark, "id bigint, valid_from int, valid_to int", versions)
    failures_df = checks.count_failures(
        {"history": [checks.UniqueVersions("id")]}, {"history": history_df}
    )
    assert rows_of(failures_df) == [("history", "id", "unique", 3)]


@pytest.mark.parametrize(
    "age, status",
    [(-1, "pass"), (3, "pass"), (3.0001, "warn"), (6, "warn"), (6.0001, "error")],
)
def test_freshness_thresholds_are_exclusive(spark, tmp_path, age, status):
    created_at = datetime(2025, 3, 9, 1)
    raw_dir = write_raw_files(tmp_path, payments_raw=[{"created_at": created_at}])
    statuses = dict(
        rows_of(
            source_freshness(spark, raw_dir, created_at + timedelta(hours=age))[
                "source_table", "status"
            ]
        )
    )
    assert (statuses["payments_raw"], statuses["trips_raw"]) == (status, "error")


def test_gated_build_blocks_invalid_batch_from_marts(
    spark, samples, tmp_path, warehouse_dir
):
    connection = connect_duckdb(samples / "sf0.01")
    raw_dir = write_raw_files(
        tmp_path,
        **{
            name: connection.table(name).to_arrow_table().to_pylist()
            for name in RAW_SCHEMAS
        },
    )
    passing_build_df = warehouse_gated_build(spark, raw_dir, warehouse_dir)
    expected_counts = dict(
        rows_of(
            expected_result(raw_dir, "warehouse_full_build").select(
                ["model", "row_count"]
            )
        )
    )
    assert (
        dict(
            rows_of(
                passing_build_df.filter("status = 'pass'").select("model", "row_count")
            )
        )
        == expected_counts
    )

    write_raw_files(
        tmp_path,
        payments_raw=[{"payment_id": payment_id} for payment_id in range(5000)],
    )
    failing_build_df = warehouse_gated_build(spark, raw_dir, warehouse_dir)
    assert dict(
        rows_of(failing_build_df.filter("status != 'pass'").select("model", "status"))
    ) == {
        "stg_payments": "fail",
        "int_trips_flagged": "skipped",
        "int_trips_revenue": "skipped",
        "fct_trips": "skipped",
    }
    assert (
        Warehouse(spark, raw_dir, warehouse_dir).table("stg_payments").count()
        == expected_counts["stg_payments"]
    )


def test_gated_build_preserves_fact_table_for_each_failure_type(
    spark, samples, tmp_path_factory, warehouse_dir
):
    def build_and_get_failures(tolerances=None, **sql_overrides) -> dict[str, str]:
        connection = connect_duckdb(samples / "sf0.001")
        raw_dir = tmp_path_factory.mktemp("delivery")
        for name in RAW_SCHEMAS:
            connection.sql(f"from {name} {sql_overrides.get(name, '')}").write_parquet(
                str(raw_dir / f"{name}.parquet")
            )
        result_df = warehouse_gated_build(
            spark, raw_dir, warehouse_dir, tolerances=tolerances
        )
        return dict(
            rows_of(result_df.filter("status = 'fail'").select("model", "reason"))
        )

    assert build_and_get_failures() == {}
    assert (
        "trip_duration"
        in build_and_get_failures(
            trips_raw="select * replace (pickup_at as dropoff_at)"
        )["int_trips_enriched"]
    )
    assert [
        latest_versions(spark, warehouse_dir)[f"marts/{name}"]
        for name in ("dim_drivers", "dim_riders")
    ] == [1, 1]
    assert (
        "relationships"
        in build_and_get_failures(
            payments_raw="select * replace (-7::bigint as trip_id)"
        )["stg_payments"]
    )
    assert (
        "payments_raw"
        in build_and_get_failures(
            payments_raw="select * replace (null::bigint as payment_id)"
        )["stg_payments"]
    )
    assert "empty" in build_and_get_failures(payments_raw="where false")["stg_payments"]
    assert list(
        build_and_get_failures({"stg_payments.payment_status.accepted_values": 0})
    ) == ["stg_payments"]
    assert latest_versions(spark, warehouse_dir)["marts/fct_trips"] == 1
    with pytest.raises(ValueError, match="stg_payment.amount"):
        build_and_get_failures({"stg_payment.amount.*": 1})
