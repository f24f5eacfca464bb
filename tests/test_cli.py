"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from fareloom.cli import COMMANDS, EXIT_CHECK_FAILED, main
from tests.support import (
    assert_same,
    expected_result,
    write_raw_files,
    rows_of,
    setting,
)


@pytest.fixture(autouse=True)
def restored_time_zone(spark):
    """Restore the session time zone so the CLI's UTC setting does not leak into other tests."""
    with setting(spark, "spark.sql.session.timeZone", "UTC"):
        yield


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert (
        exc_info.value.code == 0
        and COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out
    )


def test_separate_invocations_resume_from_stored_tables(
    spark, messy_dir, warehouse_dir, tmp_path
):
    dir_args = ["--raw-dir", messy_dir, "--warehouse-dir", warehouse_dir]
    for cutoff_args in (
        ["--synced-through", "2025-05-01"],
        ["--synced-through", "2025-06-01T02:00+02:00"],
        [],
    ):
        assert main(["drivers_snapshot", *dir_args, *cutoff_args]) == 0
    assert main(["compact_tables", *dir_args[2:]]) == 0
    assert (
        main(
            [
                "unused_folders",
                *dir_args[2:],
                "--keep-versions",
                "1",
                "--output",
                f"{tmp_path}/unused",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                *dir_args,
                "--query",
                "table snapshots_drivers_snapshot",
                "--output",
                f"{tmp_path}/all",
            ]
        )
        == 0
    )
    assert_same(
        spark.read.parquet(f"{tmp_path}/all"),
        expected_result(messy_dir, "drivers_snapshot"),
    )
    assert spark.read.parquet(f"{tmp_path}/unused").count() == 3


def test_business_date_defaults_to_today(spark, tmp_path):
    requested_at = datetime.now(timezone.utc).replace(tzinfo=None) - timedelta(days=3)
    raw_dir = write_raw_files(
        tmp_path,
        trips_raw=[{"trip_id": 1, "driver_id": 1, "requested_at": requested_at}],
    )
    main(
        [
            "int_driver_trip_summary",
            "--raw-dir",
            raw_dir,
            "--output",
            f"{tmp_path}/summary",
        ]
    )
    ((idle_days,),) = rows_of(
        spark.read.parquet(f"{tmp_path}/summary").select("days_since_last_trip")
    )
    assert idle_days in (3, 4)


def test_failed_data_quality_checks_set_exit_code(spark, messy_dir, empty_dir):
    assert main(["checks_sources", "--raw-dir", empty_dir]) == 0
    assert main(["checks_sources", "--raw-dir", messy_dir]) == EXIT_CHECK_FAILED
    assert (
        main(["source_freshness", "--raw-dir", messy_dir, "--checked-at", "2025-07-01"])
        == 0
    )
    assert (
        main(["source_freshness", "--raw-dir", messy_dir, "--checked-at", "2025-08-01"])
        == EXIT_CHECK_FAILED
    )
