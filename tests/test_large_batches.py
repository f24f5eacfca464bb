"""Tests that batches too large to broadcast match exactly their rows without shuffling the rest of the table."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from fareloom.defaults import Run
from fareloom.operators import keysets
from fareloom.operators.keysets import KeySet
from fareloom.plans import refresh
from fareloom.plans.warehouse import Warehouse
from fareloom.sources.tables import StoredTable
from tests.support import write_raw_files, physical_plan, rows_of


@pytest.fixture
def few_broadcast_keys(monkeypatch):
    monkeypatch.setattr(keysets, "BROADCAST_KEYS", 200)


def lookup_every_third_row(spark, key_exprs):
    """Look up every third row out of 3,000 by the given SQL key expressions, then verify and return the matches."""
    df = spark.range(3000).selectExpr("id", *key_exprs)
    matched_df = KeySet(df.filter("id % 3 = 0").drop("id")).pick(df)
    assert matched_df.columns == df.columns
    assert sorted(rows_of(matched_df.select("id"))) == [(i,) for i in range(0, 3000, 3)]
    return matched_df


@pytest.mark.parametrize(
    "key",
    [
        ["id - 1500 as key"],
        ["nullif(id, 3) as key"],
        ["nullif(id, 4) as key"],
        [
            "if(id < 1500, -9223372036854775808 + id, 9223372036854775807 - (id - 1500)) as key"
        ],
        [
            "nullif(id % 7, 0) as account",
            "if(id = 9, null, date_from_unix_date(int(id div 7 - 200))) as day",
        ],
    ],
)
def test_dense_key_lookup_avoids_shuffle(spark, few_broadcast_keys, key):
    assert "hashpartitioning" not in physical_plan(lookup_every_third_row(spark, key))


@pytest.mark.parametrize(
    "key",
    [["xxhash64(id) as key"], ["if(id = 3, null, timestamp_seconds(id)) as time"]],
)
def test_sparse_key_lookup_prefilters_rows_before_join(spark, few_broadcast_keys, key):
    assert "_bits" in physical_plan(lookup_every_third_row(spark, key))


def test_lookup_after_upsert_excludes_superseded_rows_without_shuffle(
    spark, tmp_path, few_broadcast_keys
):
    table = StoredTable(spark, f"{tmp_path}/things", ["id"])
    table.replace(spark.range(2000).selectExpr("id", "'old' as value"))
    table.upsert(spark.range(1000, 3000).selectExpr("id", "'new' as value"))
    matched_df = table.read(only=KeySet(spark.range(0, 3000, 3)).pick)
    assert "hashpartitioning" not in physical_plan(matched_df)
    assert sorted(rows_of(matched_df)) == [
        (i, "old" if i < 1000 else "new") for i in range(0, 3000, 3)
    ]


def test_incremental_refresh_compares_only_updated_rows(spark, tmp_path, warehouse_dir):
    def refresh_and_count_changes(
        day: int, trip_dates: dict[int, date]
    ) -> dict[str, int]:
        sync_fields = {"synced_at": datetime(2025, 6, day)}
        request_times = {
            n: datetime(*trip_date.timetuple()[:3])
            for n, trip_date in trip_dates.items()
        }
        trips = [
            {
                "trip_id": n,
                "rider_id": n,
                "requested_at": request_times[n],
                **sync_fields,
            }
            for n in request_times
        ]
        raw_dir = write_raw_files(
            tmp_path,
            trips_raw=trips,
            riders_raw=[{"rider_id": n, **sync_fields} for n in request_times],
        )
        log_df = refresh.warehouse_incremental_refresh(
            spark, raw_dir, warehouse_dir, [Run(date(2025, 6, day))]
        )
        return dict(
            rows_of(
                log_df.filter(f"run_number = {day}").select("model", "rows_changed")
            )
        )

    # Between runs, rider 1 becomes inactive, rider 2 changes only in recency, rider 3's trip is corrected and rider 4 is new.
    refresh_and_count_changes(
        1, {1: date(2025, 5, 2), 2: date(2025, 5, 20), 3: date(2025, 5, 20)}
    )
    change_counts = refresh_and_count_changes(
        2, {3: date(2025, 5, 21), 4: date(2025, 6, 1)}
    )
    assert (change_counts["dim_riders"], change_counts["fct_trips"]) == (3, 2)
    for name, updated_keys in {"dim_riders": {(1,), (3,)}, "fct_trips": {(3,)}}.items():
        table = Warehouse(spark, tmp_path, warehouse_dir).stored(name)
        assert (
            set(
                rows_of(
                    refresh._stale_rows(table, table.version(), since=1).select(
                        *table.key
                    )
                )
            )
            == updated_keys
        )
