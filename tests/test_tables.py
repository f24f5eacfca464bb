"""Tests that StoredTable writes are atomic and upserts behave like dict assignments."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fareloom.operators.keysets import KeySet
from fareloom.sources import tables
from fareloom.sources.tables import SIGN_COLUMN, StoredTable, find_tables, on_or_after
from tests.support import make_df, physical_plan, rows_of, scan_metric, stopped_before

COLUMNS = "key bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/area/things", ["key"])


def read_row_counts(table, version=None) -> Counter:
    return Counter(rows_of(table.read(version)))


def test_unwritten_table_has_no_version_and_raises_on_read(table):
    assert table.version() is None
    with pytest.raises(FileNotFoundError, match="things"):
        table.read()


def test_upserts_deletes_and_compactions_match_reference_dict(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    rng = random.Random(0)
    # The first part is sized so that early compactions skip it but a later one includes it.
    expected = {key: rng.randbytes(8).hex() for key in range(300)}
    snapshots = {
        table.replace(
            make_df(spark, COLUMNS, expected.items()).coalesce(1)
        ).number: Counter(expected.items())
    }
    for step in range(12):
        affected_keys = rng.sample([None, *range(-6, 14)], 8)
        updates = {
            key: f"step {step}" * rng.randrange(200)
            for key in affected_keys[: 5 if step % 2 else 8]
        }
        replace_filter = (
            KeySet(make_df(spark, "key bigint", [(key,) for key in affected_keys])).pick
            if step % 2
            else None
        )
        version = table.upsert(
            make_df(spark, COLUMNS, updates.items()).coalesce(1), replace_filter
        )
        expected = {
            key: value for key, value in expected.items() if key not in affected_keys
        } | updates
        snapshots[version.number] = Counter(expected.items())
        assert len(table.part_folders(version)) <= 3
        assert read_row_counts(table) == snapshots[version.number]

    for since in (0, 1, 6, 12):
        replayed = Counter(snapshots.get(since))
        for key, value, sign in rows_of(table.changes(version, since)):
            replayed[key, value] += sign
        assert replayed == snapshots[version.number]
    assert read_row_counts(table, table.version(5)) == snapshots[5]


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(make_df(spark, COLUMNS, [(1, "old")]))
    snapshot_df = table.read()
    table.replace(make_df(spark, COLUMNS, [(2, "new")]))
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([(1, "old")], [(2, "new")])
    with pytest.raises(ValueError, match="replaced"):
        table.changes(table.version(), since=1)


def test_interrupted_write_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, COLUMNS, [(1, "old")]))
    with stopped_before("things", 2):
        table.upsert(make_df(spark, COLUMNS, [(1, "lost"), (2, "lost")]))
    assert rows_of(table.read()) == [(1, "old")]
    assert table.unused_folders(keep_versions=1) == []

    table.upsert(make_df(spark, COLUMNS, [(1, "new")]))
    assert rows_of(table.read()) == [(1, "new")]
    assert len(table.unused_folders(keep_versions=1)) == 1


def test_second_concurrent_writer_fails_to_commit(spark, table):
    first_draft, second_draft = (
        table.draft(make_df(spark, COLUMNS, [(1, name)]))
        for name in ("first", "second")
    )
    table.publish(first_draft)
    with pytest.raises(FileExistsError):
        table.publish(second_draft)
    assert rows_of(table.read()) == [(1, "first")]


def test_schema_evolution_adds_and_drops_columns_without_rewrite(spark, table):
    first_version = table.replace(
        make_df(spark, "key bigint, gone int", [(1, 10), (2, 20)])
    )
    second_version = table.upsert(
        make_df(spark, "key bigint, added string", [(2, "b")])
    )
    assert second_version.folders[0] == first_version.folders[0]
    assert table.read().columns == ["key", "added"]
    assert read_row_counts(table) == Counter([(1, None), (2, "b")])


def test_re_added_column_does_not_restore_old_values(spark, table):
    table.replace(make_df(spark, COLUMNS, [(1, "old")]))
    table.upsert(make_df(spark, "key bigint", []))
    table.upsert(make_df(spark, COLUMNS, [(2, "new")]))
    assert read_row_counts(table) == Counter([(1, None), (2, "new")])


def test_schema_evolution_supports_column_type_change(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table.replace(
        spark.range(1, 20_000).selectExpr("id as key", "int(10 * id) as value")
    )
    table.upsert(make_df(spark, COLUMNS, [(2, "text")]))
    version = table.upsert(make_df(spark, COLUMNS, [(2, "more text")]))
    assert sorted(rows_of(table.read().filter("key < 4"))) == [
        (1, "10"),
        (2, "more text"),
        (3, "30"),
    ]
    assert rows_of(table.changes(version).agg(F.sum(SIGN_COLUMN))) == [(19_999,)]


def test_full_compaction_produces_single_plain_parquet_folder(spark, table, tmp_path):
    table.replace(make_df(spark, COLUMNS, [(1, "a"), (2, "b")]))
    upserted_version = table.upsert(
        make_df(spark, COLUMNS, [(2, "c")]), notes={"mark": 5}
    )

    (discovered_table,) = find_tables(spark, str(tmp_path))
    compacted_version = discovered_table.compact(whole=True)
    (folder,) = table.part_folders(compacted_version)
    assert sorted(rows_of(spark.read.parquet(folder).select("key", "value"))) == [
        (1, "a"),
        (2, "c"),
    ]
    assert compacted_version.notes == {"mark": 5}
    assert table.changes(compacted_version, since=upserted_version.number) is None
    assert table.unused_folders(keep_versions=1) == table.part_folders(upserted_version)
    assert table.unused_folders(keep_versions=2) == []


def test_key_lookup_is_pushed_down_without_shuffle(spark, tmp_path):
    schema = "key bigint, time timestamp_ntz"
    timestamp = datetime(2025, 3, 9, 2, 30)
    table = StoredTable(spark, f"{tmp_path}/timed", ["key", "time"])
    table.replace(make_df(spark, schema, [(key, timestamp) for key in range(100)]))
    table.upsert(make_df(spark, schema, [(95, timestamp)]))
    result_df = table.read(
        only=KeySet(make_df(spark, schema, [(90, timestamp), (95, timestamp)])).pick
    )
    assert (
        physical_plan(result_df).count(
            "GreaterThanOrEqual(key,90), LessThanOrEqual(key,95)"
        )
        == 2
    )
    assert "hashpartitioning" not in physical_plan(result_df)
    assert sorted(rows_of(result_df)) == [(90, timestamp), (95, timestamp)]


def test_filtered_reads_skip_most_rows_of_large_table(spark, tmp_path):
    def count_scanned_rows(row_filter) -> int:
        assert table.read(only=row_filter).collect()
        return scan_metric(table.read(only=row_filter), "numOutputRows")

    table = StoredTable(spark, f"{tmp_path}/large", ["key"], dated_by="time")
    time_expr = "timestamp_ntz'2025-01-01' + id * interval 15 seconds as time"
    table.replace(
        spark.range(1_000_000, numPartitions=1).selectExpr("id * 10 as key", time_expr)
    )
    keys_with_outliers = KeySet(
        make_df(
            spark, "key bigint", [(0,), (9_999_000,), (9_999_990,), (2**62,), (None,)]
        )
    )
    assert count_scanned_rows(keys_with_outliers.pick) < 100_000
    assert (
        count_scanned_rows(lambda df: df.filter(on_or_after(date(2025, 6, 22))))
        < 100_000
    )


def test_merge_on_read_and_compaction_affect_only_partitions_with_deletes(
    spark, tmp_path
):
    schema = "key bigint, time timestamp_ntz"
    january, february, march = (datetime(2025, month, 9) for month in (1, 2, 3))
    table = StoredTable(spark, f"{tmp_path}/monthly", ["key"], dated_by="time")
    table.replace(
        make_df(spark, schema, [(1, january), (2, february), (3, february), (4, None)])
    )
    unaffected_files = {
        file for file in table.read().inputFiles() if "2025-02-01" not in file
    }
    table.upsert(make_df(spark, schema, [(2, march)]))
    expected = Counter([(1, january), (2, march), (3, february), (4, None)])
    assert read_row_counts(table) == expected

    compacted_version = table.compact()
    assert read_row_counts(table) == expected and "Join" not in physical_plan(
        table.read()
    )
    assert len(unaffected_files) == 2 and unaffected_files < set(
        table.read().inputFiles()
    )
    assert [folder[-10:] for folder in table.unused_folders(keep_versions=1)] == [
        "2025-02-01"
    ] * 2
    assert table.compact() == compacted_version


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
def test_compaction_preserves_rows_moved_between_partitions(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    rng = random.Random(1)
    schema = f"key bigint, time {kind}"
    expected = {}
    times = [
        None,
        datetime(1, 1, 1),
        datetime(2025, 3, 9),
        datetime(2025, 3, 31),
        datetime(9999, 12, 31),
    ]
    times = [time and (time.date() if kind == "date" else time) for time in times]
    table = StoredTable(spark, f"{tmp_path}/moving", ["key"], dated_by="time")
    for batch_size in (0, 2000, 6, 6, 6, 6):
        updates = {
            key: rng.choice(times)
            for key in rng.sample(range(max(batch_size, 9)), batch_size)
        }
        table.upsert(make_df(spark, schema, updates.items()))
        expected |= updates
        assert read_row_counts(table) == Counter(expected.items())
