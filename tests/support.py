"""Test helpers for writing raw data, comparing results and injecting job failures."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from fareloom.definitions import render_definition
from fareloom.sources import raw
from fareloom.sources.tables import StoredTable, find_tables

RAW_SCHEMAS = {**raw.SCHEMAS, "fraud_reviews": raw.FRAUD_REVIEWS_SCHEMA}

# The reference SQL definition that each streaming table must match once its stream has caught up.
STREAM_DEFINITIONS = {
    "stream_trips_upsert": "stg_trips",
    "stream_status_events_upsert": "stg_driver_status_events",
    "stream_hourly_city_demand": "hourly_city_demand",
    "stream_daily_city_revenue": "daily_city_revenue",
    "stream_fraud_alerts": "fraud_alerts",
    "stream_trip_dashboards": "dashboard_sizes",
    "stream_driver_presence": "driver_presence",
    "stream_driver_sessions": "driver_online_sessions",
    "stream_driver_history": "driver_history_backfill",
}


def make_df(
    spark: SparkSession, columns: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid a Python worker round trip on every action."""
    schema = _arrow_schema(columns)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        columns,
    )


def write_raw_files(
    raw_dir: Path | str, **tables: Sequence[Mapping[str, object]]
) -> str:
    """Append one file to each named raw table, with omitted columns set to null. Create any other missing table empty."""
    for name, columns in RAW_SCHEMAS.items():
        table_dir = Path(raw_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                list(tables.get(name, [])), _arrow_schema(columns)
            )
            # Spark ignores file names starting with an underscore, so a running stream never reads a partial file.
            pq.write_table(arrow_table, table_dir / "_landing")
            (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(raw_dir)


def connect_duckdb(raw_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(raw_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def expected_result(raw_dir: Path | str, name: str) -> pa.Table:
    """Compute a job's expected output by running its reference SQL in DuckDB."""
    return pa.table(
        connect_duckdb(raw_dir).sql(
            render_definition(STREAM_DEFINITIONS.get(name, name))
        )
    )


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, rounding doubles so that summation order does not affect comparisons."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    actual_rows = Counter(rows_of(actual))
    expected_rows = Counter(rows_of(expected))
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def scan_metric(df: DataFrame, name: str) -> int:
    """Run a query and sum a metric, such as numFiles or numOutputRows, across its scan nodes."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(index).metrics().apply(name).value()
        for index in range(leaves.size())
    )


def latest_versions(spark: SparkSession, warehouse_dir: str) -> dict[str, int]:
    """Return the latest version number of each stored table, keyed by its path relative to the warehouse."""
    tables = find_tables(spark, warehouse_dir)
    return {
        str(Path(table.path).relative_to(warehouse_dir)): table.version().number
        for table in tables
    }


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value for the duration of the block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def stopped_before(table: str, version: int) -> Iterator[None]:
    """Inject a failure between writing and publishing the given table version, and assert that the block raises it."""
    original_publish = StoredTable.publish

    def publish_or_fail(self, pending_version):
        if (self.name, pending_version.number) == (table, version):
            raise InterruptedError("stopped on purpose")
        return original_publish(self, pending_version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "publish", publish_or_fail)
        yield


@cache
def _arrow_schema(columns: str) -> pa.Schema:
    connection = duckdb.connect()
    connection.execute(
        f"create table declared ({columns.replace('timestamp_ntz', 'timestamp')})"
    )
    return pa.table(connection.table("declared")).schema
