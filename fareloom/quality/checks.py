"""Check types and failure counting. Checks never raise on bad data; a check passes if it has no failures.

Each check defines a `probe`: a SQL expression evaluated per row, which is null for rows the check ignores. Parent
tables emit their keys as probes for the foreign key checks that reference them. Aggregating by check and probe then
evaluates all checks together, so each table is scanned once regardless of how many checks it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, explode, lit, when
from pyspark.sql.types import IntegralType

from fareloom.operators.joins import lookup_join
from fareloom.operators.unions import union_by_name


@dataclass(frozen=True)
class RowCheck:
    """Counts one failure per row where a SQL predicate is true. Rows where it evaluates to null pass."""

    column: str
    name: str
    fails_when: str

    @property
    def probe(self) -> str:
        return f"if({self.fails_when}, 0, null)"

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails_when)


@dataclass(frozen=True)
class Unique:
    """Counts one failure per non-null key that has duplicates."""

    column: str
    name = "unique"

    @property
    def probe(self) -> str:
        return self.column


@dataclass(frozen=True)
class UniqueVersions(Unique):
    """SCD Type 2 uniqueness: counts one failure per key with multiple current versions or a duplicate `valid_from`."""

    @property
    def probe(self) -> str:
        return f"if(valid_to is null, {self.column}, null)"

    def clashes(self, df: DataFrame) -> DataFrame:
        """Emit two extra probes for each duplicate (key, `valid_from`) pair, so that the key fails the check."""
        duplicates_df = (
            df.groupBy(self.column, "valid_from").count().filter("count > 1")
        )
        return duplicates_df.select(
            explode(array(self.column, self.column)).alias("key")
        )


@dataclass(frozen=True)
class ForeignKey:
    """Counts one failure per row whose non-null key has no match in the parent table's column of the same name."""

    column: str
    parent: str
    name = "relationships"

    @property
    def probe(self) -> str:
        return self.column

    def failing_rows(self, df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
        lookup_df = parent_df.select(self.column, lit(True).alias("_known"))
        child_df = df.filter(col(self.column).isNotNull())
        return (
            lookup_join(child_df, lookup_df, [self.column], spread_by=key)
            .filter("_known is null")
            .drop("_known")
        )


Check = RowCheck | Unique | ForeignKey


class _CheckEntry(NamedTuple):
    number: int
    table: str
    check: Check


def not_null(*columns: str, where: str = "true") -> list[RowCheck]:
    """Require each column to be non-null, optionally only in rows matching the SQL predicate `where`."""
    return [
        RowCheck(column, "not_null", f"({where}) and {column} is null")
        for column in columns
    ]


def primary_key(column: str) -> list[Check]:
    """Require the column to be non-null and unique."""
    return [*not_null(column), Unique(column)]


def accepted_values(column: str, values: Sequence[str]) -> RowCheck:
    """Require non-null values to exactly match one of `values`."""
    return RowCheck(
        column, "accepted_values", f"{column} not in ({_to_sql_literals(values)})"
    )


def accepted_range(column: str, min_value: float, max_value: float) -> RowCheck:
    """Require non-null values to be between `min_value` and `max_value`, inclusive."""
    return RowCheck(
        column, "accepted_range", f"{column} not between {min_value} and {max_value}"
    )


def required_tables(checks: Mapping[str, Sequence[Check]]) -> list[str]:
    """Return the names of the checked tables and the parent tables they reference."""
    parents = (
        check.parent
        for group in checks.values()
        for check in group
        if isinstance(check, ForeignKey)
    )
    return list(dict.fromkeys([*checks, *parents]))


def count_failures(
    checks: Mapping[str, Sequence[Check]], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `table_name`, `column_name`, `check_name` and `failures` for each check. `checks` is keyed by table.

    Uses no joins and partially aggregates probes before the shuffle, so a skewed key yields only one row per task.
    """
    all_checks = [
        (table, check)
        for table, table_checks in checks.items()
        for check in table_checks
    ]
    suite = [
        _CheckEntry(check_id, table, check)
        for check_id, (table, check) in enumerate(all_checks)
    ]
    key_fields = (
        tables[table].schema[check.column]
        for table, check in all_checks
        if not isinstance(check, RowCheck)
    )
    probe_type = (
        "bigint"
        if all(isinstance(field.dataType, IntegralType) for field in key_fields)
        else "string"
    )
    probes_df = union_by_name(
        _probes(name, tables[name], suite, probe_type)
        for name in required_tables(checks)
    )
    check_ids_df = probes_df.sparkSession.range(len(suite), numPartitions=1).selectExpr(
        "int(id) as check"
    )

    n_rows = count_if(~col("is_parent"))
    is_unique_check = col("check").isin(
        [entry.number for entry in suite if isinstance(entry.check, Unique)]
    )
    failures = (
        when(is_unique_check, (n_rows > 1).cast("bigint"))
        .when(bool_or("is_parent"), 0)
        .otherwise(n_rows)
    )
    return (
        probes_df.unionByName(check_ids_df, allowMissingColumns=True)
        .groupBy("check", "probe")
        .agg(failures.alias("failures"))
        .groupBy("check")
        .agg(F.sum("failures").alias("failures"))
        .selectExpr(
            f"array({_to_sql_literals(entry.table for entry in suite)})[check] as table_name",
            f"array({_to_sql_literals(entry.check.column for entry in suite)})[check] as column_name",
            f"array({_to_sql_literals(entry.check.name for entry in suite)})[check] as check_name",
            "failures",
        )
    )


def _probes(
    name: str, df: DataFrame, suite: Sequence[_CheckEntry], probe_type: str
) -> DataFrame:
    """Return a table's non-null probes, for its own checks and for foreign key checks that reference it."""
    table_checks = [entry for entry in suite if entry.table == name]
    inbound_fks = [
        entry
        for entry in suite
        if isinstance(entry.check, ForeignKey) and entry.check.parent == name
    ]
    probe_exprs = ", ".join(
        f"{probe_type}({entry.check.probe})" for entry in table_checks + inbound_fks
    )
    check_ids = ", ".join(str(entry.number) for entry in table_checks + inbound_fks)
    probes_df = df.selectExpr(
        f"posexplode(array({probe_exprs})) as (position, probe)"
    ).selectExpr(
        f"array({check_ids})[position] as check",
        "probe",
        f"position >= {len(table_checks)} as is_parent",
    )
    conflict_dfs = [
        check.clashes(df).selectExpr(
            f"{check_id} as check", f"{probe_type}(key) as probe", "false as is_parent"
        )
        for check_id, _, check in table_checks
        if isinstance(check, UniqueVersions)
    ]
    return union_by_name([probes_df, *conflict_dfs]).dropna(subset="probe")


def _to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
