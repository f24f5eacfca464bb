"""Quality gates that validate each table before it is published (write-audit-publish).

The source data is dirty, so some failures are expected. A table is rejected only if a check's failure rate exceeds
its tolerance, or if it is empty and would overwrite a non-empty table. A staging table's gate also covers the raw
rows dropped for having a null key. The two staging views always reflect the raw data, so rejecting one only blocks
its downstream models.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from fareloom.defaults import AS_OF
from fareloom.plans.catalog import MODELS
from fareloom.plans.warehouse import Warehouse
from fareloom.quality.checks import (
    Check,
    RowCheck,
    count_failures,
    not_null,
    required_tables,
)
from fareloom.quality.declared import CHECKS

# Maximum percentage of rows allowed to fail a check, keyed by "table.column.check" glob pattern. First match wins.
DEFAULT_TOLERANCES = {"*.unique": 0.0, "*": 20.0}

_RESULT_COLUMNS = (
    "model string, layer string, status string, row_count bigint, reason string"
)

# Fails on every row, so the row count is computed in the same pass as the real checks.
_ROW_COUNT_CHECK = RowCheck("*", "row_count", "true")


class QualityGateError(Exception):
    """Raised when a new table fails its quality gate and cannot be published."""

    def __init__(self, model: str, reason: str):
        super().__init__(f"{model}: {reason}")
        self.model = model


def warehouse_gated_build(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    tolerances: Mapping[str, float] | None = None,
) -> DataFrame:
    """Rebuild all models, publishing only those whose check failures are within `tolerances`.

    `tolerances` maps "table.column.check" glob patterns, such as "stg_payments.*.relationships", to a percentage of
    rows and takes precedence over the defaults. Foreign keys are checked after the parent's build succeeds or fails.
    A rejected model ('fail') and its downstream models ('skipped') keep their current tables, so dashboards show stale
    rather than incorrect data. Per-model results are written to `audit/gate_results`.
    """
    limits = [*_validate_tolerances(tolerances or {}), *DEFAULT_TOLERANCES.items()]
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, as_of)
    row_counts: dict[str, int] = {}

    def audit(name: str, df: DataFrame) -> None:
        checks = _get_checks(name)
        tables = {
            table: df if table == name else warehouse.table(table)
            for table in required_tables(checks)
        }
        failure_counts = sorted(count_failures(checks, tables).collect())
        totals = {
            table: count
            for table, _, check, count in failure_counts
            if check == _ROW_COUNT_CHECK.name
        }
        row_counts[name] = totals[name]
        for table, column, check, count in failure_counts:
            tolerance = next(
                limit
                for pattern, limit in limits
                if fnmatchcase(f"{table}.{column}.{check}", pattern)
            )
            if (
                check != _ROW_COUNT_CHECK.name
                and 100 * count > tolerance * totals[table]
            ):
                raise QualityGateError(
                    name,
                    f"{check} on {table}.{column} fails {count} times in {totals[table]} rows",
                )
        stored_table = warehouse.stored(name)
        if (
            not totals[name]
            and stored_table.version()
            and not stored_table.read().isEmpty()
        ):
            raise QualityGateError(name, "it is empty, and the published table isn't")

    report = []
    parents = {
        name: set(required_tables(_get_checks(name))) - {name} for name in MODELS
    }
    futures = warehouse.attempt(MODELS, audit, audited_after=parents)
    for name, future in futures.items():
        try:
            future.result()
            status, reason = "pass", None
        except QualityGateError as error:
            status, reason = "fail" if error.model == name else "skipped", str(error)
        report.append((name, MODELS[name].layer, status, row_counts.get(name), reason))
    results_table = warehouse.stored_in("audit", "gate_results", ["model"])
    return results_table.read(
        results_table.replace(
            spark.createDataFrame(report, _RESULT_COLUMNS).coalesce(1)
        )
    )


def _get_checks(name: str) -> dict[str, list[Check]]:
    model = MODELS[name]
    checks = {name: [_ROW_COUNT_CHECK, *CHECKS[model.layer].get(name, [])]}
    if model.layer == "staging":
        checks[model.inputs[0]] = [_ROW_COUNT_CHECK, *not_null(*model.key)]
    return checks


def _validate_tolerances(
    tolerances: Mapping[str, float],
) -> Iterator[tuple[str, float]]:
    """Yield each tolerance, raising if it matches no check so that a typo can't silently fall back to the default."""
    table_checks = (entry for name in MODELS for entry in _get_checks(name).items())
    known_checks = [
        f"{table}.{check.column}.{check.name}"
        for table, checks in table_checks
        for check in checks
    ]
    for pattern, percent in tolerances.items():
        if not any(fnmatchcase(check, pattern) for check in known_checks):
            raise ValueError(f"No check matches {pattern!r}.")
        yield pattern, percent
