"""Multi-table jobs: full builds, scheduled runs and partial rebuilds.

Each table is published atomically, so an interrupted job can be completed by rerunning it. Jobs return the row
count and control total of every table, read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fareloom.defaults import AS_OF, MONTHLY_RUNS, Run
from fareloom.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from fareloom.models import staging
from fareloom.operators.unions import with_labels, union_by_name
from fareloom.plans import catalog, snapshots
from fareloom.plans.catalog import MODELS
from fareloom.plans.loads import load
from fareloom.plans.warehouse import Warehouse
from fareloom.session import in_parallel

LAYERS = {
    **{name: model.layer for name, model in MODELS.items()},
    snapshots.SNAPSHOT_TABLE_NAME: "snapshot",
}
TAGS = {name: model.tag for name, model in MODELS.items()}
DOMAINS = {name: model.domain for name, model in MODELS.items()}


def warehouse_full_build(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    build_id: str | None = None,
) -> DataFrame:
    """Run a full refresh of every model from the raw tables: staging, the business models and the star schema.

    Rerunning with the same `build_id` skips the tables that build has already completed.
    """
    tables = Warehouse(spark, raw_dir, warehouse_dir, as_of).build(MODELS, build_id)
    return _compute_control_totals(tables, layer=LAYERS)


def warehouse_scheduled_run(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[Run] = MONTHLY_RUNS,
    lookback_hours: int = 0,
) -> DataFrame:
    """Execute scheduled runs: load new raw rows, update the driver snapshot, and rebuild business models and marts.

    The same job handles the initial load and later incremental runs. A scheduler passes one run at a time.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    return union_by_name(
        with_labels(
            _compute_control_totals(
                run_scheduled_build(warehouse.during(run), lookback_hours), layer=LAYERS
            ),
            run_number=run_number,
        )
        for run_number, run in enumerate(runs, start=1)
    )


def warehouse_build_by_tag(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    tags: Sequence[str] = ("operations", "finance"),
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild only the models with the given tags, one tag at a time. Other existing tables are left unchanged.

    Missing upstream staging tables are built first.
    """
    selections = [catalog.select_by_tag(tag) for tag in dict.fromkeys(tags)]
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, as_of)
    _build_missing_staging(warehouse, [name for names in selections for name in names])
    return union_by_name(
        _compute_control_totals(warehouse.build(names), tag=TAGS, domain=DOMAINS)
        for names in selections
    )


def warehouse_build_downstream(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    models: Sequence[str] = ("stg_payments",),
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the given models and everything downstream, as required after a change to their logic or source.

    Missing upstream staging tables are built first.
    """
    selected = catalog.select_with_downstream(models)
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, as_of)
    _build_missing_staging(warehouse, selected)
    return _compute_control_totals(warehouse.build(selected), layer=LAYERS)


def run_scheduled_build(
    warehouse: Warehouse, lookback_hours: int = 0
) -> Mapping[str, DataFrame]:
    """Execute one scheduled run and return all updated models and the driver snapshot.

    Several models read each staging table, so monthly partitions with replaced rows are compacted right after loading.
    """

    def load_and_compact(table: staging.StagingSpec) -> None:
        load(warehouse, table, lookback_hours).compact()

    load_tasks = [partial(load_and_compact, table) for table in staging.INCREMENTAL]
    in_parallel(
        warehouse.spark, [*load_tasks, partial(snapshots.take_snapshot, warehouse)]
    )
    loaded = {table.name: warehouse.table(table.name) for table in staging.INCREMENTAL}
    rebuilt = warehouse.build(MODELS.keys() - loaded)
    return {
        **loaded,
        **rebuilt,
        snapshots.SNAPSHOT_TABLE_NAME: snapshots.snapshot_table(warehouse).read(),
    }


def _build_missing_staging(warehouse: Warehouse, selected: Sequence[str]) -> None:
    dependencies = {
        source for name in selected for source in catalog.upstream(name)
    }.difference(selected)
    staging_names = (table.name for table in staging.INCREMENTAL)
    warehouse.build(
        name
        for name in staging_names
        if name in dependencies and not warehouse.stored(name).version()
    )


def _compute_control_totals(
    tables: Mapping[str, DataFrame], **labels: Mapping[str, str]
) -> DataFrame:
    """Return each table's row count and control total. Each label adds a column, looked up by table name."""

    def compute_table_totals(name: str) -> DataFrame:
        control_column = MODELS[name].control_column if name in MODELS else None
        control_total = (
            sum_money(control_column)
            if control_column
            else lit(None).cast(MONEY_TOTAL_TYPE)
        )
        totals = tables[name].agg(
            count("*").alias("row_count"), control_total.alias("control_total")
        )
        return with_labels(
            totals,
            model=name,
            **{label: values[name] for label, values in labels.items()},
        )

    return union_by_name(map(compute_table_totals, tables))
