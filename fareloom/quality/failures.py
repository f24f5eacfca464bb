"""Failing-row reports for investigating and fixing bad data. An empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from fareloom.models.trips import is_completed
from fareloom.operators.unions import with_labels, union_by_name
from fareloom.plans.catalog import MODELS
from fareloom.plans.snapshots import stored_snapshot
from fareloom.plans.warehouse import Warehouse
from fareloom.quality import declared
from fareloom.quality.checks import RowCheck, required_tables


def missing_required_values(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List not-null violations in staging, one row per record and column."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    return union_by_name(
        with_labels(
            _explode_failures(warehouse.table(name), checks, _record_id(name)),
            table_name=name,
        )
        for name, checks in declared.get_checks_by_name("not_null", "staging").items()
    ).drop("found_value")


def unaccepted_values(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List invalid categorical values in the source and staging layers, with a row count for each."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    failures_df = union_by_name(
        with_labels(_explode_failures(warehouse.table(name), checks), table_name=name)
        for name, checks in declared.get_checks_by_name(
            "accepted_values", "source", "staging"
        ).items()
    )
    return failures_df.groupBy(*failures_df.columns).agg(count("*").alias("n_records"))


def duplicate_source_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List raw keys that violate a uniqueness check. An `n_versions` of 1 means the same row was redelivered."""
    warehouse = Warehouse(spark, raw_dir)

    def find_duplicate_keys(name: str, key: str) -> DataFrame:
        df = warehouse.table(name).drop("synced_at").filter(col(key).isNotNull())
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(col(key).alias("record_id"))
            .agg(F.sum("count").alias("n_records"), count("*").alias("n_versions"))
            .filter(col("n_records") > 1)
        )

    return union_by_name(
        with_labels(find_duplicate_keys(name, check.column), table_name=name)
        for name, checks in declared.get_checks_by_name("unique", "source").items()
        for check in checks
    )


def orphan_references(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List staging records that reference a nonexistent rider, driver, city or trip."""
    fk_checks = declared.get_checks_by_name("relationships", "staging")
    names = required_tables(fk_checks)
    tables = dict(zip(names, Warehouse(spark, raw_dir, warehouse_dir).tables(*names)))
    return union_by_name(
        check.failing_rows(
            tables[name], tables[check.parent], *MODELS[name].key
        ).select(
            lit(name).alias("table_name"),
            _record_id(name),
            lit(check.column).alias("column_name"),
            col(check.column).alias("missing_id"),
        )
        for name, checks in fk_checks.items()
        for check in checks
    )


def ratings_out_of_range(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List driver snapshot versions with a rating below 0 or above 5."""
    snapshot_df = stored_snapshot(Warehouse(spark, raw_dir, warehouse_dir))
    return declared.RATING_IN_RANGE.failing_rows(snapshot_df).select(
        "driver_id", "valid_from", "valid_to", "rating"
    )


def negative_realised_revenue(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List completed, paid trips where the payment fee exceeds the fare."""
    trips_df = Warehouse(spark, raw_dir, warehouse_dir).table("fct_trips")
    return declared.NO_NEGATIVE_REVENUE.failing_rows(trips_df).select(
        "trip_id", "net_revenue"
    )


def non_positive_trip_durations(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List completed trips shorter than a minute. Reversed or missing timestamps give a null duration, which passes."""
    trips_df = Warehouse(spark, raw_dir, warehouse_dir).table("fct_trips")
    failing_df = declared.TRIP_DURATION_POSITIVE.failing_rows(trips_df)
    return failing_df.select(
        "trip_id", "trip_duration_minutes", "pickup_at", "dropoff_at"
    )


def completed_trips_not_paid(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List completed trips with a non-null payment status other than 'success'."""
    trips_df = Warehouse(spark, raw_dir, warehouse_dir).table("fct_trips")
    failing_df = declared.COMPLETED_TRIPS_HAVE_PAYMENT.failing_rows(trips_df)
    return failing_df.select(
        "trip_id", "trip_status", "payment_status", "payment_availability"
    )


def completed_trips_without_outcome(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List completed trips with no payment record or no payment status, along with their gross revenue.

    These trips pass the payment check because their status is null, even though there is no evidence of payment.
    """
    trips_df = Warehouse(spark, raw_dir, warehouse_dir).table("fct_trips")
    unsettled_df = trips_df.filter(
        is_completed("trip_status") & col("payment_status").isNull()
    )
    return unsettled_df.select(
        "trip_id",
        "trip_date",
        "payment_method",
        "payment_availability",
        "gross_revenue",
    )


def _record_id(model: str) -> Column:
    return col(*MODELS[model].key).alias("record_id")


def _explode_failures(
    df: DataFrame, checks: Sequence[RowCheck], *passthrough_columns: Column
) -> DataFrame:
    """Return `column_name` and `found_value` for each row and failed check, using a single table scan."""
    failures = [
        when(
            expr(check.fails_when),
            struct(
                lit(check.column).alias("column_name"),
                col(check.column).cast("string").alias("found_value"),
            ),
        )
        for check in checks
    ]
    failing_df = df.filter(" or ".join(f"({check.fails_when})" for check in checks))
    return failing_df.select(
        *passthrough_columns, inline(array_compact(array(*failures)))
    )
