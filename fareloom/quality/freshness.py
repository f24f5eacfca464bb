"""Source freshness checks, which detect stalled ingestion from the age of each raw table's latest record."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, sequence, when

from fareloom.defaults import FRESHNESS_CHECKED_AT
from fareloom.functions.times import ceil_hour, hours_interval, instant, seconds_between
from fareloom.operators.unions import union_by_name
from fareloom.sources.raw import read_raw


class FreshnessThresholds(NamedTuple):
    """A table's timestamp column and the ages, in hours, above which it gets a warning or an error."""

    loaded_at: str
    warn_hours: int
    error_hours: int


# Cities change too rarely to be monitored.
FRESHNESS_THRESHOLDS = {
    "trips_raw": FreshnessThresholds("updated_at", warn_hours=2, error_hours=2),
    "drivers_raw": FreshnessThresholds("updated_at", warn_hours=4, error_hours=8),
    "riders_raw": FreshnessThresholds("created_at", warn_hours=4, error_hours=8),
    "payments_raw": FreshnessThresholds("created_at", warn_hours=3, error_hours=6),
    "driver_status_events_raw": FreshnessThresholds(
        "event_timestamp", warn_hours=2, error_hours=4
    ),
}


def source_freshness(
    spark: SparkSession, raw_dir: str, checked_at: datetime = FRESHNESS_CHECKED_AT
) -> DataFrame:
    """Return each monitored table's latest record timestamp, its age, and a 'pass', 'warn' or 'error' status."""
    latest_df = union_by_name(
        read_raw(spark, raw_dir, table).agg(*_newest(table, config))
        for table, config in FRESHNESS_THRESHOLDS.items()
    )
    return latest_df.select(
        "source_table",
        "max_loaded_at",
        seconds_between(col("max_loaded_at"), instant(checked_at)).alias("age_seconds"),
        _freshness_status(instant(checked_at)),
    )


def freshness_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay the freshness check at each hour boundary since a table's first sync, using the rows synced by then.

    Rows are pre-aggregated by table and hour, so the window size scales with the time range rather than data volume.
    """
    landed_by = col("landed_by")
    hourly_df = union_by_name(
        read_raw(spark, raw_dir, table)
        .groupBy(ceil_hour(col("synced_at")).alias("landed_by"))
        .agg(*_newest(table, config))
        for table, config in FRESHNESS_THRESHOLDS.items()
    )
    window = Window.partitionBy("source_table").orderBy(landed_by)
    fill_until = coalesce(lead(landed_by).over(window) - hours_interval(1), landed_by)
    return (
        hourly_df.withColumns(
            {
                "max_loaded_at": F.max("max_loaded_at").over(window),
                "quiet_until": fill_until,
            }
        )
        .withColumn(
            "checked_at", explode(sequence(landed_by, "quiet_until", hours_interval(1)))
        )
        .select(
            "source_table",
            "checked_at",
            "max_loaded_at",
            _freshness_status(col("checked_at")),
        )
    )


def _newest(table: str, config: FreshnessThresholds) -> list[Column]:
    return [
        lit(table).alias("source_table"),
        F.max(config.loaded_at).alias("max_loaded_at"),
        hours_interval(config.warn_hours).alias("warn_after"),
        hours_interval(config.error_hours).alias("error_after"),
    ]


def _freshness_status(checked_at: Column) -> Column:
    """Return the freshness status column. A table with no timestamped records gets 'error'."""
    age = checked_at - col("max_loaded_at")
    is_stale = age.isNull() | (age > col("error_after"))
    return (
        when(is_stale, "error")
        .when(age > col("warn_after"), "warn")
        .otherwise("pass")
        .alias("status")
    )
