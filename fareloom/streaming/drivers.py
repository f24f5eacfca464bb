"""Streaming jobs for driver presence, sessions and profile history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fareloom.models import profiles, staging
from fareloom.models.sessions import filter_ended_sessions, online_spells
from fareloom.plans.upkeep import refresh_intervals
from fareloom.plans.warehouse import Warehouse
from fareloom.sources.raw import stream_raw
from fareloom.sources.tables import StoredTable
from fareloom.streaming.ingest import (
    AVAILABLE_NOW,
    Feed,
    TriggerConfig,
    ingest_feeds,
    run_stream,
    staging_feed,
)


def stream_driver_presence(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a live table of each driver's latest status and last online timestamp.

    Both are max aggregates, so they tolerate late and duplicate events. A plain streaming aggregation is therefore
    enough, with one small state row per driver. Each micro-batch upserts only the drivers it has events for.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    table = warehouse.stored_in("live", "driver_presence", ["driver_id"])
    source = staging.STATUS_EVENTS.source
    events_df = stream_raw(spark, warehouse.raw_dir, source, pace.files_per_batch)
    run_stream(
        warehouse, table.name, _latest_driver_presence(events_df), table.upsert, pace
    )
    return table.read(
        table.version()
        or table.replace(
            _latest_driver_presence(warehouse.table(source).filter("false"))
        )
    )


def stream_driver_sessions(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a live table of online sessions. A late event can shorten a session; a correction can move or delete it.

    The stored table also includes open sessions, so that a later micro-batch can close them.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    events_feed = staging_feed(warehouse, staging.STATUS_EVENTS)
    sessions = _interval_table(
        warehouse, "driver_sessions", events_feed.table, end="offline_at"
    )
    refresh = partial(
        refresh_intervals,
        sessions,
        events_feed.table,
        online_spells,
        "driver_id",
        start="online_at",
    )
    ingest_feeds(warehouse, [events_feed], pace, refresh)
    return filter_ended_sessions(sessions.read())


def stream_driver_history(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the full SCD Type 2 driver history.

    A late-arriving version is inserted in event-time order and shortens the previous version's validity interval.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    versions = warehouse.stored_in(
        "live", "driver_versions", profiles.VERSION_KEY, dated_by="updated_at"
    )
    history = _interval_table(warehouse, "driver_history", versions, end="valid_to")
    refresh = partial(
        refresh_intervals,
        history,
        versions,
        profiles.profile_history,
        "driver_id",
        start="valid_from",
    )
    ingest_feeds(
        warehouse,
        [Feed(staging.DRIVERS.source, profiles.profile_versions, versions)],
        pace,
        refresh,
    )
    return history.read()


def _interval_table(
    warehouse: Warehouse, name: str, source: StoredTable, end: str
) -> StoredTable:
    """Return a table sorted by interval end, which clusters the open and recent intervals that micro-batches read."""
    return warehouse.stored_in("live", name, source.key, sorted_by=end, dated_by=end)


def _latest_driver_presence(raw_df: DataFrame) -> DataFrame:
    """Aggregate valid events per driver, without deduplicating by event ID. On an exact tie, 'online' is chosen."""
    latest_event = F.max(struct("event_timestamp", "event_id", "status"))
    return (
        staging.STATUS_EVENTS.clean(raw_df)
        .dropna(subset=["driver_id", "event_timestamp"])
        .filter(col("status").isin("online", "offline"))
        .groupBy("driver_id")
        .agg(
            latest_event["status"].alias("status"),
            latest_event["event_id"].alias("last_event_id"),
            latest_event["event_timestamp"].alias("last_event_at"),
            F.max(when(col("status") == "online", col("event_timestamp"))).alias(
                "last_online_at"
            ),
        )
    )
