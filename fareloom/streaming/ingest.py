"""Upsert streams of raw rows into stored tables, keeping the latest version of each key.

Updates can arrive arbitrarily late, so the required state is the entire table. The stored table serves as that
state, avoiding a second copy in Spark's state store. The checkpoint only tracks which files have been read. Writes
are idempotent: a micro-batch replayed after a restart changes nothing, as its rows are already stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from fareloom.models import staging
from fareloom.plans.upkeep import upsert_latest
from fareloom.plans.warehouse import Warehouse
from fareloom.session import in_parallel
from fareloom.sources.raw import stream_raw
from fareloom.sources.tables import StoredTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query. By default, the query processes all available files and then stops.

    Set `every` to a processing-time interval, such as '1 minute', to poll for new files until stopped. A backlog is
    split into micro-batches of `files_per_batch` files, so an interruption loses at most one batch of work.
    """

    files_per_batch: int = 10_000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class Feed:
    """A raw source, its deduplication function, and a target table that keeps the latest row per key by `order_by`."""

    source: str
    newest: Callable[[DataFrame], DataFrame]
    table: StoredTable
    order_by: str | None = None

    def merge(self, raw_df: DataFrame) -> None:
        """Upsert the raw rows that are newer than any existing row with the same key."""
        upsert_latest(self.table, self.newest(raw_df), self.order_by)


def staging_feed(warehouse: Warehouse, spec: staging.StagingSpec) -> Feed:
    """Build the feed that updates one of the warehouse's staging tables."""
    return Feed(spec.source, spec.stage, warehouse.stored(spec.name), spec.cursor)


def ingest_feeds(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    pace: TriggerConfig,
    after_batch: Callable[[], object] = lambda: None,
) -> None:
    """Merge each micro-batch into the feeds' target tables, calling `after_batch` once all of them are updated.

    The feeds share one streaming query, so that a table derived from several of them has a single writer.
    """
    spark = warehouse.spark
    streams = [
        stream_raw(spark, warehouse.raw_dir, feed.source, pace.files_per_batch).select(
            struct("*").alias(feed.source)
        )
        for feed in feeds
    ]

    def merge_batch(batch_df: DataFrame) -> None:
        in_parallel(
            spark,
            (
                partial(feed.merge, batch_df.select(f"{feed.source}.*"))
                for feed in feeds
            ),
        )
        after_batch()

    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )
    run_stream(
        warehouse,
        "+".join(feed.table.name for feed in feeds),
        combined_df,
        merge_batch,
        pace,
    )

    # No micro-batch runs for an empty source or a caught-up stream, so initialise missing or newly added tables here.
    for feed in feeds:
        if not feed.table.version():
            feed.merge(warehouse.table(feed.source).filter("false"))
    after_batch()


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    pace: TriggerConfig,
) -> None:
    """Run a streaming query from the named checkpoint until it has caught up or is stopped."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: write_batch(batch_df))
        .option("checkpointLocation", f"{warehouse.location}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_trips_upsert(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the stream of trip updates into staging, including late-arriving ones."""
    return _stream_to_staging(
        Warehouse(spark, raw_dir, warehouse_dir), staging.TRIPS, pace
    )


def stream_status_events_upsert(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the stream of status events into staging, deduplicating no matter how late a duplicate arrives."""
    return _stream_to_staging(
        Warehouse(spark, raw_dir, warehouse_dir), staging.STATUS_EVENTS, pace
    )


def _stream_to_staging(
    warehouse: Warehouse, spec: staging.StagingSpec, pace: TriggerConfig
) -> DataFrame:
    feed = staging_feed(warehouse, spec)
    ingest_feeds(warehouse, [feed], pace)
    return feed.table.read()
