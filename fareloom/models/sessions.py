"""Sessionise driver status events and compute time spent online."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fareloom.functions.numbers import rounded_ratio
from fareloom.functions.times import minutes_between
from fareloom.operators.timelines import with_lead


def online_spells(events: DataFrame) -> DataFrame:
    """Return one session per 'online' event, ending at the driver's next event; `offline_at` is null if there is none.

    Events can be lost, so statuses may not alternate: a session ends at the next event regardless of its status.
    Zero-length sessions are dropped. Events with a null driver_id are treated as a single driver.
    """
    start = col("online_at")
    end = col("offline_at")
    valid_events = events.dropna(subset="event_timestamp").select(
        "event_id",
        "driver_id",
        col("event_timestamp").alias("online_at"),
        expr("status = 'online' as opens"),
    )
    return (
        with_lead(
            valid_events, "driver_id", ["online_at", "event_id"], {"offline_at": start}
        )
        .filter(col("opens") & (end.isNull() | (end > start)))
        .drop("opens")
    )


def filter_ended_sessions(sessions: DataFrame) -> DataFrame:
    """Keep the sessions that have ended and add their duration in whole minutes."""
    minutes = minutes_between(col("online_at"), col("offline_at"))
    return sessions.filter(col("offline_at").isNotNull()).withColumn(
        "session_duration_minutes", minutes
    )


def build_online_sessions(events: DataFrame) -> DataFrame:
    """Return one ended session per 'online' event whose next event for the same driver is strictly later."""
    return filter_ended_sessions(online_spells(events))


def online_date() -> Column:
    return col("online_at").cast("date").alias("online_date")


def session_metrics() -> dict[str, Column]:
    """Return a session's additive metrics for driver totals. Open sessions contribute nothing."""
    start = col("online_at")
    end = col("offline_at")
    return {
        "sessions": end.isNotNull().cast("bigint"),
        "minutes": minutes_between(start, end),
    }


def driver_activity(events: DataFrame) -> DataFrame:
    """Compute online time, session count and first and last online dates for each driver with an ended session."""
    return activity_of(
        online_spells(events).withColumns(
            {"online_date": online_date(), **session_metrics()}
        )
    )


def activity_of(entries: DataFrame) -> DataFrame:
    """Compute driver activity from `session_metrics`, per session or pre-aggregated by driver and `online_date`."""
    return (
        entries.filter("sessions > 0")
        .groupBy("driver_id")
        .agg(
            rounded_ratio(F.sum("minutes"), lit(60)).alias("total_online_hours"),
            F.sum("sessions").alias("total_online_sessions"),
            rounded_ratio(F.sum("minutes"), F.sum("sessions")).alias(
                "avg_session_duration_minutes"
            ),
            F.min("online_date").alias("first_online_date"),
            F.max("online_date").alias("last_online_date"),
        )
    )
