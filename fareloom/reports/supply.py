"""Reports on driver online sessions, utilisation, and hourly supply and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lead,
    least,
    sequence,
    when,
)

from fareloom.functions.numbers import percentage, integer_divide
from fareloom.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_micros,
    to_micros,
)
from fareloom.models.sessions import build_online_sessions
from fareloom.models.trips import duration_minutes, is_surge
from fareloom.operators.joins import lookup_join
from fareloom.operators.timelines import with_containing_interval
from fareloom.plans.warehouse import Warehouse
from fareloom.session import materialize


def driver_online_sessions(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return online sessions, each running from an 'online' event to the same driver's next status event."""
    return build_online_sessions(
        Warehouse(spark, raw_dir, warehouse_dir).table("stg_driver_status_events")
    )


def driver_utilisation(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each driver's percentage of online time spent on trips, and count trips taken while offline.

    A trip's full duration is attributed to the session in which it was requested, so utilisation can exceed 100%.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    events = warehouse.table("stg_driver_status_events").dropna(subset="driver_id")
    sessions = materialize(build_online_sessions(events).drop("event_id"), "sessions")
    trips = (
        warehouse.table("stg_trips")
        .dropna(subset=["driver_id", "requested_at"])
        .select(
            "trip_id", "driver_id", "requested_at", duration_minutes().alias("minutes")
        )
    )
    trips_with_session = with_containing_interval(
        trips,
        sessions.drop("session_duration_minutes"),
        key="driver_id",
        point_id="trip_id",
        time="requested_at",
        start="online_at",
        end="offline_at",
        name="session",
    )
    per_session = trips_with_session.groupBy(
        "driver_id", col("session.online_at").alias("session_start")
    ).agg(count("*").alias("trips"), F.sum("minutes").alias("minutes"))

    in_session = col("session_start").isNotNull()
    return (
        per_session.unionByName(
            sessions.select("driver_id", "session_duration_minutes"),
            allowMissingColumns=True,
        )
        .groupBy("driver_id")
        .agg(
            count("session_duration_minutes").alias("sessions"),
            F.sum("session_duration_minutes").alias("online_minutes"),
            count_if(in_session).alias("sessions_with_trip"),
            F.sum(when(in_session, col("trips"))).alias("trips_in_session"),
            F.sum(when(~in_session, col("trips"))).alias("trips_outside_session"),
            F.sum(when(in_session, col("minutes"))).alias("busy_minutes"),
        )
        .fillna(0)
        .withColumn(
            "utilisation_pct", percentage(col("busy_minutes"), col("online_minutes"))
        )
    )


def city_hourly_supply_demand(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare online drivers with requested and surge trips per city and hour. Drivers count in their home city."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    events, drivers, trips = warehouse.tables(
        "stg_driver_status_events", "stg_drivers", "stg_trips"
    )
    sessions = lookup_join(
        build_online_sessions(events),
        drivers.select("driver_id", "city_id"),
        ["driver_id"],
        "event_id",
    )
    demand = (
        trips.dropna(subset=["city_id", "requested_at"])
        .groupBy(
            "city_id",
            integer_divide(to_micros(col("requested_at")), MICROS_PER_HOUR).alias(
                "hour"
            ),
        )
        .agg(
            count("*").alias("trips_requested"),
            count_if(is_surge()).alias("surge_trips"),
        )
    )
    return (
        _hourly_supply(sessions.dropna(subset="city_id"))
        .join(demand, ["city_id", "hour"], "full")
        .fillna(0)
        .withColumn("hour", from_micros(col("hour") * MICROS_PER_HOUR))
        .withColumnRenamed("hour", "hour_start")
    )


def _hourly_supply(sessions: DataFrame) -> DataFrame:
    """Return the online driver count and online seconds per city and epoch hour.

    Hours between a session's first and last are counted with a running total per city, so a session left open for
    months costs no more than any other. A driver's sessions don't overlap, so no driver is double-counted in an hour.
    """
    hour = col("hour")
    city_window = Window.partitionBy("city_id").orderBy("hour")
    hourly_counts = (
        _session_boundary_hours(sessions)
        .groupBy("city_id", "hour")
        .agg(
            count_distinct("driver_id").alias("drivers"),
            *(F.sum(name).alias(name) for name in ("micros", "runs_on", "ran_in")),
        )
        .withColumn("running", F.sum(col("runs_on") - col("ran_in")).over(city_window))
        .withColumn(
            "until",
            when(col("running") > 0, lead(hour).over(city_window) - 1).otherwise(hour),
        )
        .withColumn("covered", explode(sequence(hour, "until")))
    )
    is_boundary_hour = (col("covered") == hour).cast("bigint")
    full_hour_drivers = col("running") - is_boundary_hour * col("runs_on")
    return hourly_counts.select(
        "city_id",
        col("covered").alias("hour"),
        (full_hour_drivers + is_boundary_hour * col("drivers")).alias("drivers_online"),
        (
            full_hour_drivers * 3600
            + integer_divide(is_boundary_hour * col("micros"), MICROS_PER_SECOND)
        ).alias("online_seconds"),
    )


def _session_boundary_hours(sessions: DataFrame) -> DataFrame:
    """Explode each session into its distinct first and last hours, with the microseconds online in each.

    `runs_on` flags sessions that continue past the hour, and `ran_in` flags sessions that started before it.
    """
    start = col("start")
    end = col("end")
    hour = col("hour")
    hour_start = hour * MICROS_PER_HOUR
    hour_end = (hour + 1) * MICROS_PER_HOUR
    boundary_hours = array(
        integer_divide(start, MICROS_PER_HOUR), integer_divide(end - 1, MICROS_PER_HOUR)
    )
    return (
        sessions.withColumns(
            {"start": to_micros(col("online_at")), "end": to_micros(col("offline_at"))}
        )
        .withColumn("hour", explode(array_distinct(boundary_hours)))
        .select(
            "city_id",
            "driver_id",
            hour,
            (least(end, hour_end) - greatest(start, hour_start)).alias("micros"),
            (end > hour_end).cast("bigint").alias("runs_on"),
            (start < hour_start).cast("bigint").alias("ran_in"),
        )
    )
