"""Revenue reports. Revenue is realised only when a trip is completed and its payment succeeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
)

from fareloom.defaults import AS_OF, BOOKS_CLOSED_ON
from fareloom.functions.numbers import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    sum_money,
    percentage,
    rounded_mean,
)
from fareloom.functions.times import floor_month
from fareloom.models.marts import collect_trip_date_range
from fareloom.models.revenue import realised_amount
from fareloom.models.trips import is_completed, outcome_counts, with_measures
from fareloom.operators.joins import lookup_join
from fareloom.plans.warehouse import Warehouse

# Inclusive lower bounds of the surge bands: discounted, base price, then increasing surge.
SURGE_BANDS = (0.0, 1.0, 1.01, 1.25, 1.5, 2.0, 3.0)


def revenue_by_day_and_city(facts: DataFrame) -> DataFrame:
    """Aggregate trips and realised revenue by date and city. Revenue is null, not 0, for groups with no paid trips."""
    return facts.groupBy("trip_date", "city_id").agg(
        count("*").alias("total_trips"),
        count_if("is_revenue_realised").alias("paid_trips"),
        sum_money(realised_amount("net_revenue")).alias("total_net_revenue"),
        sum_money(realised_amount("gross_revenue")).alias("total_gross_revenue"),
    )


def daily_city_revenue(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return trip counts and realised revenue per day and city, in descending order of date and trip count."""
    facts = Warehouse(spark, raw_dir, warehouse_dir).table("fct_trips")
    return revenue_by_day_and_city(facts).orderBy(
        desc("trip_date"), desc("total_trips"), "city_id"
    )


def corporate_personal_revenue(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate trips and net revenue by revenue type (corporate or personal). The average excludes unpaid trips."""
    facts = Warehouse(spark, raw_dir, warehouse_dir).table("fct_trips")
    return facts.groupBy("revenue_type").agg(
        count("*").alias("total_trips"),
        sum_money(realised_amount("net_revenue")).alias("total_net_revenue"),
        rounded_mean(realised_amount("net_revenue")).alias("avg_net_revenue_per_trip"),
    )


def surge_impact(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how much surge pricing added to the fares of completed trips, including unpaid trips."""
    facts = Warehouse(spark, raw_dir, warehouse_dir).table("fct_trips")
    return (
        facts.filter(is_completed("trip_status"))
        .groupBy("is_surge")
        .agg(
            count("*").alias("total_trips"),
            rounded_mean(col("surge_multiplier").cast(MONEY_TYPE)).alias(
                "avg_surge_multiplier"
            ),
            sum_money("surge_revenue_impact").alias("total_surge_revenue"),
            rounded_mean("surge_revenue_impact").alias("avg_surge_per_trip"),
        )
    )


def outcomes_by_surge_band(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    bands: Sequence[float] = SURGE_BANDS,
) -> DataFrame:
    """Return trip outcomes, surge revenue and estimated fares lost to cancellations and no-shows per surge band.

    `surge_from` is the band's lower bound. It is null when the surge multiplier is null or below the lowest band.
    """
    trips = with_measures(Warehouse(spark, raw_dir, warehouse_dir).table("stg_trips"))
    band = coalesce(
        *(
            when(col("surge_multiplier") >= bound, bound)
            for bound in sorted(bands, reverse=True)
        )
    )
    is_cancelled_or_no_show = col("status").isin("cancelled", "no_show")
    return (
        trips.groupBy(band.alias("surge_from"))
        .agg(
            *outcome_counts(),
            percentage(count_if(is_completed()), count("*")).alias(
                "completion_rate_pct"
            ),
            sum_money(when(is_completed(), col("surge_revenue_impact"))).alias(
                "surge_revenue"
            ),
            sum_money(when(is_cancelled_or_no_show, col("estimated_fare"))).alias(
                "quotes_lost"
            ),
        )
        .orderBy("surge_from")
    )


def revenue_by_currency(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate realised revenue and fees by month, city and currency. Other reports sum currencies without conversion.

    Each trip uses the currency of its latest successful payment. Net revenue is gross revenue minus `total_fees`.
    A paid trip with a null fare has no gross or net revenue, so its fee is reported separately in `fees_without_fare`.
    """
    facts, payments = Warehouse(spark, raw_dir, warehouse_dir).tables(
        "fct_trips", "stg_payments"
    )
    latest_currency = F.max(struct("created_at", "payment_id", "currency"))["currency"]
    currencies = (
        payments.filter("payment_status = 'success'")
        .groupBy("trip_id")
        .agg(latest_currency.alias("currency"))
    )
    has_fare = col("gross_revenue").isNotNull()
    amounts = {
        "total_gross_revenue": col("gross_revenue"),
        "total_fees": when(has_fare, col("payment_fee")),
        "total_net_revenue": col("net_revenue"),
        "fees_without_fare": when(~has_fare, col("payment_fee")),
    }
    return (
        facts.filter("is_revenue_realised")
        .drop("currency")
        .join(currencies, "trip_id", "left")
        .groupBy(
            floor_month(col("trip_date")).alias("trip_month"), "city_id", "currency"
        )
        .agg(
            count("*").alias("paid_trips"),
            count_if(~has_fare).alias("trips_without_fare"),
            *(
                sum_money(coalesce(amount, lit(0))).alias(name)
                for name, amount in amounts.items()
            ),
        )
    )


def revenue_restatements(
    spark: SparkSession, raw_dir: str, closed_on: date = BOOKS_CLOSED_ON
) -> DataFrame:
    """Return daily city totals before `closed_on` whose trip count or net revenue changed since the start of that date.

    Late-arriving trips, late-arriving payments and corrections all change previously reported figures. Both reported
    and restated figures are computed from the raw tables, so no historical warehouse snapshot is needed.
    """
    closed_at = datetime.combine(closed_on, time())

    def load_trip_metrics(synced_through: datetime | None, prefix: str) -> DataFrame:
        facts = Warehouse(spark, raw_dir, synced_through=synced_through).table(
            "fct_trips"
        )
        return facts.filter(
            col("trip_date") < lit(closed_on.isoformat()).cast("date")
        ).select(
            "trip_date",
            "city_id",
            lit(1).alias(f"{prefix}_trips"),
            realised_amount("net_revenue").alias(f"{prefix}_net"),
        )

    net_revenue_change = (
        col("restated_net_revenue") - col("reported_net_revenue")
    ).cast(MONEY_TOTAL_TYPE)
    totals = {
        "reported_trips": count("reported_trips"),
        "restated_trips": count("restated_trips"),
        "reported_net_revenue": sum_money("reported_net"),
        "restated_net_revenue": sum_money("restated_net"),
    }
    return (
        load_trip_metrics(closed_at, "reported")
        .unionByName(load_trip_metrics(None, "restated"), allowMissingColumns=True)
        .groupBy("trip_date", "city_id")
        .agg(*(coalesce(total, lit(0)).alias(name) for name, total in totals.items()))
        .withColumn("net_revenue_change", net_revenue_change)
        .filter("reported_trips != restated_trips or net_revenue_change != 0")
    )


def city_revenue_calendar(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return gap-filled daily trips and net revenue for each known city, with 7-day rolling and cumulative revenue."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    facts = warehouse.table("fct_trips")
    daily_revenue = revenue_by_day_and_city(facts).withColumnRenamed(
        "trip_date", "date_day"
    )
    date_spine = warehouse.table("dim_cities").select(
        "city_id",
        explode(collect_trip_date_range(facts).scalar()).alias("date_day"),
        "city_name",
    )
    city_window = Window.partitionBy("city_id").orderBy("date_day")
    net_revenue = coalesce("total_net_revenue", lit(0))
    return date_spine.join(daily_revenue, ["city_id", "date_day"], "left").select(
        *date_spine.columns,
        coalesce("total_trips", lit(0)).alias("total_trips"),
        net_revenue.alias("net_revenue"),
        F.sum(net_revenue)
        .over(city_window.rowsBetween(-6, 0))
        .cast(MONEY_TOTAL_TYPE)
        .alias("net_revenue_7_days"),
        F.sum(net_revenue)
        .over(city_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("net_revenue_to_date"),
    )


def star_revenue_breakdown(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Aggregate trips, riders and net revenue by month, city name, driver status and rider activity.

    Trips are pre-aggregated per rider before the join to the rider dimension. This reduces hot keys such as booking
    desks to a few rows and avoids a distinct count of riders.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, as_of)
    facts, drivers, riders, cities = warehouse.tables(
        "fct_trips", "dim_drivers", "dim_riders", "dim_cities"
    )
    facts = lookup_join(
        facts,
        drivers.select("driver_id", "driver_status"),
        ["driver_id"],
        spread_by="trip_id",
    )
    facts = lookup_join(
        facts, cities.select("city_id", "city_name"), ["city_id"], spread_by="trip_id"
    )
    per_rider = facts.groupBy(
        floor_month(col("trip_date")).alias("trip_month"),
        "city_name",
        "driver_status",
        "rider_id",
    ).agg(
        count("*").alias("trips"),
        count_if("is_revenue_realised").alias("paid"),
        sum_money(realised_amount("net_revenue")).alias("net_revenue"),
    )
    rider_activity = riders.select(
        "rider_id", col("is_active").alias("rider_is_active")
    )
    return (
        per_rider.join(rider_activity, "rider_id", "left")
        .groupBy("trip_month", "city_name", "driver_status", "rider_is_active")
        .agg(
            F.sum("trips").alias("total_trips"),
            F.sum("paid").alias("paid_trips"),
            count("rider_id").alias("riders"),
            sum_money("net_revenue").alias("total_net_revenue"),
        )
    )
