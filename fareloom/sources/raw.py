"""Readers for the raw tables: append-only Parquet replicas of the transactional database.

Each table is stored at `<raw_dir>/<name>.parquet`, as a single file or an arbitrarily nested directory. `synced_at`
is the ingestion timestamp and is never null. All other columns are nullable, and keys may be duplicated.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.functions.times import instant

SCHEMAS = {
    "trips_raw": """
        trip_id bigint, rider_id bigint, driver_id bigint, vehicle_id bigint, city_id bigint,
        requested_at timestamp_ntz, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, status string,
        estimated_fare decimal(10,2), actual_fare decimal(10,2), surge_multiplier decimal(4,2),
        payment_method string, is_corporate boolean,
        created_at timestamp_ntz, updated_at timestamp_ntz, synced_at timestamp_ntz
    """,
    "payments_raw": """
        payment_id bigint, trip_id bigint, payment_status string, payment_provider string,
        amount decimal(10,2), fee decimal(10,2), currency string, created_at timestamp_ntz, synced_at timestamp_ntz
    """,
    "riders_raw": """
        rider_id bigint, signup_date string, country string, referral_code string,
        created_at timestamp_ntz, synced_at timestamp_ntz
    """,
    "drivers_raw": """
        driver_id bigint, onboarding_date date, driver_status string, city_id bigint, vehicle_id bigint,
        rating decimal(4,2), created_at timestamp_ntz, updated_at timestamp_ntz, synced_at timestamp_ntz
    """,
    "cities_raw": """
        city_id bigint, city_name string, country string, launch_date date, synced_at timestamp_ntz
    """,
    "driver_status_events_raw": """
        event_id bigint, driver_id bigint, status string, event_timestamp timestamp_ntz, synced_at timestamp_ntz
    """,
}

FRAUD_REVIEWS_SCHEMA = "trip_id bigint, is_fraud boolean, reviewed_at timestamp_ntz"

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_raw(
    spark: SparkSession,
    raw_dir: str,
    table_name: str,
    synced_through: datetime | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read a raw table, optionally limited to specific `files` and to rows synced at or before `synced_through`."""
    paths = (
        [raw_path(raw_dir, table_name)]
        if files is None
        else [_GLOB_CHARACTER.sub(r"\\\g<0>", file) for file in files]
    )
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        *paths, recursiveFileLookup=True
    )
    return (
        df.filter(col("synced_at") <= instant(synced_through)) if synced_through else df
    )


def raw_path(raw_dir: str, table_name: str) -> str:
    return f"{raw_dir}/{table_name}.parquet"


def stream_raw(
    spark: SparkSession, raw_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a raw table's existing and newly arriving files as a streaming DataFrame."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default the file source skips files over a week older than the latest one, which would drop backfills.
    reader = reader.option("maxFileAge", "36500d")
    # The file source rejects a literal path to a single file, but accepts a glob matching a file or a directory.
    return reader.parquet(
        f"{raw_dir}/{{{table_name}.parquet}}", recursiveFileLookup=True
    )


def read_fraud_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the manual fraud review results, at most one per trip."""
    return spark.read.schema(FRAUD_REVIEWS_SCHEMA).parquet(
        f"{raw_dir}/fraud_reviews.parquet"
    )
