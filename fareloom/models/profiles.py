"""Driver profile history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fareloom.models import staging
from fareloom.operators.history import build_scd2_history
from fareloom.operators.latest import latest_per_key
from fareloom.operators.timelines import with_containing_interval

VERSION_KEY = ("driver_id", "updated_at")
TRACKED_COLUMNS = ("driver_status", "vehicle_id", "rating")


def profile_versions(drivers_raw: DataFrame) -> DataFrame:
    """Clean and deduplicate by driver and `updated_at`. Rows without `updated_at` can't be ordered and are dropped."""
    return latest_per_key(
        staging.DRIVERS.clean(drivers_raw).dropna(subset="updated_at"), VERSION_KEY
    )


def profile_history(versions: DataFrame) -> DataFrame:
    """Build the SCD2 history, where each version is valid from its `updated_at` until the driver's next version."""
    return build_scd2_history(versions, "driver_id", "updated_at")


def with_driver_profile(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Join each trip to the driver profile version that was valid at `requested_at` (point-in-time join)."""
    versions = history.select(
        "driver_id",
        "valid_from",
        "valid_to",
        "driver_status",
        "city_id",
        "vehicle_id",
        "rating",
    )
    joined = with_containing_interval(
        trips,
        versions,
        key="driver_id",
        point_id="trip_id",
        time="requested_at",
        start="valid_from",
        end="valid_to",
        name="profile",
    )
    return joined.select(
        *trips.columns,
        "profile.valid_from",
        "profile.driver_status",
        *(
            col("profile")[name].alias(f"driver_{name}")
            for name in ("city_id", "vehicle_id", "rating")
        ),
    )
