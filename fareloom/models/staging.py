"""Staging layer: clean each raw table and deduplicate it to the latest record per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from fareloom.functions.numbers import MONEY_TYPE, PAYMENT_AMOUNT_TYPE
from fareloom.functions.text import lower_trimmed, upper_trimmed
from fareloom.functions.times import parse_timestamp
from fareloom.operators.latest import latest_per_key


@dataclass(frozen=True, eq=False)
class StagingSpec:
    """Staging configuration for one raw table. `cursor` is the time column that orders the versions of a key."""

    name: str
    source: str
    key: str
    cursor: str
    cleaning: Mapping[str, Callable[[str], Column]]
    widening: Mapping[str, str] = field(default_factory=dict)

    def clean(self, raw: DataFrame) -> DataFrame:
        """Clean and cast every version with a non-null key. Invalid values are kept for the data quality checks."""
        return self._widened(self._cleaned(raw))

    def stage(self, raw: DataFrame) -> DataFrame:
        """Return the latest cleaned record per key, breaking ties on the cursor by the other column values.

        Type widening doesn't affect ordering, so it is deferred until after the shuffle.
        """
        return self._widened(
            latest_per_key(self._cleaned(raw), [self.key], self.cursor)
        )

    def _cleaned(self, raw: DataFrame) -> DataFrame:
        cleaned_columns = {
            column: transform(column) for column, transform in self.cleaning.items()
        }
        return (
            raw.filter(col(self.key).isNotNull())
            .withColumns(cleaned_columns)
            .drop("synced_at")
        )

    def _widened(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                column: col(column).cast(data_type)
                for column, data_type in self.widening.items()
            }
        )


# Lower-case status and payment_method without trimming: a padded status is an error for data quality checks to report.
TRIPS = StagingSpec(
    name="stg_trips",
    source="trips_raw",
    key="trip_id",
    cursor="updated_at",
    cleaning={"status": lower, "payment_method": lower},
    widening={
        "estimated_fare": MONEY_TYPE,
        "actual_fare": MONEY_TYPE,
        "surge_multiplier": "double",
    },
)

PAYMENTS = StagingSpec(
    name="stg_payments",
    source="payments_raw",
    key="payment_id",
    cursor="created_at",
    cleaning={
        "payment_status": lower_trimmed,
        "payment_provider": lower_trimmed,
        "currency": upper_trimmed,
    },
    widening={"amount": PAYMENT_AMOUNT_TYPE, "fee": PAYMENT_AMOUNT_TYPE},
)

RIDERS = StagingSpec(
    name="stg_riders",
    source="riders_raw",
    key="rider_id",
    cursor="created_at",
    cleaning={"signup_date": parse_timestamp, "country": lower_trimmed},
)

DRIVERS = StagingSpec(
    name="stg_drivers",
    source="drivers_raw",
    key="driver_id",
    cursor="updated_at",
    cleaning={"driver_status": lower_trimmed},
    widening={"rating": "double"},
)

CITIES = StagingSpec(
    name="stg_cities",
    source="cities_raw",
    key="city_id",
    cursor="launch_date",
    cleaning={"city_name": lower_trimmed, "country": lower_trimmed},
    widening={"launch_date": "timestamp_ntz"},
)

STATUS_EVENTS = StagingSpec(
    name="stg_driver_status_events",
    source="driver_status_events_raw",
    key="event_id",
    cursor="event_timestamp",
    cleaning={"status": lower_trimmed},
)

ALL = (TRIPS, PAYMENTS, RIDERS, DRIVERS, CITIES, STATUS_EVENTS)

# Tables that grow with traffic are materialised and loaded incrementally. DRIVERS and CITIES are views.
INCREMENTAL = (TRIPS, PAYMENTS, RIDERS, STATUS_EVENTS)
