"""Data quality check definitions for each table, grouped by layer."""

from __future__ import annotations

from fareloom.models.fraud import RISK_TIERS
from fareloom.models.trips import OUTCOMES
from fareloom.quality.checks import (
    Check,
    ForeignKey,
    RowCheck,
    UniqueVersions,
    accepted_range,
    accepted_values,
    not_null,
    primary_key,
)

# Accepted values for categorical columns.
PAYMENT_METHODS = ("card", "wallet", "cash")
DRIVER_STATUSES = ("active", "suspended", "inactive")
PAYMENT_STATUSES = ("success", "failed")
PAYMENT_PROVIDERS = ("stripe", "paypal")
EVENT_STATUSES = ("online", "offline")
REVENUE_TYPES = ("corporate", "personal")
PAYMENT_AVAILABILITIES = ("no_payment_record", "payment_failed", "payment_success")

RATING_IN_RANGE = accepted_range("rating", 0, 5)
NO_NEGATIVE_REVENUE = RowCheck(
    "net_revenue", "no_negative_revenue", "is_revenue_realised and net_revenue < 0"
)
TRIP_DURATION_POSITIVE = RowCheck(
    "trip_duration_minutes",
    "trip_duration_positive",
    "trip_status = 'completed' and trip_duration_minutes <= 0",
)
COMPLETED_TRIPS_HAVE_PAYMENT = RowCheck(
    "payment_status",
    "completed_trips_have_payment",
    "trip_status = 'completed' and payment_status != 'success'",
)

# Checks shared by raw and staging tables. Staging adds checks that only hold after cleaning.
_TRIP_CHECKS = [
    *not_null(
        "rider_id",
        "driver_id",
        "vehicle_id",
        "city_id",
        "requested_at",
        "created_at",
        "updated_at",
    ),
    accepted_values("status", OUTCOMES),
    accepted_values("payment_method", PAYMENT_METHODS),
]
_PAYMENT_CHECKS = [
    *not_null("trip_id", "created_at"),
    accepted_values("payment_status", PAYMENT_STATUSES),
    accepted_values("payment_provider", PAYMENT_PROVIDERS),
]
_RIDER_CHECKS = not_null("signup_date", "created_at")
_DRIVER_CHECKS = [
    *primary_key("driver_id"),
    *not_null("onboarding_date", "city_id", "vehicle_id", "created_at", "updated_at"),
    accepted_values("driver_status", DRIVER_STATUSES),
]
_EVENT_CHECKS = [
    *primary_key("event_id"),
    *not_null("driver_id", "event_timestamp"),
    accepted_values("status", EVENT_STATUSES),
]
_RISK_CHECKS = [
    *not_null("fraud_signal_score", "risk_tier"),
    accepted_values("risk_tier", RISK_TIERS),
]

CHECKS: dict[str, dict[str, list[Check]]] = {
    "source": {
        "trips_raw": [*not_null("trip_id"), *_TRIP_CHECKS],
        "payments_raw": [*not_null("payment_id"), *_PAYMENT_CHECKS],
        "riders_raw": [*not_null("rider_id"), *_RIDER_CHECKS],
        "drivers_raw": _DRIVER_CHECKS,
        "cities_raw": not_null("city_id", "city_name"),
        "driver_status_events_raw": _EVENT_CHECKS,
    },
    "staging": {
        "stg_trips": [
            *primary_key("trip_id"),
            *_TRIP_CHECKS,
            *not_null("is_corporate"),
            ForeignKey("rider_id", "stg_riders"),
            ForeignKey("driver_id", "stg_drivers"),
            ForeignKey("city_id", "stg_cities"),
        ],
        "stg_payments": [
            *primary_key("payment_id"),
            *_PAYMENT_CHECKS,
            *not_null("currency"),
            ForeignKey("trip_id", "stg_trips"),
        ],
        "stg_riders": [*primary_key("rider_id"), *_RIDER_CHECKS, *not_null("country")],
        "stg_drivers": [*_DRIVER_CHECKS, ForeignKey("city_id", "stg_cities")],
        "stg_driver_status_events": [
            *_EVENT_CHECKS,
            *not_null("status"),
            ForeignKey("driver_id", "stg_drivers"),
        ],
    },
    "intermediate": {
        "int_trips_enriched": [
            *primary_key("trip_id"),
            *not_null("is_surge"),
            *not_null(
                "trip_duration_minutes",
                where="status = 'completed' and pickup_at is not null and dropoff_at is not null",
            ),
        ],
        "int_surge_thresholds": not_null("p95_surge", "p99_surge"),
        "int_trips_flagged": [*primary_key("trip_id"), *_RISK_CHECKS],
        "int_trips_revenue": [
            *primary_key("trip_id"),
            *not_null("revenue_type", "payment_availability", "is_revenue_realised"),
            accepted_values("revenue_type", REVENUE_TYPES),
            accepted_values("payment_availability", PAYMENT_AVAILABILITIES),
        ],
        "int_driver_trip_summary": [
            *primary_key("driver_id"),
            *not_null("total_trips", "is_churned", "days_since_last_trip"),
        ],
        "int_driver_activity": [
            *primary_key("driver_id"),
            *not_null("total_online_hours", "total_online_sessions"),
        ],
        "int_rider_lifetime_value": [
            *primary_key("rider_id"),
            *not_null("total_spent", where="completed_trips > 0"),
            *not_null("is_active", where="total_trips is not null"),
        ],
    },
    "marts": {
        "fct_trips": [
            *primary_key("trip_id"),
            *not_null(
                "rider_id",
                "driver_id",
                "city_id",
                "trip_date",
                "trip_status",
                "is_revenue_realised",
            ),
            accepted_values("trip_status", OUTCOMES),
            *_RISK_CHECKS,
            NO_NEGATIVE_REVENUE,
            TRIP_DURATION_POSITIVE,
            COMPLETED_TRIPS_HAVE_PAYMENT,
        ],
        "dim_drivers": primary_key("driver_id"),
        "dim_riders": primary_key("rider_id"),
        "dim_cities": primary_key("city_id"),
    },
    "snapshot": {
        "drivers_snapshot": [
            *not_null("driver_id"),
            UniqueVersions("driver_id"),
            accepted_values("driver_status", (*DRIVER_STATUSES, "pending")),
            RATING_IN_RANGE,
        ],
    },
}


def get_checks_by_name(name: str, *layers: str) -> dict[str, list[Check]]:
    """Return the checks named `name` in the given layers, keyed by table. Tables with no match are omitted."""
    checks_by_table = {
        table: [check for check in checks if check.name == name]
        for layer in layers
        for table, checks in CHECKS[layer].items()
    }
    return {table: checks for table, checks in checks_by_table.items() if checks}
