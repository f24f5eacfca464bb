"""Synthetic raw tables for tests, much dirtier than real data and with deliberately corrupted text.

Values are drawn from small pools, so ties, duplicates and boundary values are common. Any column except `synced_at`
can be null. Foreign keys are skewed: one rider, driver, city and trip each account for about a third of the references.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

# Timestamps on and around the monthly runs, the three-day lookback, the 30-day rule and a New York DST transition.
BASE_TIMESTAMPS = (
    datetime(2025, 3, 9, 1, 59),
    datetime(2025, 4, 10),
    datetime(2025, 4, 28),
    datetime(2025, 5, 1),
    datetime(2025, 5, 15),
    datetime(2025, 5, 29),
    datetime(2025, 6, 1),
    datetime(2025, 6, 15),
    datetime(2025, 7, 1),
)
TIME_OFFSETS = tuple(
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1e-6, 59.999999, 60, 120, 3600, 5400.5, 28800, 28860)
)
DELAYS = tuple(timedelta(hours=hours) for hours in (0, 0, 0, 0, 0.25, 3, 72, 500))
AMOUNTS = tuple(
    map(
        Decimal,
        (
            "0",
            "0.01",
            "0.03",
            "-4.99",
            "1.25",
            "10.05",
            "12.50",
            "33.33",
            "99999999.99",
        ),
    )
)
SURGES = tuple(
    map(Decimal, ("0", "0.29", "1", "1", "1", "1.01", "1.15", "2", "2", "-2", "10"))
)
SIGNUP_DATES = (
    "2025-03-04",
    "2025-03-09 02:30:00",
    "2025-04-30t23:30:00.25-01:00",
    " 2025-05-01T00:10:00+05:30\n",
    "2025-06-20T09:30:00z",
    "2025-02-30",
    "04/03/2025",
    "2025-03-04T24:00:00",
    "2025-03-04T09:30:00+14:01",
    "",
)

Row = dict[str, object]


def generate_messy_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)

    def random_foreign_key(num_keys: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(-1, num_keys + 2)

    def random_timestamp() -> datetime:
        return (
            rng.choice(BASE_TIMESTAMPS)
            + rng.choice(TIME_OFFSETS)
            - rng.choice(TIME_OFFSETS)
        )

    def dirty_text(*choices: str) -> str:
        value = rng.choice(choices)
        return rng.choice(
            [
                *[value] * 12,
                value.upper(),
                f" {value}\t",
                f"\u00a0{value.title()}\u2003",
                "",
                "timeout",
            ]
        )

    def make_trip() -> Row:
        requested_at = random_timestamp()
        pickup_at = requested_at + rng.choice(TIME_OFFSETS)
        return {
            "rider_id": random_foreign_key(25),
            "driver_id": random_foreign_key(20),
            "vehicle_id": rng.randint(1, 2),
            "city_id": random_foreign_key(4),
            "requested_at": requested_at,
            "pickup_at": pickup_at,
            "dropoff_at": pickup_at
            + rng.choice(TIME_OFFSETS) * rng.choice([1, 1, 1, -1]),
            "status": dirty_text(
                "completed", "completed", "completed", "cancelled", "no_show"
            ),
            "estimated_fare": rng.choice(AMOUNTS),
            "actual_fare": rng.choice(AMOUNTS),
            "surge_multiplier": min(
                rng.choice(SURGES),
                Decimal(rng.randrange(100, 180) * requested_at.month) / 100,
            ),
            "payment_method": dirty_text("card", "wallet", "cash"),
            "is_corporate": rng.random() < 0.3,
            "created_at": requested_at,
            "updated_at": rng.choice([pickup_at, pickup_at, random_timestamp()]),
        }

    def make_payment() -> Row:
        return {
            "trip_id": random_foreign_key(400),
            "payment_status": dirty_text("success", "success", "failed"),
            "payment_provider": dirty_text("stripe", "paypal"),
            "amount": rng.choice(AMOUNTS),
            "fee": rng.choice(AMOUNTS),
            "currency": dirty_text("GBP", "eur"),
            "created_at": random_timestamp(),
        }

    def make_rider() -> Row:
        return {
            "signup_date": rng.choice(SIGNUP_DATES),
            "country": dirty_text("Österreich", "uk"),
            "referral_code": dirty_text("SPRING", "a b " * 500),
            "created_at": random_timestamp(),
        }

    def make_driver() -> Row:
        return {
            "onboarding_date": date(2024, 1, rng.randint(1, 2)),
            "driver_status": dirty_text("active", "active", "pending"),
            "city_id": random_foreign_key(4),
            "vehicle_id": rng.randint(1, 2),
            "rating": Decimal(rng.choice(["5", "5", "5", "0", "5.01", "-1"])),
            "created_at": BASE_TIMESTAMPS[0],
            "updated_at": random_timestamp(),
        }

    def make_city() -> Row:
        return {
            "city_name": dirty_text("Zürich", "new town"),
            "country": dirty_text("CH", "uk"),
            "launch_date": random_timestamp().date(),
        }

    def make_status_event() -> Row:
        return {
            "driver_id": random_foreign_key(20),
            "status": dirty_text("online", "offline"),
            "event_timestamp": random_timestamp(),
        }

    reviews = [
        {
            "trip_id": trip_id,
            "is_fraud": rng.random() < 0.3,
            "reviewed_at": random_timestamp(),
        }
        for trip_id in range(0, 420, 3)
    ]
    return {
        "trips_raw": _versions(rng, make_trip, "trip_id", 400, "updated_at"),
        "payments_raw": _versions(rng, make_payment, "payment_id", 600, "created_at"),
        "riders_raw": _versions(rng, make_rider, "rider_id", 25, "created_at"),
        "drivers_raw": _versions(
            rng, make_driver, "driver_id", 20, "updated_at", most=9
        ),
        "cities_raw": _versions(rng, make_city, "city_id", 4, None, most=6),
        "driver_status_events_raw": _versions(
            rng, make_status_event, "event_id", 400, "event_timestamp"
        ),
        "fraud_reviews": reviews,
    }


def _versions(
    rng: random.Random,
    make_row: Callable[[], Row],
    key_column: str,
    num_keys: int,
    cursor_column: str | None,
    most: int = 3,
) -> list[Row]:
    """Generate 1 to `most` versions per key, each changing none, a few or many columns of the previous version."""
    rows = []
    for key in range(num_keys):
        record = make_row()
        for _ in range(rng.randint(1, most)):
            change_rate = rng.choice([0, 0.3, 0.8])
            record = {
                name: value if rng.random() < change_rate else record[name]
                for name, value in make_row().items()
            }
            sparse_record = {
                name: value
                for name, value in {key_column: key, **record}.items()
                if rng.random() > 0.05
            }
            rows.append(
                {
                    **sparse_record,
                    "synced_at": record.get(cursor_column, rng.choice(BASE_TIMESTAMPS))
                    + rng.choice(DELAYS),
                }
            )
    rng.shuffle(rows)
    return rows
