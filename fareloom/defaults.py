"""Default reporting dates for jobs called without explicit dates.

Library jobs never read the system clock. The current time is always a parameter, so every run is reproducible.
"""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple


class Run(NamedTuple):
    """A scheduled run's business date and sync cutoff (None includes all landed data)."""

    as_of: date
    synced_through: datetime | None = None


AS_OF = date(2025, 7, 1)

MONTHLY_RUNS = (
    Run(date(2025, 5, 1), synced_through=datetime(2025, 5, 1)),
    Run(date(2025, 6, 1), synced_through=datetime(2025, 6, 1)),
    Run(AS_OF),
)

# An initial load, a two-month catch-up and a one-day increment.
REFRESH_RUNS = (
    MONTHLY_RUNS[0],
    Run(date(2025, 6, 30), synced_through=datetime(2025, 6, 30)),
    Run(AS_OF),
)

FRESHNESS_CHECKED_AT = datetime(2025, 7, 1, 2, 30)
SNAPSHOT_LOOKUP_TIMES = (datetime(2025, 5, 15), datetime(2025, 6, 15))
BOOKS_CLOSED_ON = date(2025, 6, 1)
FRAUD_TRAINING_CUTOFF = datetime(2025, 5, 15)
CHURN_PREDICTION_DATE = date(2025, 6, 1)
