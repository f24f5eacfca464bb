"""Registry of jobs by name. A job is a public function that takes `spark` and `raw_dir` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fareloom.learning import anomalies, churn, fraud_model, segments
from fareloom.plans import builds, incremental, loads, publish, refresh, snapshots
from fareloom.quality import accounting, failures, freshness, gates, suites
from fareloom.reports import (
    drivers,
    estimates,
    fraud,
    payments,
    revenue,
    riders,
    supply,
)
from fareloom.streaming import drivers as live_drivers
from fareloom.streaming import ingest
from fareloom.streaming import trips as live_trips

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    builds,
    publish,
    loads,
    incremental,
    refresh,
    snapshots,
    suites,
    gates,
    failures,
    accounting,
    freshness,
    revenue,
    drivers,
    supply,
    riders,
    payments,
    fraud,
    estimates,
    ingest,
    live_trips,
    live_drivers,
    fraud_model,
    anomalies,
    churn,
    segments,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "raw_dir"]
}
