"""Catalog of warehouse models, with their dependencies and storage layout."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from fareloom.models import fraud, lifetime, marts, revenue, sessions, staging, trips

# Maps each intermediate-layer domain to its owning team's tag, which the team can use to rebuild its own models.
DOMAIN_TAGS = {
    "operations": "operations",
    "drivers": "operations",
    "finance": "finance",
    "riders": "finance",
}

# The model whose files store the join of trips and payments when a build shares that join between models.
SHARED_JOIN_MODEL = "int_trips_revenue"


@dataclass(frozen=True)
class Model:
    """A table definition. `build` takes its `inputs` in order, followed by the as-of date if `needs_as_of` is set.

    `follows` lists models whose logic this model inlines instead of reading their tables. Like `inputs`, they count
    as dependencies when models are rebuilt or blocked. `redated` updates stored rows for a different as-of date.

    If a daily model sets `arranges_early`, its `build` receives the step that sorts rows for writing as `arrange`.

    If `build` starts by joining trips and payments, its first two inputs, `after_join` is the remaining
    transformation. It takes the joined DataFrame in place of those inputs.

    `control_column` is summed after every build for reconciliation across runs and layers.
    """

    name: str
    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    follows: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    domain: str | None = None
    control_column: str | None = None
    sorted_by: str | None = None
    dated_by: str | None = None
    arranges_early: bool = False
    after_join: Callable[..., DataFrame] | None = None
    needs_as_of: bool = False
    redated: Callable[[DataFrame, date], DataFrame] | None = None
    is_view: bool = False

    def rows(
        self,
        inputs: Sequence[DataFrame],
        as_of: date,
        **steps: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        return (
            self.build(*inputs, as_of, **steps)
            if self.needs_as_of
            else self.build(*inputs, **steps)
        )

    @property
    def area(self) -> str:
        return f"{self.layer}/{self.domain}" if self.domain else self.layer

    @property
    def tag(self) -> str | None:
        return DOMAIN_TAGS.get(self.domain)


def _make_staging_model(table: staging.StagingSpec, **options: str) -> Model:
    is_view = table not in staging.INCREMENTAL
    return Model(
        table.name,
        "staging",
        table.stage,
        inputs=(table.source,),
        key=(table.key,),
        dated_by=None if is_view else table.cursor,
        is_view=is_view,
        **options,
    )


_MODELS = (
    _make_staging_model(staging.CITIES),
    _make_staging_model(staging.DRIVERS),
    _make_staging_model(staging.RIDERS),
    _make_staging_model(staging.TRIPS, control_column="actual_fare"),
    # Sort by trip_id because payments are looked up by trip whenever a trip changes.
    _make_staging_model(staging.PAYMENTS, control_column="amount", sorted_by="trip_id"),
    _make_staging_model(staging.STATUS_EVENTS),
    Model(
        "int_trips_enriched",
        "intermediate",
        trips.enriched_trips,
        domain="operations",
        inputs=("stg_trips", "stg_cities"),
        key=("trip_id",),
        control_column="base_fare",
        dated_by="updated_at",
    ),
    Model(
        "int_surge_thresholds",
        "intermediate",
        fraud.surge_thresholds,
        domain="operations",
        inputs=("stg_trips",),
    ),
    Model(
        "int_trips_revenue",
        "intermediate",
        revenue.trip_revenue,
        domain="finance",
        inputs=("int_trips_enriched", "stg_payments"),
        key=("trip_id",),
        control_column="net_revenue",
        dated_by="requested_at",
    ),
    Model(
        "int_trips_flagged",
        "intermediate",
        fraud.flagged_trips,
        domain="operations",
        inputs=("int_trips_enriched", "stg_payments", "int_surge_thresholds"),
        key=("trip_id",),
        control_column="fraud_signal_score",
        dated_by="requested_at",
        after_join=fraud.flags_of,
    ),
    Model(
        "int_driver_trip_summary",
        "intermediate",
        lifetime.driver_trip_summary,
        domain="drivers",
        inputs=("stg_trips",),
        follows=("int_trips_enriched",),
        key=("driver_id",),
        control_column="total_revenue",
        needs_as_of=True,
        redated=lifetime.with_churn,
    ),
    Model(
        "int_driver_activity",
        "intermediate",
        sessions.driver_activity,
        domain="drivers",
        inputs=("stg_driver_status_events",),
        key=("driver_id",),
        control_column="total_online_hours",
    ),
    Model(
        "int_rider_lifetime_value",
        "intermediate",
        lifetime.rider_lifetime_value,
        domain="riders",
        inputs=("stg_riders", "stg_trips"),
        follows=("int_trips_enriched",),
        key=("rider_id",),
        control_column="total_spent",
        needs_as_of=True,
        redated=lifetime.with_activity,
    ),
    Model(
        "fct_trips",
        "marts",
        marts.trip_facts,
        inputs=("stg_trips", "stg_payments", "int_surge_thresholds"),
        follows=("int_trips_enriched", "int_trips_revenue", "int_trips_flagged"),
        key=("trip_id",),
        control_column="net_revenue",
        dated_by="trip_date",
        arranges_early=True,
        after_join=marts.facts_of,
    ),
    Model(
        "dim_drivers",
        "marts",
        marts.driver_dimension,
        inputs=("stg_drivers", "int_driver_trip_summary", "int_driver_activity"),
        key=("driver_id",),
        control_column="total_revenue",
        redated=lifetime.with_churn,
    ),
    Model(
        "dim_riders",
        "marts",
        marts.rider_dimension,
        inputs=("int_rider_lifetime_value",),
        key=("rider_id",),
        control_column="total_spent",
        redated=lifetime.with_activity,
    ),
    Model(
        "dim_cities",
        "marts",
        marts.city_dimension,
        inputs=("stg_cities",),
        key=("city_id",),
    ),
)

# Topological order: every model comes after its dependencies and after the models its rows reference.
MODELS = {model.name: model for model in _MODELS}


def select_by_tag(tag: str) -> list[str]:
    """Return the names of the models with the given tag."""
    if tag not in DOMAIN_TAGS.values():
        raise ValueError(
            f"Unknown tag {tag!r}; choose from {sorted(set(DOMAIN_TAGS.values()))}."
        )
    return [model.name for model in _MODELS if model.tag == tag]


def upstream(name: str) -> set[str]:
    """Return the models this one depends on through `inputs` or `follows`, directly or transitively."""
    parents = {
        source
        for source in (*MODELS[name].inputs, *MODELS[name].follows)
        if source in MODELS
    }
    return parents.union(*map(upstream, parents))


def select_with_downstream(names: Iterable[str]) -> list[str]:
    """Return the given models and all their direct and transitive dependents."""
    selected = set(names)
    if unknown := selected - MODELS.keys():
        raise ValueError(
            f"Unknown models {sorted(unknown)}; choose from {list(MODELS)}."
        )
    return [name for name in MODELS if name in selected or selected & upstream(name)]
