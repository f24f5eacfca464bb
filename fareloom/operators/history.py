"""SCD Type 2 history: one row per version of a key, valid from `valid_from` (inclusive) to `valid_to` (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from fareloom.functions.times import instant
from fareloom.operators.timelines import with_lead, with_running_aggregate
from fareloom.operators.unions import align_to_schema
from fareloom.session import materialize


def to_open_versions(current: DataFrame, changed_at: str) -> DataFrame:
    """Convert rows to open versions, with `valid_from` set to `changed_at` and a null `valid_to`."""
    return current.withColumns(
        {"valid_from": col(changed_at), "valid_to": lit(None).cast("timestamp_ntz")}
    )


def compute_snapshot_upserts(
    snapshot: DataFrame, current: DataFrame, key: str, changed_at: str
) -> DataFrame:
    """Return the rows to upsert, by key and `valid_from`, to bring a snapshot up to date.

    A new key produces an open version. A key that changed strictly after its open version's `valid_from` produces
    that version, now closed, and a new open one. Other keys produce no rows, so snapshotting is idempotent.
    """
    versions = to_open_versions(current, changed_at)
    existing_open = align_to_schema(versions, snapshot.filter(col("valid_to").isNull()))
    joined = versions.select(key, struct(*versions.columns).alias("new")).join(
        existing_open.select(key, struct(*versions.columns).alias("old")), key, "left"
    )
    closed_version = col("old").withField("valid_to", col("new.valid_from"))
    is_new_key = col("old").isNull()
    return joined.filter(
        is_new_key | (col("new.valid_from") > col("old.valid_from"))
    ).select(
        inline(when(is_new_key, array("new")).otherwise(array(closed_version, "new")))
    )


def build_scd2_history(versions: DataFrame, key: str, changed_at: str) -> DataFrame:
    """Build the full history, with each version valid until the next. Versions must be unique by key and time."""
    return with_lead(
        to_open_versions(versions, changed_at),
        key,
        [changed_at],
        {"valid_to": col(changed_at)},
    )


def get_versions_as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the versions valid at each distinct timestamp, labelled `as_of`, using a single scan and no join."""
    as_of = explode(
        array_distinct(array(*map(instant, timestamps))).cast("array<timestamp_ntz>")
    ).alias("as_of")
    return history.select(as_of, "*").filter(
        (col("valid_from") <= col("as_of"))
        & (col("valid_to").isNull() | (col("as_of") < col("valid_to")))
    )


def merge_unchanged_versions(
    versions: DataFrame, key: str, changed_at: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions with identical tracked columns into periods, numbered from 1 per key."""
    tracked_values = struct(*tracked_cols)
    lead_exprs = {"valid_to": col(changed_at), "next_values": tracked_values}
    with_next = with_lead(
        versions.select(key, changed_at, *tracked_cols), key, [changed_at], lead_exprs
    )
    is_period_end = (~tracked_values.eqNullSafe(col("next_values"))).cast("bigint")
    with_next = materialize(with_next, "versions")
    numbered = with_running_aggregate(
        with_next, key, [changed_at], F.sum, {"periods_before": is_period_end}
    )
    period_number = (coalesce("periods_before", lit(0)) + 1).alias("period_number")
    return numbered.groupBy(key, period_number, *tracked_cols).agg(
        F.min(changed_at).alias("valid_from"),
        max_by("valid_to", changed_at).alias("valid_to"),
        count("*").alias("versions"),
    )
