"""Skew-resistant window operations over the ordered rows of each key.

`Window.partitionBy(key)` sends all rows of a key to one task, which a fleet account with a third of all events
would overwhelm. These operators first sample a few rows as range *boundaries* (`_cuts`). The boundaries divide the
sorted rows into *buckets* (`_slice`) of roughly equal size, and windows are partitioned by key and bucket. A hot key
spans many buckets, even if all its rows share a timestamp; a low-volume key nearly always fits in one. Each operator
then carries state across bucket boundaries, so the results are exact.

Sampling is hash-based and deterministic, so a retried task produces the same buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    last,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fareloom.session import get_shuffle_parallelism

SLICES_PER_TASK = 8
MAX_BOUNDARY_BITS = 16


def with_lead(
    df: DataFrame, key: str, order_by: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Add columns with values from the key's next row, null on its last. `order_by` must be unique within a key."""
    sort_key = struct(key, *order_by)
    bucketed = _with_range_buckets(df, [key, *order_by], _slice=sort_key)
    # A boundary row is first in its bucket. Replicate it to the previous bucket, whose last row needs it for lead().
    is_boundary = get("_cuts", col("_slice") - 1) == sort_key
    replicated = bucketed.select(
        *df.columns,
        "_slice",
        explode(when(is_boundary, lit([0, 1])).otherwise(lit([0]))).alias("_lent"),
    )
    window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    return (
        replicated.withColumn("_slice", col("_slice") - col("_lent"))
        .withColumns({name: lead(expr).over(window) for name, expr in exprs.items()})
        .filter(col("_lent") == 0)
        .drop("_slice", "_lent")
    )


def with_running_aggregate(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum, maximum or minimum of each expression over the key's preceding rows, null on its first.

    `order_by` must be non-null and unique within a key.
    """
    bucketed = _with_range_buckets(
        df.withColumns(dict(exprs)), [key, *order_by], _slice=struct(key, *order_by)
    ).drop("_cuts")

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
            for name in exprs
        }

    # A carry-over row holds the aggregate of a key's earlier buckets. Its order columns are null, so it sorts first.
    bucket_window = Window.partitionBy(key).orderBy("_slice")
    carry_over_rows = (
        bucketed.groupBy(key, "_slice")
        .agg(*(agg_func(name).alias(name) for name in exprs))
        .withColumns(
            {
                **aggregate_preceding(bucket_window),
                "_opening": row_number().over(bucket_window) > 1,
            }
        )
        .filter("_opening")
    )
    return (
        bucketed.unionByName(carry_over_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(Window.partitionBy(key, "_slice").orderBy(*order_by))
        )
        .filter(col("_opening").isNull())
        .select(*df.columns, *exprs)
    )


def with_containing_interval(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    point_id: str,
    time: str,
    start: str,
    end: str,
    name: str,
) -> DataFrame:
    """Add a struct column with the interval that matches each point's key and contains its time, or null if none.

    Intervals include `start` and exclude `end`; a null `end` means open-ended. The intervals of a key must not
    overlap, and `point_id` must be non-null. This point-in-time join merges points and intervals in time order,
    which avoids a Cartesian product within each key.
    """
    valid_intervals = intervals.filter(
        col(key).isNotNull() & col(start).isNotNull()
    ).select(
        col(key).alias("_key"),
        col(start).alias("_time"),
        struct(*intervals.columns).alias("_interval"),
    )
    merged = points.select(
        col(key).alias("_key"),
        col(time).alias("_time"),
        col(point_id).alias("_id"),
        struct(*points.columns).alias("_point"),
    ).unionByName(valid_intervals, allowMissingColumns=True)

    # `_beyond` sorts the end of an open-ended interval after every timestamp of its key.
    is_point = col("_point").isNotNull()
    end_time = when(is_point, col("_time")).otherwise(col("_interval")[end])
    bucketed = _with_range_buckets(
        merged.withColumn("_beyond", lit(False)),
        ["_key", "_beyond", "_time", "_id"],
        _first=struct("_key", "_beyond", "_time", "_id"),
        _last=struct(
            "_key",
            (~is_point & end_time.isNull()).alias("_beyond"),
            end_time.alias("_time"),
            "_id",
        ),
    )
    # Replicate each interval to every bucket it overlaps. This adds at most one row per boundary.
    replicated = bucketed.select(
        *merged.columns, explode(sequence("_first", "_last")).alias("_slice")
    )

    window = (
        Window.partitionBy("_key", "_slice")
        .orderBy("_time", "_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    interval_end = col("_begun")[end]
    return (
        replicated.withColumn(
            "_begun", last("_interval", ignorenulls=True).over(window)
        )
        .filter(is_point)
        .select(
            "_point.*",
            when(
                interval_end.isNull() | (col("_time") < interval_end), col("_begun")
            ).alias(name),
        )
    )


def _with_range_buckets(
    df: DataFrame, sort_cols: Sequence[str], **sort_keys: Column
) -> DataFrame:
    """Add the sorted boundaries as `_cuts`, and a bucket index column for each named sort key.

    The bucket index is the number of boundaries at or before the sort key. The boundary count is driven by shuffle
    parallelism, not data volume, and stays below 2 ** MAX_BOUNDARY_BITS.
    """
    num_bits = min(
        MAX_BOUNDARY_BITS,
        (SLICES_PER_TASK * get_shuffle_parallelism(df.sparkSession) - 1).bit_length(),
    )
    row_hash = xxhash64(*sort_cols)
    sample = df.groupBy(pmod(row_hash, lit(2**num_bits - 1))).agg(
        *(min_by(name, row_hash).alias(name) for name in sort_cols)
    )
    boundaries = sample.agg(sort_array(collect_list(struct(*sort_cols)))).scalar()

    bucketed = df.select(
        "*",
        boundaries.alias("_cuts"),
        *(sort_key.alias(f"{name}_of") for name, sort_key in sort_keys.items()),
        *(lit(0).alias(name) for name in sort_keys),
    )
    # Binary search with one projection per step, which Spark compiles into a single pass. Never filter on a bucket
    # index: predicate pushdown would inline each step into the next, doubling the expression size every time.
    for step in (2**bit for bit in reversed(range(num_bits))):
        should_advance = {
            name: f"get(_cuts, {name} + {step - 1}) <= {name}_of" for name in sort_keys
        }
        bucketed = bucketed.withColumns(
            {
                name: F.expr(f"{name} + if({should_advance[name]}, {step}, 0)")
                for name in sort_keys
            }
        )
    return bucketed.drop(*(f"{name}_of" for name in sort_keys))
