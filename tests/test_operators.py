"""Operator tests against brute-force results on skewed data, where one hot key accounts for half the rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import datetime
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from fareloom.operators import history, timelines
from fareloom.operators.components import with_component
from fareloom.operators.joins import lookup_join
from fareloom.operators.keysets import KeySet
from fareloom.operators.latest import latest_per_key, filter_new_or_updated
from fareloom.session import materialize
from tests.support import make_df, physical_plan, rows_of, setting

EVENT_COLUMNS = "key bigint, time bigint, id bigint"


def skewed_events(seed: int, num_timestamps: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice([7, 7, 7, None, rng.randrange(60), -1]),
            rng.randrange(num_timestamps),
            id,
        )
        for id in range(3000)
    ]


def group_by_key(events):
    sorted_events = sorted(events, key=lambda event: (str(event[0]), *event[1:]))
    return [
        list(rows) for _, rows in groupby(sorted_events, key=lambda event: event[0])
    ]


def max_partition_share(df) -> float:
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = Counter(
            row[0] for row in rows_of(df.select(spark_partition_id(), "*"))
        )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_latest_per_key_keeps_latest_row_and_breaks_ties_by_greatest_values(spark):
    rows = [
        (1, "z", None, 9),
        (1, "a", 1, 0),
        (2, None, 5, 9),
        (2, "a", 5, 1),
        (2, "a", 5, 2),
        (2, "a", 5, 2),
        (2, "z", 4, 9),
        (3, "z", 1, 0),
        (3, "é", 1, 0),
        (4, None, None, None),
    ]
    latest_df = latest_per_key(
        make_df(spark, "key int, name string, time int, size int", rows),
        ["key"],
        "time",
    )
    assert sorted(rows_of(latest_df)) == [
        (1, "a", 1, 0),
        (2, "a", 5, 2),
        (3, "é", 1, 0),
        (4, None, None, None),
    ]


def test_filter_new_or_updated_keeps_only_new_keys_and_higher_ranked_rows(spark):
    schema = "key int, name string, time int"
    existing_df = make_df(
        spark, schema, [(1, "a", 5), (2, "a", 5), (3, "a", 5), (4, None, None)]
    )
    incoming_df = make_df(
        spark,
        schema,
        [(1, "a", 5), (2, "z", 4), (3, "b", 5), (4, None, None), (5, None, None)],
    )
    assert sorted(
        rows_of(filter_new_or_updated(incoming_df, existing_df, ["key"], "time"))
    ) == [(3, "b", 5), (5, None, None)]


@pytest.mark.parametrize("times", [1, 500])
def test_with_lead_returns_next_row_per_key(spark, times):
    events = skewed_events(1, times)
    result_df = timelines.with_lead(
        make_df(spark, EVENT_COLUMNS, events),
        "key",
        ["time", "id"],
        {"next": col("id")},
    )
    expected = [
        (*row, next_row[2])
        for rows in group_by_key(events)
        for row, next_row in zip(rows, [*rows[1:], [None] * 3])
    ]
    assert Counter(rows_of(result_df)) == Counter(expected)
    assert max_partition_share(result_df) < 0.3


@pytest.mark.parametrize("aggregate, brute_force", [(F.sum, sum), (F.max, max)])
def test_running_aggregate_covers_preceding_rows_per_key(spark, aggregate, brute_force):
    events = skewed_events(2, 500)
    events_df = make_df(spark, EVENT_COLUMNS, events)
    result_df = timelines.with_running_aggregate(
        events_df, "key", ["time", "id"], aggregate, {"so_far": col("id")}
    )
    expected = [
        (*row, brute_force(id for _, _, id in rows[:index]) if index else None)
        for rows in group_by_key(events)
        for index, row in enumerate(rows)
    ]
    assert Counter(rows_of(result_df)) == Counter(expected)
    assert max_partition_share(result_df) < 0.3


def test_points_are_joined_to_containing_interval(spark):
    rng = random.Random(3)
    points = [*skewed_events(3, 200), (7, None, -1), (None, None, -2)]
    intervals = [(None, 0, None), (7, None, 5)]
    for key in range(-1, 50):
        boundaries = sorted(rng.sample(range(200), 40 if key == 7 else 3))
        intervals += [
            (key, start, end)
            for start, end in zip(boundaries, [*boundaries[1:], None])
            if rng.random() < 0.7
        ]

    def find_interval_start(key, time):
        candidates = (
            interval
            for interval in intervals
            if None not in (key, time, interval[1]) and interval[0] == key
        )
        return next(
            (
                start
                for _, start, end in candidates
                if start <= time and (end is None or time < end)
            ),
            None,
        )

    result_df = timelines.with_containing_interval(
        make_df(spark, EVENT_COLUMNS, points),
        make_df(spark, "key bigint, since bigint, until bigint", intervals),
        key="key",
        point_id="id",
        time="time",
        start="since",
        end="until",
        name="span",
    ).select("id", "span.since")
    assert sorted(rows_of(result_df)) == sorted(
        (id, find_interval_start(key, time)) for key, time, id in points
    )
    assert max_partition_share(result_df) < 0.3


def test_plan_size_is_bounded_with_many_shuffle_partitions(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "20000"):
        df = make_df(spark, EVENT_COLUMNS, [(1, 1, 1)])
        running_df = timelines.with_running_aggregate(
            df, "key", ["time"], F.sum, {"so_far": col("id")}
        )
        assert len(physical_plan(running_df.filter("key is not null"))) < 100_000


def test_range_boundaries_are_excluded_from_sort_and_shuffle_inputs(spark):
    df = make_df(spark, "key string, time bigint, text string", [("a", 1, "x")])
    running_df = timelines.with_running_aggregate(
        df, "key", ["time"], F.max, {"so_far": col("text")}
    )
    for result_df in (
        running_df,
        timelines.with_lead(df, "key", ["time"], {"following": col("text")}),
    ):
        inputs = re.findall(
            r"^\(\d+\) (?:Sort|Exchange).*\n(Input .*)",
            physical_plan(result_df),
            re.MULTILINE,
        )
        assert inputs and not [line for line in inputs if "_cuts" in line]


@pytest.mark.parametrize("null_matches", [False, True])
def test_lookup_join_distributes_hot_keys_for_large_dimension(
    spark, as_if_large, null_matches
):
    events = skewed_events(4, 10)
    names = {key: f"name {key}" for key in [None, *range(40)]}
    dimension_df = materialize(
        make_df(spark, "key bigint, name string", names.items()), "names"
    )
    result_df = lookup_join(
        make_df(spark, EVENT_COLUMNS, events), dimension_df, ["key"], "id", null_matches
    )
    expected = [
        (*row, names.get(row[0]) if null_matches or row[0] is not None else None)
        for row in events
    ]
    assert "Broadcast" not in physical_plan(result_df)
    assert Counter(rows_of(result_df)) == Counter(expected)
    assert max_partition_share(result_df) < 0.3


def test_lookup_join_broadcasts_only_small_file_backed_dimensions(spark):
    events_df = make_df(spark, EVENT_COLUMNS, [(1, 1, 1)])
    dimension_df = spark.range(3).selectExpr("id as key", "'x' as name")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "BroadcastHashJoin" in physical_plan(
            lookup_join(
                events_df, materialize(dimension_df, "odd name%20"), ["key"], "id"
            )
        )
        assert "Broadcast" not in physical_plan(
            lookup_join(events_df, dimension_df, ["key"], "id")
        )


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("keys", [[], [None], [7, 7, 30], [None, 7, 99]])
def test_key_set_selects_exactly_the_matching_rows(request, spark, keys, large):
    if large:
        request.getfixturevalue("as_if_large")
    events = skewed_events(5, 10)
    key_set = KeySet(make_df(spark, "key bigint", [(key,) for key in keys]))
    result_df = key_set.pick(make_df(spark, EVENT_COLUMNS, events), spread_by="id")
    assert Counter(rows_of(result_df)) == Counter(
        row for row in events if row[0] in keys
    )


@pytest.mark.parametrize("count", [3, 500, 20_000])
def test_key_set_matches_all_sparse_keys(spark, count):
    ids_df = spark.range(2 * count).select(xxhash64("id").alias("key"), "id")
    result_df = KeySet(ids_df.filter(col("id") < count).select("key")).pick(ids_df)
    assert sorted(id for _, id in rows_of(result_df)) == list(range(count))


def test_connected_components_match_brute_force(spark):
    rng = random.Random(6)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5], (-1, -1)]
    components = {
        node: {node} for node in {-2, *(node for edge in edges for node in edge)}
    }
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )

    nodes_df = make_df(spark, "node bigint", [(node,) for node in components])
    labels = dict(
        rows_of(
            with_component(
                nodes_df, "node", make_df(spark, "a bigint, b bigint", edges), "node"
            )
        )
    )
    assert {
        node: {other for other in labels if labels[other] == label}
        for node, label in labels.items()
    } == components


def test_snapshot_closes_only_superseded_versions(spark):
    may = datetime(2025, 5, 1)
    june = datetime(2025, 6, 1)
    schema = "key int, name string, changed timestamp_ntz"
    existing_df = make_df(
        spark, schema, [(1, "a", may), (2, "a", may), (3, "a", june), (4, "a", None)]
    )
    current_df = make_df(
        spark,
        schema,
        [(1, "a", june), (2, "b", may), (3, "b", may), (4, "b", june), (5, "b", None)],
    )
    upserts_df = history.compute_snapshot_upserts(
        history.to_open_versions(existing_df, "changed"), current_df, "key", "changed"
    )
    assert set(rows_of(upserts_df)) == {
        (1, "a", may, may, june),
        (1, "a", june, june, None),
        (5, "b", None, None, None),
    }
    assert set(
        rows_of(
            history.get_versions_as_of(upserts_df, [may, june]).select(
                "as_of", "changed"
            )
        )
    ) == {(may, may), (june, june)}
