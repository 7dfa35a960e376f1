"""Test the generic operators against brute-force implementations on arbitrary small inputs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from fleetsight.functions.clock import interval_literal, timestamp_literal
from fleetsight.operators import graph, ordered, temporal
from fleetsight.operators.copies import repeat_rows
from fleetsight.operators.frames import sort_result
from fleetsight.sources.workspace import materialize
from tests.builders import START, values

fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)

# Points are (key, second, value). Seconds are within 1 of a multiple of 300 and span several hours.
seconds_strategy = st.builds(
    lambda step, offset: 300 * step + offset, st.integers(-14, 14), st.integers(-1, 1)
)
point_strategy = st.tuples(st.integers(1, 2), seconds_strategy, st.integers(0, 9))
point_list_strategy = st.lists(point_strategy, min_size=40, max_size=70)


def integers(spark, rows, *columns):
    table = pa.table(
        [pa.array(column, pa.int64()) for column in zip(*rows)], names=columns
    )
    return spark.createDataFrame(table)


def make_timestamped_df(spark, rows, prefix=""):
    second_col = f"{prefix}second"
    timestamp = timestamp_literal(START) + col(second_col) * interval_literal(1)
    return integers(spark, rows, "key", second_col, f"{prefix}value").withColumn(
        f"{prefix}time", timestamp
    )


@fast_settings
@given(point_list_strategy, point_list_strategy, st.sampled_from([0, 299, 300, 600]))
def test_interval_join(spark, left_rows, right_rows, window_seconds):
    joined_df = temporal.interval_join(
        make_timestamped_df(spark, left_rows),
        make_timestamped_df(spark, right_rows, "b_"),
        ["key"],
        "time",
        "b_time",
        window_seconds,
    )
    assert values(joined_df, "key", "second", "b_second") == sorted(
        (key, a, b)
        for key, a, _ in left_rows
        for k, b, _ in right_rows
        if k == key and 0 <= b - a <= window_seconds
    )


@fast_settings
@given(point_list_strategy, point_list_strategy, st.booleans())
def test_flag_nearby_events(spark, rows, events, inclusive):
    flagged_df = temporal.flag_nearby_events(
        make_timestamped_df(spark, rows),
        make_timestamped_df(spark, events),
        ["key"],
        "time",
        300,
        "near",
        inclusive,
    )
    max_distance = 300 if inclusive else 299
    assert values(flagged_df, "key", "second", "near") == sorted(
        (key, a, any(k == key and abs(a - b) <= max_distance for k, b, _ in events))
        for key, a, _ in rows
    )


@fast_settings
@given(point_list_strategy, point_list_strategy)
def test_asof_joins(spark, rows, events):
    args = (
        make_timestamped_df(spark, rows),
        make_timestamped_df(spark, events, "b_"),
        ["key"],
        "time",
        "b_time",
    )
    assert values(
        temporal.asof_join_backward(*args), "key", "second", "b_second"
    ) == sorted(
        (key, a, max((b for k, b, _ in events if k == key and b <= a), default=None))
        for key, a, _ in rows
    )
    assert values(
        temporal.asof_join_forward(*args), "key", "second", "b_second"
    ) == sorted(
        (key, a, min((b for k, b, _ in events if k == key and b > a), default=None))
        for key, a, _ in rows
    )


@fast_settings
@given(point_list_strategy, point_list_strategy, st.booleans())
def test_count_events_in_ranges(spark, ranges, events, inclusive):
    ranges = sorted(set(ranges))
    counts_df = temporal.count_events_in_ranges(
        make_timestamped_df(spark, ranges),
        make_timestamped_df(spark, events, "b_"),
        ["key"],
        col("time"),
        col("time") + (col("value") + 1) * interval_literal(300),
        "b_time",
        {"events": lit(True)},
        inclusive,
    )
    margin = 0 if inclusive else 1
    assert values(counts_df, "key", "second", "value", "events") == [
        (
            key,
            a,
            n,
            sum(
                k == key and margin <= b - a <= 300 * (n + 1) - margin
                for k, b, _ in events
            ),
        )
        for key, a, n in ranges
    ]


@fast_settings
@given(point_list_strategy)
def test_add_rolling_sum(spark, rows):
    sums_df = temporal.add_rolling_sum(
        make_timestamped_df(spark, rows), ["key"], "time", 600, "value", "total"
    )
    assert values(sums_df, "key", "second", "total") == sorted(
        (key, a, sum(v for k, b, v in rows if k == key and 0 <= a - b < 600))
        for key, a, _ in rows
    )


@fast_settings
@given(point_list_strategy)
def test_trailing_minima(spark, rows):
    rows = list({row[:2]: row for row in rows}.values())
    minima_df = temporal.trailing_minima(
        make_timestamped_df(spark, rows), ["key"], "time", 600, {"low": "value"}
    )
    assert values(minima_df, "key", "second", "low") == sorted(
        (
            key,
            a,
            min((v for k, b, v in rows if k == key and 0 < a - b <= 600), default=None),
        )
        for key, a, _ in rows
    )


@fast_settings
@given(point_list_strategy)
def test_sessionize_intervals(spark, rows):
    intervals_df = make_timestamped_df(spark, rows).withColumn(
        "end", col("time") + col("value") * interval_literal(50)
    )
    sessionized_df = temporal.sessionize_intervals(
        intervals_df, ["key"], "time", "end", 300, "chain"
    )
    sessions_df = sessionized_df.groupBy("key", "chain").agg(
        F.min("second").alias("first"), count("*")
    )

    sizes = Counter()
    session_end = {}
    session_start = {}
    for key, second, length in sorted(rows):
        if key not in session_end or second > session_end[key] + 300:
            session_start[key] = session_end[key] = second
        session_end[key] = max(session_end[key], second + 50 * length)
        sizes[key, session_start[key]] += 1
    assert values(sessions_df, "key", "first", "count(1)") == [
        (*session, n) for session, n in sizes.items()
    ]


@fast_settings
@given(point_list_strategy)
def test_prefix_aggregates_over_range_slices(spark, rows):
    rows = sorted({row[:2]: row for row in rows}.values())
    sliced_df = ordered.assign_range_slices(
        make_timestamped_df(spark, rows), ["key"], ["second"]
    )
    prefix_sums_df = ordered.add_prefix_aggregates(
        sliced_df, ["key"], ["second"], {"sum": ordered.sum_aggregate("value")}
    )
    assert values(prefix_sums_df, "key", "second", "sum") == [
        (key, a, sum(v for k, b, v in rows if k == key and b < a)) for key, a, _ in rows
    ]


@pytest.fixture(scope="module", autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so tiny inputs span several tasks, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def half_copies(spark):
    """Return 8000 rows in 8 partitions, half of them duplicates with key 0 and value 0."""
    parity = col("id") % 2
    return spark.range(0, 8000, 1, 8).select(
        (parity * col("id") % 100).alias("key"), (parity * col("id")).alias("value")
    )


def get_max_partition_size(df):
    return max(values(df.groupBy(spark_partition_id()).count(), "count"))


def test_assign_ids_is_contiguous_and_avoids_skew(half_copies):
    numbered_df = ordered.assign_ids(half_copies, "number", ["value"], per=["key"])
    counts_by_key = Counter()
    for key, _, row_number in values(numbered_df, "key", "value", "number"):
        counts_by_key[key] += 1
        assert row_number == counts_by_key[key]
    assert get_max_partition_size(numbered_df) < 2000


def test_flag_first_per_key_flags_one_row_and_avoids_skew(half_copies):
    flagged_df = ordered.flag_first_per_key(
        half_copies, ["key"], ["value"], "first", partitions=8
    )
    assert values(flagged_df.filter("first"), "value") == [0, *range(1, 100, 2)]
    assert flagged_df.count() == 8000
    assert get_max_partition_size(flagged_df) < 2000


def test_flag_first_per_key_shuffles_once_without_hot_keys(spark):
    uniform_df = spark.range(8000).select((col("id") % 4000).alias("key"), "id")
    flagged_df = ordered.flag_first_per_key(
        uniform_df, ["key"], ["id"], "first", partitions=8
    )
    assert (
        flagged_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert values(flagged_df.filter("first"), "id") == list(range(4000))


def test_sort_result_distributes_ties_across_partitions(half_copies):
    sorted_df = sort_result(half_copies, "key")
    assert sorted_df.toArrow()["key"].to_pylist() == values(half_copies, "key")
    assert get_max_partition_size(materialize(sorted_df)) < 2000


@pytest.mark.parametrize("partitions", [1, 5])
def test_assign_ids_continues_from_max_existing_id(spark, partitions):
    new_df = integers(spark, [(1, 30), (1, 10), (2, 10), (1, 20)], "server_id", "time")
    existing_df = integers(spark, [(1, 7), (1, 3), (3, 50)], "server_id", "id")
    args = new_df.repartition(partitions), "id", ["time", "server_id"], existing_df
    per_server_df = ordered.assign_ids(*args)
    assert values(per_server_df, "id", "server_id", "time") == [
        (1, 2, 10),
        (8, 1, 10),
        (9, 1, 20),
        (10, 1, 30),
    ]
    global_df = ordered.assign_ids(*args, per=())
    assert values(global_df, "id", "time") == [(51, 10), (52, 10), (53, 20), (54, 30)]


def test_repeat_rows_sorts_output_across_chunks(spark):
    counts_df = integers(spark, [(2, 250_001), (3, 1), (1, 100_000)], "key", "copies")
    keys = repeat_rows(counts_df, col("copies"), ["key"]).toArrow()["key"].to_pylist()
    assert keys == [1] * 100_000 + [2] * 250_001 + [3]


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = np.random.default_rng(0).permutation(200).tolist()
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(501, 600)),
        (900, 900),
    ]
    components_df = graph.connected_components(
        integers(spark, edges * 2, "source", "target")
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("vertex"), F.max("vertex"), count("*")
    )
    assert values(summary_df, *summary_df.columns[1:]) == [
        (0, 199, 200),
        (500, 599, 100),
    ]


def test_shortest_paths_break_ties_by_smallest_next_vertex(spark):
    edges = [(3, 1), (2, 1), (4, 3), (4, 2), (1, 4), (5, 4), (5, 1), (1, 6), (7, 8)]
    roots_df = integers(spark, [(1,)], "vertex")
    paths_df = graph.shortest_paths_to(
        roots_df, integers(spark, edges, "source", "target")
    )
    assert values(paths_df, "vertex", "hops", "via") == [
        (1, 0, None),
        (2, 1, 1),
        (3, 1, 1),
        (4, 2, 2),
        (5, 1, 1),
    ]


def test_page_rank_matches_closed_form_solution(spark):
    # Vertices 0 and 1 form a rank sink, 4 is dangling (no outgoing edges) and 5 is isolated.
    edges = [(0, 1, 1), (1, 0, 5), (2, 0, 1), (2, 3, 3), (3, 2, 1), (3, 4, 2)]
    ranks_df = graph.page_rank(
        spark.range(6).toDF("vertex"),
        integers(spark, edges, "source", "target", "weight"),
    )
    weights = np.zeros((6, 6))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(6) - 0.85 * transition_matrix.T, np.full(6, 0.15 / 6)
    )
    scores = [score for _, score in values(ranks_df, "vertex", "score")]
    assert scores == pytest.approx(expected, abs=1e-9)
