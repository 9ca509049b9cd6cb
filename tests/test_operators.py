"""Tests that compare the generic operators with brute-force implementations on generated inputs."""

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, shiftright

from deskline.calls.routing_sql import TRANSFERS
from deskline.functions.queueing import required_agents
from deskline.operators.graph import connected_components
from deskline.operators.intervals import (
    max_concurrency,
    merge_intervals,
    split_into_slots,
)
from deskline.operators.neighbours import with_nearest_events, with_previous_row
from deskline.operators.percentiles import exact_percentiles
from deskline.plans.call_analyses import extension_transfer_rank
from deskline.sources.tables import create_local_df
from tests.comparing import (
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    table_to_tuples,
)

fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)
key_strategy = st.sampled_from(["a", "b", None])
points_strategy = st.sets(
    st.tuples(key_strategy, st.integers(-60, 60)), min_size=25, max_size=120
)
intervals_strategy = st.lists(
    st.tuples(key_strategy, st.integers(-60, 60), st.integers(1, 15)),
    min_size=10,
    max_size=40,
).map(lambda rows: [(key, start, start + length) for key, start, length in rows])
INTERVAL_SCHEMA = "key string, start long, end long"


def count_interval_coverage(intervals) -> Counter:
    return Counter(
        (key, instant) for key, start, end in intervals for instant in range(start, end)
    )


@fast_settings
@given(points_strategy)
def test_with_previous_row_across_block_boundaries(spark, rows):
    blocks = [shiftright("n", 2), shiftright("n", 5)]
    result = with_previous_row(
        create_local_df(spark, rows, "key string, n long"), ["key"], ["n"], blocks
    )
    expected = [
        (key, n, max((m for k, m in rows if k == key and m < n), default=None))
        for key, n in rows
    ]
    assert_rows_equal(collect_sorted_rows(result, "key", "n", "previous.n"), expected)


@pytest.mark.parametrize(("forward", "inclusive"), [(True, False), (False, True)])
@fast_settings
@given(rows=points_strategy)
def test_with_nearest_events_matches_within_tolerance(spark, forward, inclusive, rows):
    timeline = create_local_df(spark, rows, "key string, t long").selectExpr(
        "*", "if(t % 3 = 0, -t, NULL) AS event"
    )
    result = with_nearest_events(
        timeline, "key", "t", ["event"], 7, forward=forward, inclusive=inclusive
    )

    def find_nearest_event(key, time):
        candidate_times = [
            time + (offset if forward else -offset)
            for offset in range(0 if inclusive else 1, 8)
        ]
        return next(
            (-t for t in candidate_times if t % 3 == 0 and (key, t) in rows), None
        )

    assert_rows_equal(
        collect_sorted_rows(result, "key", "t", "event.value"),
        [(*row, find_nearest_event(*row)) for row in rows],
    )


@fast_settings
@given(intervals_strategy)
def test_split_into_slots_preserves_coverage_and_respects_slot_bounds(spark, rows):
    segments = collect_sorted_rows(
        split_into_slots(create_local_df(spark, rows, INTERVAL_SCHEMA), 10)
    )
    assert all(
        slot % 10 == 0 and slot <= start < end <= slot + 10
        for _, start, end, slot in segments
    )
    assert count_interval_coverage(
        segment[:3] for segment in segments
    ) == count_interval_coverage(rows)


@fast_settings
@given(intervals_strategy)
def test_merged_intervals_preserve_coverage_and_are_disjoint_and_non_adjacent(
    spark, rows
):
    merged = collect_sorted_rows(
        merge_intervals(create_local_df(spark, rows, INTERVAL_SCHEMA), ["key"])
    )
    assert count_interval_coverage(merged) == Counter(
        set(count_interval_coverage(rows))
    )
    assert all(
        left[0] != right[0] or left[2] < right[1] for left, right in pairwise(merged)
    )


@fast_settings
@given(intervals_strategy)
def test_max_concurrency_across_slots(spark, rows):
    coverage = count_interval_coverage(rows)
    expected = {
        (key, max(n for (k, _), n in coverage.items() if k == key))
        for key, _, _ in rows
    }
    assert_rows_equal(
        collect_sorted_rows(
            max_concurrency(create_local_df(spark, rows, INTERVAL_SCHEMA), ["key"], 4)
        ),
        expected,
    )


@fast_settings
@given(
    st.lists(st.tuples(key_strategy, st.integers(-30, 30)), min_size=20, max_size=80)
)
@example([("a", 5)])
def test_exact_percentiles(spark, rows):
    df = create_local_df(spark, [*rows, ("a", None)], "key string, n long")
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(n for k, n in rows if k == key)
        percentiles = [
            values[math.ceil(len(values) * percent / 100) - 1]
            for percent in (1, 50, 90, 100)
        ]
        expected.append((key, len(values), sum(values) / len(values), *percentiles))
    assert_rows_equal(
        collect_sorted_rows(
            exact_percentiles(df, ["key"], "n", (1, 50, 90, 100), bin_width=8)
        ),
        expected,
    )


def test_connected_components_of_path_and_star_graphs_across_chunks(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1200), 200)
    components = [
        list(range(-50, 250)),
        shuffled_nodes,
        [2**40, *range(2000, 2300)],
        [7000, 7001],
    ]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled_nodes),
        *[(n, 2**40) for n in range(2000, 2300)],
    ]
    edges += [(7000, 7001), (7001, 7000), (7000, 7001), (9000, 9000)]
    labels = collect_sorted_rows(
        connected_components(
            create_local_df(spark, edges, "src long, dst long"), chunk_edges=100
        )
    )
    actual = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert actual == set(map(frozenset, components)) and len(labels) == sum(
        map(len, components)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_transfer_rank_matches_reference_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = table_to_tuples(run_sql(TRANSFERS, data_dir))
    weight_in, weight_out = Counter(), Counter()
    for src, dst, weight in edges:
        weight_out[src] += weight
        weight_in[dst] += weight
    nodes = {*weight_in, *weight_out}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not weight_out[n]) / len(nodes)
        )
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / weight_out[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    expected = [
        (node, weight_in[node], weight_out[node], scores[node]) for node in nodes
    ]
    assert_rows_equal(
        collect_sorted_rows(extension_transfer_rank(spark, data_dir)), expected
    )


def test_required_agents_matches_erlang_c_for_small_and_large_loads(spark):
    def compute_erlang_c_staffing(load: float) -> tuple:
        erlangs = Decimal(load)
        term = Decimal(1)
        partial_sum = Decimal(0)
        agents = 0
        while True:
            agents = agents + 1
            partial_sum = partial_sum + term
            term *= erlangs / agents
            if agents > load:
                wait_term = term * agents / (agents - erlangs)
                service_level = 1 - float(
                    wait_term / (partial_sum + wait_term)
                ) * math.exp((load - agents) * 20 / 300)
                if service_level >= 0.8:
                    return load, agents, service_level

    loads = [0.001, 1.0, 9.5, 130.0, 5000.0, 60000.25]
    staffing_col = required_agents(col("load"), lit(300.0), 20, 0.8)
    result = create_local_df(spark, zip(loads), "load double").withColumn(
        "needed", staffing_col
    )
    assert_rows_equal(
        collect_sorted_rows(result, "load", "needed.agents", "needed.service_level"),
        map(compute_erlang_c_staffing, loads),
    )
