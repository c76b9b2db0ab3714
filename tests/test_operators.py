"""Tests comparing the skew-safe operators with brute-force results on random data."""

from datetime import timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import desc, expr

from tests.compare import assert_same_rows, collect_rows
from tests.logs import at, frame
from turnledger.operators import joins
from turnledger.operators.graphs import connected_components, shortest_paths
from turnledger.operators.markov import absorption_probability
from turnledger.operators.percentiles import summarize_distribution, value_counts
from turnledger.operators.range_join import TimeBuckets
from turnledger.operators.ranking import top_k
from turnledger.operators.recency import get_latest_in_ranges
from turnledger.operators.running import (
    in_sorted_blocks,
    last_before,
    max_before,
    row_number,
    sum_before,
    with_running_measures,
)

EDGE_SCHEMA = {"source": "string", "target": "string"}
RANGE_SCHEMA = {
    "id": "bigint",
    "owner": "string",
    "range_start": "timestamp",
    "range_end": "timestamp",
}
OBSERVATION_SCHEMA = {"owner": "string", "item": "string", "event_time": "timestamp"}


@pytest.mark.parametrize("blocks", ["one", "many", "single rows", "sampled"])
def test_running_measures_are_independent_of_block_boundaries(spark, blocks):
    rng = Random(1)
    keys = ["hot"] * 5 + ["a", "b", None]
    values = [None, None, None, -5, 1, 8]
    rows = [
        (rng.choice(keys), position, rng.choice(values))
        for position in rng.sample(range(400), 300)
    ]

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), lambda row: row[0]
    ):
        preceding = []
        for row_num, row in enumerate(group, 1):
            expected.append(
                (
                    *row,
                    row_num,
                    sum(preceding),
                    max(preceding, default=None),
                    preceding[-1] if preceding else None,
                )
            )
            preceding += [] if row[2] is None else [row[2]]

    df = frame(spark, rows, {"key": "string", "place": "bigint", "value": "bigint"})
    if blocks == "sampled":
        df = in_sorted_blocks(df, "key", "place")
    block_expr = {
        "one": "place DIV 999",
        "many": "place DIV 9",
        "single rows": "place",
        "sampled": "block",
    }[blocks]
    measures = {
        "n": row_number(),
        "sum": sum_before("value"),
        "max": max_before("value"),
        "last": last_before("value"),
    }
    result = with_running_measures(df, ["key"], ["place"], expr(block_expr), **measures)
    assert_same_rows(collect_rows(result.drop("block")), expected)


@pytest.mark.parametrize("k", [1, 7, 1_500])
def test_top_k_is_exact_below_and_above_map_side_limit(spark, k):
    df = spark.range(4_000).selectExpr("id % 2 AS key", "id")
    expected = [
        (key, 3_998 + key - 2 * index, index + 1)
        for key in (0, 1)
        for index in range(k)
    ]
    assert_same_rows(collect_rows(top_k(df, ["key"], [desc("id")], k)), expected)


def test_percentiles_use_nearest_rank_method(spark):
    values = [*range(-50, 47), 10**6, 10**6, 10**15]
    rows = [(None, value) for value in [*values, None]] + [
        ("single", 3),
        ("empty", None),
    ]
    counts = value_counts(
        frame(spark, rows, {"key": "string", "ms": "bigint"}), ["key"], "ms"
    )
    expected = [
        (None, 100, sum(values), 10**15, -50, -1, 10**6),
        ("single", 1, 3, 3, 3, 3, 3),
        ("empty", 0, None, None, None, None, None),
    ]
    assert_same_rows(
        collect_rows(summarize_distribution(counts, ["key"], p1=1, p50=50, p99=99)),
        expected,
    )


def test_is_broadcastable_checks_row_count_and_byte_size(spark):
    assert joins.is_broadcastable(spark.range(1_000))
    assert not joins.is_broadcastable(spark.range(10**12))
    assert not joins.is_broadcastable(
        spark.range(40).selectExpr("repeat('x', 1000000) AS text")
    )


def generate_observations_and_ranges():
    rng = Random(2)

    def random_timestamp():
        return at(
            rng.choice([1, 60, 3_600, 43_200]) * rng.randint(-6, 6)
            + rng.choice([0, 0, -1e-6, 1e-6])
        )

    owners = ["busy"] * 6 + ["quiet", None]
    observations = [
        (rng.choice(owners), rng.choice([None, *"abcdefghijkl"]), random_timestamp())
        for _ in range(600)
    ]
    return observations, [
        (range_id, rng.choice(owners), random_timestamp(), random_timestamp())
        for range_id in range(200)
    ]


def range_contains(time_range, owner, event_time):
    return (
        owner is not None
        and time_range[1] == owner
        and time_range[2] <= event_time <= time_range[3]
    )


@pytest.mark.parametrize(
    "lanes",
    [TimeBuckets(timedelta(minutes=1), 3), TimeBuckets(timedelta(hours=1), 1024)],
)
def test_range_join_returns_each_pair_once(spark, lanes):
    observations, ranges = generate_observations_and_ranges()
    bucketed_ranges = lanes.spread(frame(spark, ranges, RANGE_SCHEMA))
    joined_df = lanes.join(
        frame(spark, observations, OBSERVATION_SCHEMA),
        bucketed_ranges,
        "event_time",
        ["owner"],
    )
    expected = [
        (*row, time_range[0])
        for row in observations
        for time_range in ranges
        if range_contains(time_range, row[0], row[2])
    ]
    assert_same_rows(collect_rows(joined_df), expected)


@pytest.mark.parametrize("k", [1, 3, 100])
def test_latest_in_ranges_is_exact_after_per_bucket_pruning(spark, k):
    observations, ranges = generate_observations_and_ranges()
    expected = []
    for time_range in ranges:
        rows_in_range = sorted(
            (row for row in observations if range_contains(time_range, row[0], row[2])),
            key=lambda row: row[2],
        )
        last_seen = {item: event_time for _, item, event_time in rows_in_range}
        latest = sorted(
            last_seen.items(), key=lambda entry: (at(0) - entry[1], entry[0] or "")
        )[:k]
        expected += [
            (time_range[0], position, *entry)
            for position, entry in enumerate(latest, 1)
        ]
    result = get_latest_in_ranges(
        frame(spark, observations, OBSERVATION_SCHEMA),
        frame(spark, ranges, RANGE_SCHEMA),
        "id",
        "owner",
        "item",
        k,
    )
    assert_same_rows(collect_rows(result), expected)


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = [f"c{number:03}" for number in Random(3).sample(range(200), 200)]
    spokes = [f"h{number:03}" for number in range(100)]
    edges = [
        *pairwise(chain),
        *((spoke, "hub") for spoke in spokes),
        ("hub", "h005"),
        ("alone", "alone"),
    ]
    expected = [(node, "c000") for node in chain] + [
        (node, "h000") for node in [*spokes, "hub"]
    ]
    result = connected_components(frame(spark, edges, EDGE_SCHEMA))
    assert_same_rows(
        collect_rows(result), [(node, root) for node, root in expected if node != root]
    )


def test_shortest_paths_ignore_cycles_and_break_ties_by_smallest_predecessor(spark):
    edges = frame(
        spark,
        [tuple(pair) for pair in ("ac", "ab", "cd", "bd", "de", "ea", "xa")],
        EDGE_SCHEMA,
    )
    result = shortest_paths(
        edges, frame(spark, [("a",), ("lone",)], {"origin": "string"})
    )
    paths_from_a = [
        ("a", 0, None),
        ("b", 1, "a"),
        ("c", 1, "a"),
        ("d", 2, "b"),
        ("e", 3, "d"),
    ]
    assert_same_rows(
        collect_rows(result),
        [("lone", "lone", 0, None), *(("a", *path) for path in paths_from_a)],
    )


def test_absorption_probability_handles_slow_convergence_and_zero_probability_state(
    spark,
):
    direct_probabilities = {"a": 0.0, "b": 0.0004, "loop": 0.00025, "safe": 0.0}
    states = frame(
        spark, direct_probabilities.items(), {"state": "string", "direct": "double"}
    )
    transitions = frame(
        spark,
        [
            ("a", "b", 1.0),
            ("b", "a", 0.999),
            ("b", "safe", 0.0006),
            ("loop", "loop", 0.999),
            ("safe", "safe", 0.999),
        ],
        {"state": "string", "next_state": "string", "chance": "double"},
    )
    result = dict(collect_rows(absorption_probability(states, transitions, tile=2)))
    assert result == pytest.approx(
        {"a": 0.4, "b": 0.4, "loop": 0.25, "safe": 0}, rel=1e-9, abs=0
    )
