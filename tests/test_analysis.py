"""Tests for reports with no SQL equivalent, and for the parameters of those that have one. All events are synthetic."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tests.compare import assert_same_rows, connect, collect_rows
from tests.logs import (
    ask,
    at,
    make_llm_response,
    frame,
    make_telemetry,
    make_tool_completion,
    make_tool_start,
)
from turnledger import DataFolder
from turnledger.analysis import context, conversations, errors, latency, tools, users
from turnledger.crosscheck import load_duckdb_sql


@pytest.mark.parametrize("folder", ["sample_dir", "unruly_dir"])
def test_error_risk_matches_fixed_point_iteration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with connect(data_dir) as connection:
        transitions = [
            (row[:2], row[2], row[3:5], row[5])
            for row in connection.sql(load_duckdb_sql("step_moves")).fetchall()
        ]
    visits, failures, risk = Counter(), Counter(), Counter()
    for step, failed, _, count in transitions:
        visits[step] += count
        failures[step] += count * failed
    for _ in range(1_000):
        updated_risk = Counter()
        for step, failed, next_step, count in transitions:
            updated_risk[step] += (
                count / visits[step] * (1 if failed else risk[next_step])
            )
        risk = updated_risk

    expected = [(*step, visits[step], failures[step], risk[step]) for step in visits]
    assert_same_rows(
        collect_rows(errors.error_risk_by_step(DataFolder(spark, data_dir).events)),
        expected,
    )


def test_audience_sketches_have_bounded_size_and_error_at_capacity(spark, tmp_path):
    # Three days of 100,000 users each, with 50% overlap between consecutive days.
    events_df = spark.range(300_000).selectExpr(
        "timestamp_seconds(id DIV 100000 * 86400) AS event_time",
        "string(id - id DIV 100000 * 50000) AS user_id",
        "string(id) AS session_id",
    )

    def write_and_read_sketches(name, df):
        users.write_daily_audience(df, f"{tmp_path}/{name}")
        return users.read_daily_audience(spark, f"{tmp_path}/{name}")

    sketches_df = write_and_read_sketches("once", events_df)
    assert sketches_df.selectExpr("max(length(users))").first()[0] < 132_000
    estimate_df = users.estimate_audience_between(
        sketches_df, date(1970, 1, 2), date(1970, 1, 9)
    )
    assert collect_rows(estimate_df)[0] == pytest.approx(
        (200_000, 150_000, 200_000), rel=0.05
    )

    weekly_rows = sorted(collect_rows(users.rolling_active_users(sketches_df)))
    assert weekly_rows[-1][1:] == pytest.approx(
        (100_000, 100_000, 200_000, 300_000), rel=0.05
    )
    from_duplicates_df = users.rolling_active_users(
        write_and_read_sketches("twice", events_df.union(events_df).repartition(5))
    )
    assert [row[2:] for row in sorted(collect_rows(from_duplicates_df))] == [
        row[2:] for row in weekly_rows
    ]


def test_tool_cache_respects_ttl_boundaries(spark):
    def make_tool_call(start, turn, status="ERROR"):
        return [
            make_tool_start(start, args="x", turn=turn),
            make_tool_completion(start + 1, ms=10, turn=turn, status=status),
        ]

    hits = make_tool_call(52, "hit") + make_tool_call(111, "last hit")
    misses = make_tool_call(51, "same instant") + make_tool_call(111.001, "stale")
    events = make_tool_call(50, "stores", "OK") + hits + misses
    savings_df = tools.tool_cache_savings(
        frame(spark, events), lifetime=timedelta(minutes=1)
    )
    assert collect_rows(savings_df) == [("search", 5, 1, 2, 50, 20)]


def test_extreme_tool_latency_does_not_overflow_sweep_line(spark):
    events_df = frame(
        spark, [make_tool_completion(0, ms=2**62), make_tool_completion(1, ms=400)]
    )
    assert collect_rows(tools.tool_parallelism(events_df)) == [
        ("s", "t", 2, 2**62 + 400, 2**62, 2**62 + 400, 400)
    ]


def test_budget_breach_includes_all_calls_with_same_timestamp(spark):
    telemetry = make_telemetry(
        spark,
        make_llm_response(0, prompt=3),
        make_llm_response(400, prompt=9),
        make_llm_response(400, prompt=4),
        make_llm_response(900, prompt=-9),
    )
    assert collect_rows(context.token_budget_breaches(telemetry, [5, 20])) == [
        ("s", 5, at(400), 3, 19, -8)
    ]


def test_peak_concurrency_counts_long_turn_in_hours_without_events(spark):
    events_df = frame(
        spark, [ask(10), make_llm_response(7_200), ask(7_200, turn="touching")]
    )
    expected = [(at(0), 1, 1, 1), (at(3_600), 0, 1, 1), (at(7_200), 1, 2, 2)]
    assert_same_rows(collect_rows(latency.peak_concurrent_turns(events_df)), expected)


def test_transcript_search_matches_at_end_of_long_message(spark):
    telemetry = make_telemetry(
        spark, ask(0, "filler " * 100_000 + "A.B"), ask(1, "axb")
    )
    assert collect_rows(conversations.transcript_search(telemetry, ["a.B"])) == [
        ("a.b", "s", 1, 0, at(0), at(0))
    ]


def test_spark_supports_all_known_time_zones(spark):
    zones_df = frame(spark, zip(conversations.known_time_zones()), {"zone": "string"})
    assert (
        zones_df.selectExpr(
            "count(from_utc_timestamp(current_timestamp(), zone))"
        ).first()[0]
        > 400
    )
