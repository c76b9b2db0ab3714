"""Tests for dashboard refreshes and the filter code paths used for large numbers of settings.

All chat messages are synthetic test data.
"""

from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, collect_rows
from tests.logs import ask, at, make_llm_response, make_telemetry
from turnledger.dashboards import audit, diagnostics, finops, home, traces, transcript
from turnledger.dashboards.drilldowns import Drilldowns
from turnledger.dashboards.publish import publish_panels, read_panel
from turnledger.dashboards.selections import Selections
from turnledger.operators import joins, range_join
from turnledger.registry import QUERIES

ADDITIONAL_PANELS = {
    home: ["daily_usage_trends", "user_questions", "recent_sessions"],
    finops: [
        "session_cost_trend",
        "turn_token_trend",
        "session_cost_breakdown",
        "usage_by_agent",
    ],
    diagnostics: [
        "latency_attribution",
        "turn_latency_histogram",
        "latency_split_trend",
        "ttft_trend",
        "slowest_tools",
        "orchestrator_handoffs",
        "agent_tool_distribution",
        "error_details",
    ],
    traces: ["session_profile", "drilldown_chronology"],
    audit: ["context_inflation"],
}


def test_rerun_overwrites_panels_and_failed_run_preserves_them(spark, tmp_path):
    output_dir = str(tmp_path)
    publish_panels(output_dir, numbers=spark.range(5))
    publish_panels(output_dir, numbers=spark.range(2))
    with pytest.raises(PySparkException):
        publish_panels(
            output_dir,
            numbers=spark.range(9),
            broken=spark.range(1).select(1 / col("id")),
        )
    assert read_panel(spark, output_dir, "numbers").count() == 2


@pytest.mark.parametrize(
    "name",
    [
        "usage_by_model",
        "agent_tool_distribution",
        "recent_session_drilldown",
        "drilldown_chronology",
        "llm_audit_dashboard_refresh",
        "session_profile",
        "cost_at_historical_prices",
    ],
)
def test_results_match_reference_sql_above_broadcast_threshold(
    spark, unruly_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 1)
    monkeypatch.setattr(range_join, "MAX_PUSHED_RANGES", 1)
    assert_matches_sql(QUERIES[name](spark, unruly_dir), name, unruly_dir)


@pytest.mark.parametrize(
    ("name", "time", "newest_first"),
    [
        ("user_questions", "event_time", True),
        ("error_details", "event_time", True),
        ("ttft_trend", "event_time", False),
        ("session_cost_trend", "session_start", False),
        ("turn_token_trend", "turn_start", False),
        ("latency_split_trend", "turn_start", False),
        ("drilldown_chronology", "event_time", False),
        ("llm_audit_dashboard_refresh", "event_time", False),
    ],
)
def test_panel_rows_are_sorted_by_timestamp(
    spark, unruly_dir, name, time, newest_first
):
    result_df = QUERIES[name](spark, unruly_dir)
    time_index = result_df.columns.index(time)
    time_pairs = [
        (row[time_index], next_row[time_index])
        for row, next_row in pairwise(collect_rows(result_df))
        if row[0] == next_row[0]
    ]
    assert time_pairs and all(
        first >= second if newest_first else first <= second
        for first, second in time_pairs
    )


def test_fleet_totals_filter_entire_sessions_by_start_time(spark):
    telemetry = make_telemetry(
        spark,
        ask(-1, session="early"),
        make_llm_response(5, session="early"),
        ask(0),
        make_llm_response(99, prompt=7, output=3),
    )
    totals_df = home.fleet_totals(
        telemetry, Selections.single(spark, range_start=at(0), range_end=at(10))
    )
    assert collect_rows(totals_df) == [(0, 1, 1, 10, 13.0)]


def test_single_selection_defaults_to_six_hours_and_filters_by_exact_match(spark):
    six_hours = 6 * 3_600
    telemetry = make_telemetry(
        spark,
        ask(-1e-6, "before"),
        ask(0, "first"),
        ask(1, "other", user="U"),
        ask(six_hours, "last"),
    )
    questions_df = home.user_questions(
        telemetry, Selections.single(spark, at(six_hours), user_id="u")
    )
    assert [row[2] for row in collect_rows(questions_df)] == ["last", "first"]


def test_chat_replay_resets_at_range_start_and_omits_superseded_responses(spark):
    telemetry = make_telemetry(
        spark,
        ask(-5, turn="a"),
        ask(0, "hello"),
        ask(1.5, "again"),
        make_llm_response(2),
        make_llm_response(60),
    )
    replay_df = transcript.chat_replay(
        telemetry, Drilldowns.single(spark, "s", range_start=at(0), range_end=at(10))
    )
    actual_rows = sorted(
        collect_rows(replay_df.select("line_no", "message", "duration_ms"))
    )
    assert actual_rows == [(1, "hello", None), (2, "again", 1500)]
