"""Tests comparing reports with hand-calculated results. All events are synthetic; a default LLM call costs $3."""

from datetime import date

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.logs import (
    ask,
    at,
    make_llm_response,
    make_event,
    frame,
    make_telemetry,
    make_tool_completion,
    make_tool_start,
)
from turnledger.analysis import cost, errors, latency
from turnledger.dashboards import audit
from turnledger.dashboards.drilldowns import Drilldowns
from turnledger.sources import schemas

SECONDS_PER_HOUR = 3_600


def make_llm_request(seconds):
    return make_event(seconds, "LLM_REQUEST")


@pytest.mark.parametrize(
    ("events", "gaps"),
    [
        # A zero-duration tool call has a gap before and after it.
        (
            [ask(0), make_tool_start(5), make_tool_completion(5), make_llm_request(9)],
            [
                ("USER_MESSAGE_RECEIVED", "TOOL_STARTING", 5_000),
                ("TOOL_COMPLETED", "LLM_REQUEST", 4_000),
            ],
        ),
        # The time between two short tool calls is not a gap while the slow tool is still running.
        (
            [
                make_tool_start(0, "slow"),
                make_tool_start(0),
                make_tool_completion(1),
                make_tool_start(3),
                make_tool_completion(4),
            ]
            + [make_tool_completion(7, "slow"), make_llm_request(8)],
            [("TOOL_COMPLETED", "LLM_REQUEST", 1_000)],
        ),
        # An unmatched completion, a duplicate row and a second user message do not affect the gaps.
        (
            [
                make_tool_completion(0),
                make_llm_request(2),
                make_llm_request(2),
                make_llm_response(3),
                ask(60),
                make_llm_request(60),
            ],
            [("TOOL_COMPLETED", "LLM_REQUEST", 2_000)],
        ),
    ],
)
def test_orchestration_gaps_measure_time_with_no_calls_in_flight(spark, events, gaps):
    result = latency.orchestration_gaps(frame(spark, events))
    assert_same_rows(
        collect_rows(result.select("after_event", "before_event", "total_ms")), gaps
    )


def test_output_limit_savings_include_only_billed_cost(spark):
    telemetry = make_telemetry(
        spark,
        make_llm_response(0, output=130),
        make_llm_response(1, output=100),
        make_llm_response(2, "large", prompt=None, output=500),
    )
    result = cost.output_limit_savings(telemetry.events, telemetry.pricing, [100])
    assert_same_rows(
        collect_rows(result),
        [("small", 100, 2, 1, 30, 60.0), ("large", 100, 1, 1, 400, 0.0)],
    )


def test_cost_reconciliation_handles_duplicates_unattributed_calls_and_shared_sessions(
    spark,
):
    calls = [
        make_llm_response(0),
        make_llm_response(0),
        make_llm_response(1, session=None),
        make_llm_response(2, turn=None),
        make_llm_response(3, prompt=None),
    ]
    telemetry = make_telemetry(spark, *calls, ask(4, turn="other", user="second"))
    result = cost.cost_reconciliation(telemetry.events, telemetry.pricing)
    assert collect_rows(result) == [("small", 5, 1, 12.0, 3.0, 3.0, 6.0, 18.0, 6.0)]


def test_session_token_totals_are_limited_to_drilldown_time_range(spark):
    telemetry = make_telemetry(
        spark,
        make_llm_response(0, prompt=100),
        make_llm_response(5, prompt=10),
        make_llm_response(9),
        make_llm_response(5, session="other"),
    )
    drilldown_rows = [
        (1, at(5), at(9), "u", "s"),
        (2, at(1), at(4), "u", "s"),
        (3, at(9), at(0), "u", "s"),
    ]
    totals = audit.session_token_totals(
        telemetry, Drilldowns(frame(spark, drilldown_rows, schemas.DRILLDOWNS))
    )
    assert_same_rows(collect_rows(totals), [(1, 13), (2, None), (3, None)])


def test_error_spike_is_flagged_at_three_times_trailing_week_rate(spark):
    error_fields = {"status": "ERROR"}
    events = (
        [make_tool_completion(0, **error_fields)]
        + [make_tool_completion(1)] * 9
        + [make_tool_completion(SECONDS_PER_HOUR, **error_fields)] * 3
        + [make_tool_completion(SECONDS_PER_HOUR)] * 7
    )
    result = errors.error_spikes(
        frame(
            spark,
            events
            + [make_tool_completion(169 * SECONDS_PER_HOUR, **error_fields)] * 2
            + [make_tool_completion(169 * SECONDS_PER_HOUR)],
        )
    )
    expected = [
        (at(0), 10, 1, 0, 0, False),
        (at(SECONDS_PER_HOUR), 10, 3, 10, 1, True),
        (at(169 * SECONDS_PER_HOUR), 3, 2, 10, 3, False),
    ]
    assert_same_rows(collect_rows(result.drop("tool_name")), expected)


def test_turn_starts_are_classified_as_first_overlapping_warm_or_cold(spark):
    turn_intervals = {"a": (0, 10), "b": (9, 11), "c": (910, 911), "d": (1_811, 1_815)}
    telemetry = make_telemetry(
        spark,
        *(
            ask(time, turn=turn)
            for turn, interval in turn_intervals.items()
            for time in interval
        ),
    )
    expected = [
        ("first", 1, 10_000.0, 10_000, None),
        ("overlapping", 1, 2_000.0, 2_000, None),
        ("warm", 1, 1_000.0, 1_000, 899_000.0),
        ("cold", 1, 4_000.0, 4_000, 900_000.0),
    ]
    assert_same_rows(
        collect_rows(latency.cold_start_overhead(telemetry)),
        [(date(2025, 3, 31), *row) for row in expected],
    )
