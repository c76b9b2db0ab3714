"""Edge-case tests for the views, each using a few synthetic events."""

from tests.compare import assert_same_rows, collect_rows
from tests.logs import (
    ask,
    at,
    make_llm_response,
    make_event,
    make_telemetry,
    make_tool_completion,
    make_tool_start,
)


def test_session_totals_repeat_per_user_and_are_null_for_null_session(spark):
    telemetry = make_telemetry(
        spark,
        make_llm_response(0, user="ann"),
        make_llm_response(1, "large", user="bob"),
        make_llm_response(2, session=None),
    )
    costs = telemetry.session_summary.select(
        "session_id", "user_id", "session_total_tokens", "session_total_cost_usd"
    )
    assert_same_rows(
        collect_rows(costs),
        [("s", "ann", 4, 33.0), ("s", "bob", 4, 33.0), (None, "u", None, None)],
    )


def test_cost_is_zero_for_unpriced_model_and_null_for_missing_token_count(spark):
    telemetry = make_telemetry(
        spark,
        make_llm_response(0, "Small"),
        make_llm_response(1, None),
        make_llm_response(2, output=None),
        make_llm_response(3, prompt="5"),
    )
    costs = telemetry.llm_calls.orderBy("event_time").select("calculated_usd_cost")
    assert collect_rows(costs) == [(0.0,), (0.0,), (None,), (7.0,)]


def test_session_duration_covers_all_event_types_and_truncates_to_milliseconds(spark):
    telemetry = make_telemetry(
        spark,
        make_event(0, "STATE_DELTA"),
        ask(0.5),
        make_event(0.999999, None, status="ERROR"),
    )
    assert collect_rows(
        telemetry.session_summary.select("session_duration_ms", "total_errors")
    ) == [(999, 1)]


def test_turn_overhead_is_clamped_to_zero_and_null_for_missing_latency(spark):
    telemetry = make_telemetry(
        spark,
        ask(0, turn="idle"),
        make_llm_response(1, turn="idle", latency={"total_ms": 300}),
        make_tool_completion(2, ms=5_000, turn="overlapping"),
        make_llm_response(3, turn="untimed"),
    )
    overheads = telemetry.turn_summary.select("invocation_id", "turn_overhead_ms")
    assert_same_rows(
        collect_rows(overheads), [("idle", 700), ("overlapping", 0), ("untimed", None)]
    )


def test_turns_are_indexed_across_time_buckets_with_nulls_first_on_ties(spark):
    turns = [
        (0, "z"),
        (299.999999, "y"),
        (300, None),
        (300, "a"),
        (300, "b"),
        (90_000, "c"),
    ]
    telemetry = make_telemetry(
        spark, *(ask(time, turn=turn, session=None) for time, turn in reversed(turns))
    )
    indexed_turns = telemetry.turn_summary.select("turn_index", "invocation_id")
    assert_same_rows(
        collect_rows(indexed_turns),
        [(turn_index, turn) for turn_index, (_, turn) in enumerate(turns, 1)],
    )


def test_llm_calls_use_turn_prompt_and_fall_back_to_own_prompt(spark):
    request = make_event(0, "LLM_REQUEST", content={"request": {"prompt": ["hi"]}})
    telemetry = make_telemetry(
        spark,
        request,
        make_llm_response(1),
        make_llm_response(9_000),
        make_llm_response(9_001, turn=None, content={"prompt": "own"}),
    )
    assert collect_rows(telemetry.llm_calls.orderBy("event_time").select("prompt")) == [
        ('["hi"]',),
        ('["hi"]',),
        ('"own"',),
    ]


def test_salted_tool_usage_join_returns_each_pair_once(spark):
    starts = [make_tool_start(i, args=i) for i in range(700)]
    completions = [make_tool_completion(i, ms=i, session="another") for i in range(3)]
    telemetry = make_telemetry(
        spark,
        *starts,
        *completions,
        make_tool_start(0, None),
        make_tool_completion(1, None),
        make_tool_completion(1, "other"),
    )
    expected = [("s", str(start), end) for start in range(700) for end in range(3)]
    assert_same_rows(
        collect_rows(
            telemetry.tool_usage.select("session_id", "input_args", "latency_ms")
        ),
        expected,
    )


def test_transcript_keeps_latest_response_per_turn(spark):
    responses = [(1, "z, but early"), (2, "b"), (2, None), (2, "a")]
    telemetry = make_telemetry(
        spark,
        ask(0, "q"),
        *(
            make_llm_response(time, content={"response": text})
            for time, text in responses
        ),
    )
    transcript = telemetry.session_transcript.select("event_time", "speaker", "message")
    assert_same_rows(
        collect_rows(transcript), [(at(0), "Human", "q"), (at(2), "Agent", "b")]
    )


def test_chronology_shows_technical_details_only_for_known_subagent(spark):
    content = {"text": "done"}
    telemetry = make_telemetry(
        spark,
        make_llm_response(0, agent="helper", content=content),
        make_llm_response(1, agent="root", content=content),
        make_llm_response(2, agent=None, content=content),
        make_event(3, "AGENT_COMPLETED", agent=None, content="{cut off"),
        make_event(4, "STATE_DELTA"),
    )
    chronology = telemetry.session_chronology.orderBy("event_time").select(
        "actor", "technical_details", "full_details"
    )
    content_json = '{"text":"done"}'
    assert collect_rows(chronology) == [
        ("helper", content_json, content_json),
        ("root", None, content_json),
        ("root", None, content_json),
        ("System", None, "(No data)"),
    ]
