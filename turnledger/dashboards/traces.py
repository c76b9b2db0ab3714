"""Technical trace dashboard for a requested session."""

from pyspark.sql import DataFrame

from turnledger.dashboards.drilldowns import Drilldowns
from turnledger.dashboards.publish import publish_panels
from turnledger.operators.ranking import sort_after_shuffle
from turnledger.operators.running import row_number, with_running_measures
from turnledger.plans.telemetry import Telemetry, evaluate_view

TURN_LABEL_LENGTH = 8


def refresh(log: Telemetry, requests: Drilldowns, output: str) -> DataFrame:
    """Write the dashboard's panels under ``output`` and return each session's totals."""
    published = publish_panels(
        output,
        trace_totals=trace_totals(log, requests),
        session_profile=session_profile(log, requests),
        drilldown_chronology=drilldown_chronology(log, requests),
    )
    return published["trace_totals"]


def trace_totals(log: Telemetry, requests: Drilldowns) -> DataFrame:
    """Return the duration and the model and tool call counts for the whole session, per user."""
    return requests.match_session(requests.narrow(log).session_summary).selectExpr(
        "request_id",
        "user_id",
        "session_id",
        "session_duration_ms",
        "total_llm_calls",
        "total_tools_executed AS total_tool_calls",
    )


def session_profile(log: Telemetry, requests: Drilldowns) -> DataFrame:
    """Return the per-turn latency breakdown for the whole session, numbered in order of turn id suffix."""
    turns = requests.match_session(requests.narrow(log).turns).selectExpr(
        "request_id",
        f"right(invocation_id, {TURN_LABEL_LENGTH}) AS turn",
        "invocation_id",
        "user_id",
        "total_llm_latency_ms AS llm_ms",
        "total_tool_latency_ms AS tool_ms",
        "turn_overhead_ms AS overhead_ms",
    )
    numbered = with_running_measures(
        turns,
        ["request_id"],
        ["turn", "invocation_id", "user_id"],
        position=row_number(),
    )
    return numbered.select("request_id", "position", *turns.columns[1:])


def drilldown_chronology(log: Telemetry, requests: Drilldowns) -> DataFrame:
    """Return the session's steps within the time range, oldest first."""
    detail_cols = (
        "step_type",
        "actor",
        "duration_ms",
        "message",
        "technical_details",
        "status",
        "error_message",
    )
    steps = evaluate_view("steps", {"events": requests.requested_events(log)})
    return sort_after_shuffle(
        steps.select("request_id", "event_time", *detail_cols),
        "request_id",
        "event_time",
    )
