"""Chat replay dashboard for a requested session."""

from pyspark.sql import DataFrame

from turnledger.dashboards.drilldowns import Drilldowns
from turnledger.dashboards.publish import publish_panels
from turnledger.functions.clock import millis_between
from turnledger.operators.running import max_before, row_number, with_running_measures
from turnledger.plans.telemetry import Telemetry


def refresh(log: Telemetry, requests: Drilldowns, output: str) -> DataFrame:
    """Write the chat replay panel under ``output`` and return it."""
    return publish_panels(output, chat_replay=chat_replay(log, requests))["chat_replay"]


def chat_replay(log: Telemetry, requests: Drilldowns) -> DataFrame:
    """Return the session's messages in the time range, numbered, with the time since the previous message.

    A turn's answer is its last response in the whole log, so it is omitted if the range ends mid-turn.
    """
    matched = requests.match_range(requests.narrow(log).session_transcript)
    order_by = ["event_time", "is_answer", "message"]
    messages = matched.selectExpr(
        "request_id",
        "event_time",
        "speaker",
        "speaker = 'Agent' AS is_answer",
        "message",
    )
    numbered = with_running_measures(
        messages,
        ["request_id"],
        order_by,
        line_no=row_number(),
        previous_at=max_before("event_time"),
    )
    gap_ms = millis_between("previous_at", "event_time").alias("duration_ms")
    return numbered.select(
        "request_id", "line_no", "event_time", "speaker", "message", gap_ms
    )
