"""Model audit dashboard: calls, prompts and context size for a requested session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnledger.analysis.context import turn_context
from turnledger.dashboards.drilldowns import Drilldowns
from turnledger.dashboards.publish import publish_panels
from turnledger.functions.events import LLM_RESPONSE, is_type
from turnledger.functions.json_fields import with_fields
from turnledger.operators.ranking import in_order
from turnledger.plans.telemetry import Telemetry
from turnledger.sources.workspace import checkpoint_dataframe

_CHRONOLOGICAL_ORDER = ("request_id", "event_time")


def refresh(log: Telemetry, requests: Drilldowns, output: str) -> DataFrame:
    """Write the dashboard's panels under ``output`` and return the calls, oldest first."""
    published = publish_panels(
        output,
        audited_calls=audited_calls(log, requests).sortWithinPartitions(
            *_CHRONOLOGICAL_ORDER
        ),
        context_inflation=context_inflation(log, requests),
    )
    return in_order(published["audited_calls"], *_CHRONOLOGICAL_ORDER)


def _with_token_total(log: Telemetry, requests: Drilldowns) -> DataFrame:
    calls = with_fields(
        requests.requested_events(log).filter(is_type(LLM_RESPONSE)), "total_tokens"
    )
    totals = calls.groupBy("request_id").agg(
        F.sum("total_tokens").alias("session_tokens")
    )
    return requests.requests.join(totals, "request_id", "left")


def session_token_totals(log: Telemetry, requests: Drilldowns) -> DataFrame:
    """Return the session's billed tokens within each request's time range, or null if there are none."""
    return _with_token_total(log, requests).select("request_id", "session_tokens")


def audited_calls(log: Telemetry, requests: Drilldowns) -> DataFrame:
    """Return the session's calls within the time range, each with its request's token total.

    The total is joined to the request first to avoid shuffling all calls of a hot session into one task.
    """
    requests_with_totals = Drilldowns(
        checkpoint_dataframe(_with_token_total(log, requests))
    )
    return requests_with_totals.match_range(requests.narrow(log).llm_calls).select(
        *_CHRONOLOGICAL_ORDER,
        "agent",
        "model",
        "invocation_id",
        "prompt_tokens",
        "completion_tokens",
        "total_tokens",
        "calculated_usd_cost",
        "prompt",
        "response",
        "session_tokens",
    )


def context_inflation(log: Telemetry, requests: Drilldowns) -> DataFrame:
    """Return the maximum prompt and response tokens per turn for the whole session, labelled by turn number."""
    return requests.match_session(turn_context(requests.narrow(log))).selectExpr(
        "request_id",
        "string(turn_index) AS turn",
        "context_tokens",
        "response_tokens",
        "invocation_id",
    )
