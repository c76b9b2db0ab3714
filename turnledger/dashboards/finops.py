"""Cost dashboard. Every panel filters by the selection's time range, user and session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from turnledger.dashboards.publish import publish_panels
from turnledger.dashboards.selections import SESSION, USER, Selections
from turnledger.operators.ranking import top_k, with_position
from turnledger.plans.telemetry import Telemetry


def refresh(log: Telemetry, selections: Selections, output: str) -> DataFrame:
    """Write the dashboard's panels under ``output`` and return tokens and cost by model."""
    log = log.sharing("calls")
    published = publish_panels(
        output,
        usage_by_model=usage_by_model(log, selections),
        session_cost_trend=session_cost_trend(log, selections),
        turn_token_trend=turn_token_trend(log, selections),
        session_cost_breakdown=session_cost_breakdown(log, selections),
        usage_by_agent=usage_by_agent(log, selections),
    )
    return published["usage_by_model"]


def _filter_selected_calls(log: Telemetry, selections: Selections) -> DataFrame:
    return selections.match(log.calls, "event_time", USER, SESSION)


def usage_by_model(log: Telemetry, selections: Selections) -> DataFrame:
    """Return total tokens and cost per model, ranked by tokens."""
    usage = (
        _filter_selected_calls(log, selections)
        .groupBy("selection_id", "model")
        .agg(
            F.sum("total_tokens").alias("total_tokens"),
            F.sum("cost_usd").alias("total_cost_usd"),
        )
    )
    return with_position(usage, ["selection_id"], [desc("total_tokens"), "model"])


def usage_by_agent(log: Telemetry, selections: Selections) -> DataFrame:
    """Return total tokens per agent, ranked by tokens."""
    usage = (
        _filter_selected_calls(log, selections)
        .groupBy("selection_id", "agent")
        .agg(F.sum("total_tokens").alias("total_tokens"))
    )
    return with_position(usage, ["selection_id"], [desc("total_tokens"), "agent"])


def session_cost_trend(log: Telemetry, selections: Selections) -> DataFrame:
    """Return each session's total cost, attributed to its start time, oldest first."""
    return (
        selections.match(log.session_summary, "session_start", USER, SESSION)
        .selectExpr(
            "selection_id",
            "session_id",
            "user_id",
            "session_start",
            "session_total_cost_usd AS cost_usd",
        )
        .orderBy("selection_id", "session_start")
    )


def turn_token_trend(log: Telemetry, selections: Selections) -> DataFrame:
    """Return each turn's token count, attributed to its start time, oldest first."""
    return (
        selections.match(log.turns, "turn_start", USER, SESSION)
        .select(
            "selection_id",
            "session_id",
            "invocation_id",
            "user_id",
            "turn_start",
            "tokens",
        )
        .orderBy("selection_id", "turn_start")
    )


def session_cost_breakdown(
    log: Telemetry, selections: Selections, limit: int = 20
) -> DataFrame:
    """Return tokens and cost for the latest sessions. Totals and start times use only calls in the time range."""
    session_costs = (
        _filter_selected_calls(log, selections)
        .groupBy("selection_id", "session_id", "user_id")
        .agg(
            F.sum("cost_usd").alias("total_cost_usd"),
            F.min("event_time").alias("session_start"),
            F.sum("prompt_tokens").alias("input_tokens"),
            F.sum("completion_tokens").alias("output_tokens"),
            F.sum("total_tokens").alias("total_tokens"),
        )
    )
    latest_sessions = top_k(
        session_costs,
        ["selection_id"],
        [desc("session_start"), "session_id", "user_id"],
        limit,
    )
    return latest_sessions.select(
        "selection_id", "position", *session_costs.columns[1:]
    )
