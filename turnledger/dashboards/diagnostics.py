"""Health dashboard: errors, latency and tools.

All panels apply a selection's time range, user and session filters. A turn is counted in full
if it starts within the range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    try_divide,
)

from turnledger.dashboards.publish import publish_panels
from turnledger.dashboards.selections import (
    AGENT,
    SESSION,
    TOOL,
    USER,
    FILTER_VALUE_COLUMNS,
    Selections,
    matches_filters,
)
from turnledger.functions.events import (
    LLM_REQUEST,
    LLM_RESPONSE,
    TOOL_COMPLETED,
    TOOL_STARTING,
    USAGE_FIELDS,
    is_error,
    is_type,
)
from turnledger.functions.json_fields import filter_not_null, with_fields
from turnledger.operators.event_rows import with_fields_if
from turnledger.operators.frames import union_by_name
from turnledger.operators.percentiles import summarize_distribution, value_counts
from turnledger.operators.ranking import sort_after_shuffle, top_k, with_position
from turnledger.plans.telemetry import Telemetry
from turnledger.sources import schemas
from turnledger.sources.workspace import checkpoint_dataframe, materialize_to_workspace

# The three components of turn latency, keyed by the label shown in the panel.
LATENCY_COMPONENTS = {
    "LLM Reasoning": "total_llm_latency_ms",
    "Tool Execution": "total_tool_latency_ms",
    "Agent Overhead": "turn_overhead_ms",
}


def refresh(log: Telemetry, selections: Selections, output: str) -> DataFrame:
    """Write the dashboard's panels under ``output`` and return its four health metrics. The log is parsed once."""
    log = log.with_events(_materialize_panel_events(log.events)).sharing(
        "turns", without=("user_query", "tokens", "cost")
    )
    pair_totals = checkpoint_dataframe(tool_pair_totals(log, selections))
    published = publish_panels(
        output,
        health_totals=health_totals(log, selections),
        latency_attribution=latency_attribution(log, selections),
        turn_latency_histogram=turn_latency_histogram(log, selections),
        latency_split_trend=latency_split_trend(log, selections),
        ttft_trend=ttft_trend(log, selections),
        slowest_tools=slowest_tools(pair_totals),
        orchestrator_handoffs=orchestrator_handoffs(log, selections),
        agent_tool_distribution=agent_tool_distribution(pair_totals),
        error_details=error_details(log, selections),
    )
    return published["health_totals"]


def _materialize_panel_events(events: DataFrame) -> DataFrame:
    """Materialize events with their JSON columns replaced by the fields the panels need, as in the daily layer."""
    if "content" not in events.columns:
        return events
    with_latency = with_fields_if(
        events, is_type(LLM_RESPONSE, TOOL_COMPLETED), "total_ms", "ttft_ms"
    )
    with_usage = with_fields_if(with_latency, is_type(LLM_RESPONSE), *USAGE_FIELDS)
    parsed = with_fields_if(
        with_usage, is_type(TOOL_STARTING, TOOL_COMPLETED) | is_error(), "tool_name"
    )
    return materialize_to_workspace(parsed.drop(*schemas.DOCUMENT_COLUMNS)).withColumn(
        "text_summary", lit(None).cast("string")
    )


def _filter_selected_turns(log: Telemetry, selections: Selections) -> DataFrame:
    return selections.match(log.turns, "turn_start", USER, SESSION)


def _filter_selected_events(events: DataFrame, selections: Selections) -> DataFrame:
    return selections.match(events, "event_time", USER, SESSION)


def _get_responses_with_ttft(log: Telemetry) -> DataFrame:
    return with_fields(log.events.filter(is_type(LLM_RESPONSE)), "ttft_ms")


def health_totals(log: Telemetry, selections: Selections) -> DataFrame:
    """Compute the error count, maximum time to first token, cost and share of error-free turns per selection."""
    metrics = union_by_name(
        selections.ids,
        _filter_selected_events(log.events.filter(is_error()), selections).select(
            "selection_id", "status"
        ),
        _filter_selected_events(_get_responses_with_ttft(log), selections).select(
            "selection_id", "ttft_ms"
        ),
        _filter_selected_events(log.calls, selections).select(
            "selection_id", "cost_usd"
        ),
        _filter_selected_turns(log, selections).selectExpr(
            "selection_id", "int(errors_in_turn = 0) AS succeeded"
        ),
    )
    return metrics.groupBy("selection_id").agg(
        count("status").alias("errors"),
        F.max("ttft_ms").alias("max_ttft_ms"),
        F.sum("cost_usd").alias("usd_cost"),
        avg("succeeded").alias("success_rate"),
    )


def latency_attribution(log: Telemetry, selections: Selections) -> DataFrame:
    """Compute the mean and 95th percentile of model, tool and overhead time per turn for each selection."""
    value_cols = [
        col(column).alias(label) for label, column in LATENCY_COMPONENTS.items()
    ]
    latencies = union_by_name(
        _filter_selected_turns(log, selections), selections.ids
    ).unpivot("selection_id", value_cols, "metric", "ms")
    keys = ["selection_id", "metric"]
    return summarize_distribution(
        value_counts(latencies, keys, "ms"), keys, p95_ms=95
    ).select(*keys, F.round(try_divide("sum", "count")).alias("avg_ms"), "p95_ms")


def turn_latency_values(log: Telemetry, selections: Selections) -> DataFrame:
    """Return each turn's duration, for front ends that plot their own distribution."""
    return _filter_selected_turns(log, selections).select(
        "selection_id", "turn_duration_ms"
    )


def turn_latency_histogram(
    log: Telemetry, selections: Selections, bucket_ms: int = 1_000
) -> DataFrame:
    """Count turns per duration bucket, omitting empty buckets."""
    duration = col("turn_duration_ms")
    return (
        turn_latency_values(log, selections)
        .groupBy(
            "selection_id", (duration - duration % bucket_ms).alias("bucket_start_ms")
        )
        .agg(count("*").alias("turns"))
    )


def latency_split_trend(log: Telemetry, selections: Selections) -> DataFrame:
    """Break down each turn's duration into model, tool and overhead time, oldest first."""
    return (
        _filter_selected_turns(log, selections)
        .selectExpr(
            "selection_id",
            "session_id",
            "invocation_id",
            "user_id",
            "turn_start",
            "turn_duration_ms AS duration_ms",
            "total_llm_latency_ms AS llm_ms",
            "total_tool_latency_ms AS tool_ms",
            "turn_overhead_ms AS overhead_ms",
        )
        .orderBy("selection_id", "turn_start")
    )


def ttft_trend(log: Telemetry, selections: Selections) -> DataFrame:
    """Return the time to first token of each model call, oldest first."""
    calls = _filter_selected_events(_get_responses_with_ttft(log), selections)
    return sort_after_shuffle(
        calls.select("selection_id", "event_time", "ttft_ms"),
        "selection_id",
        "event_time",
    )


def orchestrator_handoffs(log: Telemetry, selections: Selections) -> DataFrame:
    """Rank agents by model request count. Also applies the agent filter."""
    request_counts = (
        selections.match(
            log.events.filter(is_type(LLM_REQUEST)), "event_time", USER, SESSION, AGENT
        )
        .groupBy("selection_id", col("agent").alias("assigned_specialist"))
        .agg(count("*").alias("requests"))
    )
    return with_position(
        request_counts, ["selection_id"], [desc("requests"), "assigned_specialist"]
    )


def error_details(log: Telemetry, selections: Selections) -> DataFrame:
    """Return all error events with their context columns, newest first."""
    context_cols = (
        "event_type",
        "session_id",
        "invocation_id",
        "agent",
        "tool_name",
        "error_message",
    )
    errors = _filter_selected_events(
        with_fields(log.events.filter(is_error()), "tool_name"), selections
    )
    details = errors.select("selection_id", "event_time", *context_cols)
    return sort_after_shuffle(details, "selection_id", desc("event_time"))


def tool_pair_totals(log: Telemetry, selections: Selections) -> DataFrame:
    """Compute totals over the start/completion pairs of the ``tool_usage`` view per selection, agent and tool.

    A pair takes its timestamp from the completion and its user, session and agent from the start. A tool called
    n times in a turn yields n x n pairs, so to avoid that join fan-out both sides are pre-aggregated and their
    counts multiplied. The agent and tool filters are applied later by the panels.
    """
    join_keys = ["invocation_id", "tool_name"]

    def get_tool_events(event_type: str, *fields: str) -> DataFrame:
        events = log.events.filter(is_type(event_type) & isnotnull("invocation_id"))
        return filter_not_null(with_fields(events, "tool_name", *fields), "tool_name")

    starts = (
        selections.candidates(get_tool_events(TOOL_STARTING), USER, SESSION)
        .groupBy(*join_keys, USER, SESSION, AGENT)
        .agg(count("*").alias("starts"))
    )
    completions = (
        selections.match(get_tool_events(TOOL_COMPLETED, "total_ms"), "event_time")
        .groupBy(*join_keys, "selection_id", *FILTER_VALUE_COLUMNS.values())
        .agg(
            count("*").alias("ends"),
            count("total_ms").alias("timed"),
            F.sum("total_ms").alias("ms"),
        )
    )
    return (
        starts.join(completions, join_keys)
        .filter(matches_filters(USER, SESSION))
        .groupBy(
            "selection_id",
            AGENT,
            TOOL,
            FILTER_VALUE_COLUMNS[AGENT],
            FILTER_VALUE_COLUMNS[TOOL],
        )
        .agg(
            expr("sum(starts * ends) AS pairs"),
            expr("sum(double(starts) * timed) AS timed_pairs"),
            expr("sum(double(starts) * ms) AS paired_ms"),
        )
    )


def slowest_tools(pair_totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the tools with the highest mean latency in ``tool_pair_totals``. Also applies the tool filter."""
    latency = (
        pair_totals.filter(matches_filters(TOOL))
        .groupBy("selection_id", "tool_name")
        .agg(try_divide(F.sum("paired_ms"), F.sum("timed_pairs")).alias("avg_latency"))
    )
    slowest = top_k(
        latency, ["selection_id"], [desc("avg_latency"), "tool_name"], limit
    )
    return slowest.select("selection_id", "position", "tool_name", "avg_latency")


def agent_tool_distribution(pair_totals: DataFrame) -> DataFrame:
    """Return call count and mean latency per agent and tool from ``tool_pair_totals``, with all four filters applied."""
    usage = pair_totals.filter(matches_filters(AGENT, TOOL)).selectExpr(
        "selection_id",
        "agent",
        "tool_name",
        "pairs AS calls",
        "try_divide(paired_ms, timed_pairs) AS avg_ms",
    )
    return with_position(usage, ["selection_id"], [desc("calls"), "agent", "tool_name"])
