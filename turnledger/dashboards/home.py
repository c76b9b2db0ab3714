"""Fleet overview dashboard.

Sessions are matched to a time range by start time and counted in full, including later events. Tokens and
cost come from the session summary, which attributes a shared session's full totals to each of its users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, desc, expr

from turnledger.dashboards.drilldowns import Drilldowns
from turnledger.dashboards.publish import publish_panels
from turnledger.dashboards.selections import SESSION, USER, Selections
from turnledger.functions.clock import utc_date
from turnledger.functions.events import MAIN_EVENT_TYPES, round_cost, is_error, is_type
from turnledger.operators.frames import union_by_name
from turnledger.operators.ranking import sort_after_shuffle, top_k
from turnledger.plans.telemetry import Telemetry
from turnledger.sources.workspace import checkpoint_dataframe


def refresh(log: Telemetry, selections: Selections, output: str) -> DataFrame:
    """Write the dashboard's panels under ``output`` and return its totals."""
    log = log.sharing("session_summary", without=("max_ttft_ms",))
    published = publish_panels(
        output,
        fleet_totals=fleet_totals(log, selections),
        daily_usage_trends=daily_usage_trends(log, selections),
        user_questions=user_questions(log, selections),
        recent_sessions=recent_sessions(log, selections),
    )
    return published["fleet_totals"]


def _get_sessions_and_questions(log: Telemetry, selections: Selections) -> DataFrame:
    """Union the session starts and questions matching each selection, with their timestamp in ``at``."""
    sessions = log.session_summary.withColumnRenamed("session_start", "at")
    questions = log.questions.selectExpr("event_time AS at", "true AS is_question")
    return union_by_name(
        selections.match(sessions, "at"), selections.match(questions, "at")
    )


def fleet_totals(log: Telemetry, selections: Selections) -> DataFrame:
    """Return session, question, token and cost totals for each selection's time range, even if it has no data."""
    return (
        union_by_name(_get_sessions_and_questions(log, selections), selections.ids)
        .groupBy("selection_id")
        .agg(
            countDistinct("session_id").alias("total_sessions"),
            count("is_question").alias("total_questions"),
            F.sum("session_total_tokens").alias("tokens"),
            F.sum("session_total_cost_usd").alias("usd_cost"),
        )
    )


def daily_usage_trends(log: Telemetry, selections: Selections) -> DataFrame:
    """Aggregate sessions, questions and tokens by UTC day, attributing a session's tokens to its start date."""
    return (
        _get_sessions_and_questions(log, selections)
        .groupBy("selection_id", utc_date("at").alias("day"))
        .agg(
            countDistinct("session_id").alias("sessions"),
            count("is_question").alias("questions"),
            F.sum("session_total_tokens").alias("total_tokens"),
            F.sum("session_prompt_tokens").alias("input_tokens"),
            F.sum("session_completion_tokens").alias("output_tokens"),
        )
    )


def user_questions(log: Telemetry, selections: Selections) -> DataFrame:
    """Return the questions for the selected user and session, newest first."""
    matched = selections.match(log.user_intent, "event_time", USER, SESSION)
    questions = matched.select("selection_id", "event_time", "raw_user_prompt")
    return sort_after_shuffle(questions, "selection_id", desc("event_time"))


def recent_sessions(
    log: Telemetry, selections: Selections, limit: int = 20
) -> DataFrame:
    """Return the most recently started sessions with their turn count, tokens and cost."""
    sessions = selections.match(log.session_summary, "session_start")
    latest_sessions = top_k(
        sessions,
        ["selection_id"],
        [desc("session_start"), "session_id", "user_id"],
        limit,
    )
    return latest_sessions.select(
        "selection_id",
        "position",
        "session_id",
        "user_id",
        "session_start",
        "session_end",
        "total_turns",
        "session_total_tokens",
        "session_total_cost_usd",
    )


def top_users_by_cost(
    log: Telemetry, selections: Selections, limit: int = 10
) -> DataFrame:
    """Return the top users by total session cost."""
    user_costs = (
        selections.match(
            log.session_summary.filter("user_id IS NOT NULL"), "session_start"
        )
        .groupBy("selection_id", "user_id")
        .agg(
            count("session_id").alias("sessions"),
            F.sum("session_total_tokens").alias("total_tokens"),
            F.sum("session_total_cost_usd").alias("cost_usd"),
        )
    )
    top_users = top_k(
        user_costs, ["selection_id"], [round_cost("cost_usd").desc(), "user_id"], limit
    )
    return top_users.select(
        "selection_id", "position", "user_id", "sessions", "total_tokens", "cost_usd"
    )


def recent_session_drilldown(log: Telemetry, selections: Selections) -> DataFrame:
    """Summarize the transcript, trace and audit views linked from each recent session.

    Message, step and token counts are limited to the selection's time range, which the drilldown inherits.
    Peak context size and the slowest turn are computed over the whole session.
    """
    session_keys = (
        recent_sessions(log, selections)
        .select("selection_id", "session_id")
        .dropna()
        .distinct()
    )
    requests = session_keys.join(selections.ranges, "selection_id").withColumnRenamed(
        "selection_id", "request_id"
    )
    drilldowns = Drilldowns(checkpoint_dataframe(requests))
    log = drilldowns.narrow(log)

    steps = log.events.filter(is_type(*MAIN_EVENT_TYPES)).withColumn(
        "failed", is_error()
    )
    events = union_by_name(
        log.session_transcript.select("session_id", "event_time", "speaker"),
        steps.select("session_id", "event_time", "failed"),
        log.calls.select("session_id", "event_time", "total_tokens"),
    )
    turn_sort_key = expr("struct(-turn_duration_ms, invocation_id, turn_duration_ms)")
    session_metrics = (
        union_by_name(
            log.calls.select("session_id", "prompt_tokens"),
            log.turns.select("session_id", turn_sort_key.alias("turn")),
        )
        .groupBy("session_id")
        .agg(
            F.max("prompt_tokens").alias("peak_context_tokens"),
            F.min("turn").alias("slowest"),
        )
        .selectExpr(
            "session_id",
            "peak_context_tokens",
            "slowest.turn_duration_ms AS slowest_turn_ms",
            "slowest.invocation_id AS slowest_invocation_id",
        )
    )
    range_metrics = (
        union_by_name(drilldowns.match_range(events), drilldowns.requests)
        .groupBy(col("request_id").alias("selection_id"), "session_id")
        .agg(
            count("speaker").alias("messages"),
            count("failed").alias("trace_steps"),
            count_if("failed").alias("error_steps"),
            F.sum("total_tokens").alias("call_tokens"),
        )
    )
    return range_metrics.join(session_metrics, "session_id").select(
        *range_metrics.columns, *session_metrics.columns[1:]
    )
