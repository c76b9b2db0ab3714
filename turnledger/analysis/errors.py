"""Error reports: signatures, spikes, unfinished operations and session health."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from turnledger.analysis.tools import tool_events
from turnledger.functions import events as ev
from turnledger.functions.clock import HOUR, millis_between, time_bucket, utc_hour
from turnledger.functions.events import TURN, has_turn_key, is_error, is_type
from turnledger.functions.health import Thresholds, grade_by_thresholds
from turnledger.functions.json_fields import with_fields
from turnledger.functions.text import error_signature
from turnledger.operators.event_rows import deduplicate_events, with_fields_if
from turnledger.operators.markov import absorption_probability
from turnledger.operators.running import last_before, sum_before, with_running_measures
from turnledger.plans.views import ACTOR_SQL
from turnledger.sources.workspace import checkpoint_dataframe

# The start and end event types for each kind of operation.
OPERATION_EVENT_TYPES = {
    "tool": (ev.TOOL_STARTING, ev.TOOL_COMPLETED),
    "llm": (ev.LLM_REQUEST, ev.LLM_RESPONSE),
    "agent": (ev.AGENT_STARTING, ev.AGENT_COMPLETED),
}


def error_signatures(events: DataFrame) -> DataFrame:
    """Group errors by signature (the first line without its numbers) and summarize each group's impact."""
    return (
        with_fields(events.filter(is_error()), "tool_name")
        .groupBy(error_signature("error_message").alias("signature"))
        .agg(
            count("*").alias("errors"),
            countDistinct("session_id").alias("sessions"),
            countDistinct("user_id").alias("users"),
            countDistinct("tool_name").alias("tools"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.min("error_message").alias("example"),
        )
    )


def error_spikes(
    events: DataFrame,
    baseline_hours: int = 168,
    min_errors: int = 2,
    min_baseline_attempts: int = 10,
    factor: int = 3,
) -> DataFrame:
    """Return each tool's hours with errors, flagging error rates at least ``factor`` times the trailing baseline."""
    hourly_counts = (
        tool_events(events, (ev.TOOL_COMPLETED, ev.TOOL_ERROR))
        .groupBy("tool_name", utc_hour("event_time").alias("hour_start"))
        .agg(count("*").alias("attempts"), count_if(is_error()).alias("errors"))
    )
    baseline_window = (
        Window.partitionBy("tool_name")
        .orderBy(time_bucket("hour_start", HOUR))
        .rangeBetween(-baseline_hours, -1)
    )
    baselines = {
        f"baseline_{name}": zeroifnull(F.sum(name).over(baseline_window))
        for name in ("attempts", "errors")
    }
    # Cross-multiply to compare the two rates exactly. Use decimals because the products can exceed 64 bits.
    observed = col("errors").cast("decimal(19)") * col("baseline_attempts")
    expected = col("baseline_errors").cast("decimal(19)") * col("attempts")
    is_spike = (
        (col("errors") >= min_errors)
        & (col("baseline_attempts") >= min_baseline_attempts)
        & (observed >= expected * factor)
    )
    return (
        hourly_counts.withColumns(baselines)
        .filter("errors > 0")
        .withColumn("spike", is_spike)
    )


def unfinished_operations(events: DataFrame) -> DataFrame:
    """Find tool calls, LLM calls and agent runs with more starts than completions within a turn."""
    start_types, end_types = zip(*OPERATION_EVENT_TYPES.values())
    kind = coalesce(
        *(when(is_type(*types), name) for name, types in OPERATION_EVENT_TYPES.items())
    )
    operation_events = (
        with_fields_if(
            events.filter(has_turn_key() & is_type(*start_types, *end_types)),
            kind == "tool",
            "tool_name",
        )
        .withColumn("kind", kind)
        .withColumns(
            {
                "name": expr("IF(kind = 'tool', tool_name, agent)"),
                "is_start": is_type(*start_types),
            }
        )
    )
    operation_keys = (*TURN, "kind", "name")
    unfinished = (
        deduplicate_events(operation_events, *operation_keys, "is_start", "event_time")
        .groupBy(*operation_keys)
        .agg(
            expr("count_if(is_start) AS started"),
            expr("count_if(NOT is_start) AS completed"),
            expr("max(event_time) FILTER (WHERE is_start) AS last_started_at"),
        )
        .filter("started > completed")
    )
    failed_turns = events.filter(has_turn_key() & is_error()).groupBy(*TURN).count()
    return unfinished.join(failed_turns, list(TURN), "left").select(
        *unfinished.columns, isnotnull("count").alias("turn_had_error")
    )


def session_health_scorecard(
    events: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute five health metrics per session and grade each green, yellow or red."""
    session_events = events.filter("session_id IS NOT NULL")
    parsed_events = with_fields_if(
        session_events, is_type(ev.LLM_RESPONSE), "ttft_ms", "total_tokens"
    )
    turns = parsed_events.groupBy(*TURN, "user_id").agg(
        count_if(is_error()).alias("errors"),
        F.max("ttft_ms").alias("ttft_ms"),
        F.sum("total_tokens").alias("tokens"),
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
    )
    sessions = turns.groupBy("session_id").agg(
        F.sum("errors").alias("errors"),
        F.max("ttft_ms").alias("max_ttft_ms"),
        millis_between("min(first_at)", "max(last_at)").alias("duration_ms"),
        F.sum("tokens").alias("total_tokens"),
        expr("count_if(errors = 0) / count(*) AS success_rate"),
    )
    levels = {
        "errors": grade_by_thresholds("errors", "green", red=thresholds.errors_red),
        "max_ttft_ms": grade_by_thresholds(
            "max_ttft_ms",
            "green",
            yellow=thresholds.ttft_yellow_ms,
            red=thresholds.ttft_red_ms,
        ),
        "duration_ms": grade_by_thresholds(
            "duration_ms", "green", red=thresholds.duration_red_ms
        ),
        "total_tokens": grade_by_thresholds(
            "total_tokens", "green", red=thresholds.tokens_red
        ),
        "success_rate": grade_by_thresholds(
            "success_rate",
            "red",
            yellow=thresholds.success_yellow,
            green=thresholds.success_green,
        ),
    }
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            col(metric).cast("double").alias("value"),
            level.alias("level"),
        )
        for metric, level in levels.items()
    )
    return sessions.select("session_id", inline(array(*metric_structs)))


def error_risk_by_step(events: DataFrame) -> DataFrame:
    """Estimate the probability that a turn eventually fails after reaching each kind of step.

    Each turn is truncated at its first error and modeled as a path through a Markov chain of
    (event type, actor) states, with failure and success as absorbing states.
    """
    turn_events = with_fields(
        events.filter(has_turn_key() & isnotnull("event_type")), "tool_name"
    )
    events_with_actor = with_fields_if(
        turn_events, isnull("agent"), "root_agent"
    ).withColumn("actor", expr(ACTOR_SQL))
    order_cols = ["event_time", "event_type", "actor", "ok"]
    steps = deduplicate_events(
        events_with_actor.withColumn("ok", ~is_error()), *TURN, *order_cols
    )
    # The length prefix keeps the concatenated state key unambiguous.
    state_key = expr("concat(length(event_type), ':', event_type, actor)")
    transitions = with_running_measures(
        steps.withColumns({"state": state_key, "failure": expr("int(NOT ok)")}),
        keys=TURN,
        order=order_cols,
        failures_before=sum_before("failure"),
        previous=last_before("state"),
    )
    transition_counts = checkpoint_dataframe(
        transitions.filter("failures_before = 0")
        .groupBy("previous", "state", "event_type", "actor")
        .agg(count("*").alias("arrivals"), F.sum("failure").alias("failures"))
    )
    states = transition_counts.groupBy("state", "event_type", "actor").agg(
        F.sum("arrivals").alias("visits"), F.sum("failures").alias("direct_failures")
    )
    transition_probs = (
        transition_counts.selectExpr(
            "previous AS state", "state AS next_state", "arrivals"
        )
        .join(states, "state")
        .selectExpr("state", "next_state", "arrivals / visits AS chance")
    )
    failure_probs = absorption_probability(
        states.selectExpr("state", "direct_failures / visits AS direct"),
        transition_probs,
    )
    return (
        states.join(failure_probs, "state")
        .withColumnRenamed("probability", "failure_probability")
        .drop("state")
    )
