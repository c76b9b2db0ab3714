"""Latency reports: model latency, orchestration overhead, cold starts and concurrency."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    struct,
    trunc,
    unix_micros,
    when,
)

from turnledger.functions import events as ev
from turnledger.functions.clock import (
    HOUR,
    to_micros,
    millis_between,
    time_bucket,
    utc_date,
)
from turnledger.functions.events import TURN, has_turn_key, is_type
from turnledger.functions.json_fields import with_fields
from turnledger.operators.event_rows import deduplicate_events
from turnledger.operators.percentiles import summarize_distribution, value_counts
from turnledger.operators.running import (
    last_before,
    max_before,
    sum_before,
    with_running_measures,
)
from turnledger.plans.telemetry import Telemetry
from turnledger.plans.views import TURN_ORDER

# A response is considered non-streaming if its first and last tokens are at most this far apart.
_BLOCKING_GAP_MS = 1

_START_EVENT_TYPES = (ev.LLM_REQUEST, ev.TOOL_STARTING)
_END_EVENT_TYPES = (ev.LLM_RESPONSE, ev.LLM_ERROR, ev.TOOL_COMPLETED, ev.TOOL_ERROR)


def model_latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute p50, p95 and p99 of each model's TTFT and total latency, per UTC week and overall (null week)."""
    keys = ["model", "metric", "week_start"]
    latencies = (
        with_fields(
            events.filter(is_type(ev.LLM_RESPONSE)), "model", "ttft_ms", "total_ms"
        )
        .withColumn("week_start", trunc(utc_date("event_time"), "week"))
        .selectExpr(
            "model",
            "week_start",
            "stack(2, 'ttft', ttft_ms, 'total', total_ms) AS (metric, ms)",
        )
        .filter("ms IS NOT NULL")
    )
    counts = value_counts(latencies, keys, "ms").withColumn(
        "week_start", expr("explode(array(week_start, NULL))")
    )
    return summarize_distribution(
        counts, keys, p50_ms=50, p95_ms=95, p99_ms=99
    ).selectExpr(*keys, "count AS calls", "max AS max_ms", "p50_ms", "p95_ms", "p99_ms")


def ttft_by_call_phase(events: DataFrame) -> DataFrame:
    """Summarize time to first token by model and call phase: first in session, last in turn, or intermediate."""
    responses = events.filter(is_type(ev.LLM_RESPONSE) & has_turn_key())
    first_calls = responses.groupBy("session_id").agg(
        F.min("event_time").alias("event_time"), lit(True).alias("opens")
    )
    last_calls = responses.groupBy(*TURN).agg(
        F.max("event_time").alias("event_time"), lit(True).alias("closes")
    )
    phase = expr(
        "CASE WHEN opens THEN 'initial' WHEN closes THEN 'final' ELSE 'orchestration' END"
    )
    streaming_ms = expr("CAST(total_ms AS DECIMAL(19)) - ttft_ms")
    # Including event_time in both join keys spreads a skewed session across many tasks.
    return (
        with_fields(responses, "model", "ttft_ms", "total_ms")
        .join(first_calls, ["session_id", "event_time"], "left")
        .join(last_calls, [*TURN, "event_time"], "left")
        .groupBy("model", phase.alias("phase"))
        .agg(
            count("*").alias("calls"),
            avg("ttft_ms").alias("avg_ttft_ms"),
            F.max("ttft_ms").alias("max_ttft_ms"),
            count_if(streaming_ms.between(0, _BLOCKING_GAP_MS)).alias("blocking_calls"),
            count_if(streaming_ms > _BLOCKING_GAP_MS).alias("streamed_calls"),
        )
    )


def orchestration_gaps(events: DataFrame) -> DataFrame:
    """Break down turn overhead into idle gaps between consecutive operations, per agent.

    A gap is an interval with no LLM or tool call in flight, from a user message or the end of the previous
    operation to the next start. It is attributed to the agent that starts the next operation. Each end event
    closes one in-flight operation, if any, so an operation that never ends hides the turn's later gaps.
    Duplicate rows count once, and events with the same timestamp are aggregated together.
    """
    is_start = is_type(*_START_EVENT_TYPES)
    steps = events.filter(
        has_turn_key()
        & is_type(ev.USER_MESSAGE, *_START_EVENT_TYPES, *_END_EVENT_TYPES)
    )
    steps_by_timestamp = (
        deduplicate_events(steps, *TURN, "event_time", "event_type", "agent")
        .groupBy(*TURN, "event_time")
        .agg(
            (count_if(is_type(*_END_EVENT_TYPES)) - count_if(is_start)).alias(
                "net_ends"
            ),
            bool_or(is_type(ev.USER_MESSAGE)).alias("asked"),
            F.max(when(~is_start, col("event_type"))).alias("outcome"),
            F.min(when(is_start, struct("event_type", "agent"))).alias("start"),
        )
    )
    running_totals = with_running_measures(
        steps_by_timestamp, TURN, ["event_time"], ends_before=sum_before("net_ends")
    )
    running_totals = running_totals.withColumn(
        "ends_so_far", col("ends_before") + col("net_ends")
    )
    lag_measures = {
        "after_event": last_before("outcome"),
        "idle_since": max_before("event_time"),
    }
    # No operation is in flight if and only if cumulative ends minus starts is at its running maximum.
    return (
        with_running_measures(
            running_totals,
            TURN,
            ["event_time"],
            most_ends=max_before("ends_so_far"),
            **lag_measures,
        )
        .filter("ends_before = greatest(most_ends, 0) AND idle_since IS NOT NULL")
        .filter("start IS NOT NULL AND net_ends <= 0 AND NOT asked")
        .withColumn("gap_us", unix_micros("event_time") - unix_micros("idle_since"))
        .groupBy(
            "start.agent", "after_event", col("start.event_type").alias("before_event")
        )
        .agg(
            count("*").alias("gaps"),
            expr("sum(gap_us) DIV 1000 AS total_ms"),
            expr("avg(gap_us) / 1000 AS avg_ms"),
            expr("max(gap_us) DIV 1000 AS max_ms"),
        )
    )


def cold_start_overhead(
    telemetry: Telemetry, cold_after: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Summarize daily turn overhead by start kind: first in session, overlapping, or warm/cold by idle time."""
    turns = with_running_measures(
        telemetry.turns.filter(has_turn_key()),
        keys=["session_id"],
        order=TURN_ORDER,
        busy_until=max_before("turn_end"),
    )
    idle_us = unix_micros("turn_start") - unix_micros("busy_until")
    start_kind = (
        when(idle_us.isNull(), "first")
        .when(idle_us < 0, "overlapping")
        .when(idle_us >= to_micros(cold_after), "cold")
        .otherwise("warm")
    )
    return turns.groupBy(
        utc_date("turn_start").alias("day"), start_kind.alias("start_kind")
    ).agg(
        count("*").alias("turns"),
        avg("turn_overhead_ms").alias("avg_overhead_ms"),
        F.max("turn_overhead_ms").alias("max_overhead_ms"),
        avg(when(idle_us >= 0, millis_between("busy_until", "turn_start"))).alias(
            "avg_idle_ms"
        ),
    )


def peak_concurrent_turns(events: DataFrame) -> DataFrame:
    """Count started, active and peak concurrent turns for each UTC hour.

    Uses a hierarchical sweep line over starts and ends: timestamps are aggregated into time buckets, then
    buckets into hours. Only one row per hour reaches the final, unpartitioned window.
    """
    time_bounds = F.min("event_time").alias("start"), F.max("event_time").alias("end")
    turns = events.filter(has_turn_key()).groupBy(*TURN).agg(*time_bounds)
    # End times are inclusive, so all starts at a timestamp are counted before any ends.
    deltas = (
        turns.selectExpr("stack(2, start, 1, 1, end, 0, -1) AS (at, started, change)")
        .groupBy("at")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
        .withColumns(
            {
                "hour": time_bucket("at", HOUR),
                "slice": time_bucket("at"),
                "rise": col("started"),
            }
        )
    )
    hourly_deltas = _roll_up_spans(
        _roll_up_spans(deltas, ["hour", "slice"], "at"), ["hour"], "slice"
    )

    hour_window = Window.orderBy("hour")
    concurrency = hourly_deltas.withColumns(
        {
            "after": F.sum("change").over(hour_window),
            "next_hour": lead("hour").over(hour_window),
        }
    )
    return concurrency.selectExpr(
        "*", "explode(sequence(hour, IF(after > 0, next_hour - 1, hour))) AS shown"
    ).selectExpr(
        f"timestamp_micros(shown * {to_micros(HOUR)}) AS hour_start",
        "IF(shown = hour, started, 0) AS started_turns",
        "IF(shown = hour, after - change + started, after) AS active_turns",
        "IF(shown = hour, after - change + rise, after) AS peak_turns",
    )


def _roll_up_spans(
    spans: DataFrame, group_keys: list[str], order_col: str
) -> DataFrame:
    """Aggregate consecutive spans into total starts, net ``change`` and peak ``rise`` above initial concurrency."""
    initial_concurrency = F.sum("change").over(
        Window.partitionBy(*group_keys).orderBy(order_col)
    ) - col("change")
    return (
        spans.withColumn("rise", initial_concurrency + col("rise"))
        .groupBy(*group_keys)
        .agg(
            F.sum("started").alias("started"),
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
        )
    )
