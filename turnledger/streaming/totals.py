"""Streaming aggregations by day, hour and model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from turnledger.functions.clock import utc_date, utc_hour
from turnledger.functions.events import LLM_RESPONSE, USER_MESSAGE, is_error, is_type
from turnledger.functions.health import Thresholds
from turnledger.operators.event_rows import with_call_cost, with_fields_if, with_usage
from turnledger.operators.frames import union_by_name
from turnledger.streaming.runner import StreamingJob, deduplicate_stream


def start_daily_totals(stream: StreamingJob, pricing: DataFrame) -> StreamingQuery:
    """Aggregate active sessions, questions, tokens and cost by each event's UTC date."""
    events = stream.read().withColumn("day", utc_date("event_time"))
    sessions = deduplicate_stream(
        events.filter("session_id IS NOT NULL").select("day", "session_id")
    )
    daily_totals = (
        union_by_name(with_usage(events, pricing), sessions)
        .groupBy("day")
        .agg(
            count("is_new").alias("active_sessions"),
            count_if(is_type(USER_MESSAGE)).alias("questions"),
            F.sum("total_tokens").alias("total_tokens"),
            F.sum("prompt_tokens").alias("input_tokens"),
            F.sum("completion_tokens").alias("output_tokens"),
            F.sum("cost_usd").alias("cost_usd"),
        )
    )
    return stream.start_upserts(daily_totals, ["day"])


def start_rolling_model_cost(
    stream: StreamingJob, pricing: DataFrame, window_hours: int = 6
) -> StreamingQuery:
    """Aggregate calls, tokens and cost per model over sliding windows that start every hour on the hour."""
    windowed_totals = (
        with_call_cost(stream.read().filter(is_type(LLM_RESPONSE)), pricing)
        .groupBy(window("event_time", f"{window_hours} hours", "1 hour"), "model")
        .agg(
            count("*").alias("calls"),
            F.sum("total_tokens").alias("total_tokens"),
            F.sum("cost_usd").alias("cost_usd"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )
    return stream.start_upserts(windowed_totals, ["window_start", "model"])


def start_health_alerts(
    stream: StreamingJob, limits: Thresholds = Thresholds()
) -> StreamingQuery:
    """Upsert an alert for each hour in which an agent's error count or time to first token reaches a threshold.

    Neither the error count nor the maximum TTFT can decrease, so alerts are updated but never retracted.
    """
    errors = col("errors")
    max_ttft_ms = col("max_ttft_ms")
    level = when(
        (errors >= limits.errors_red) | (max_ttft_ms >= limits.ttft_red_ms), "red"
    ).when(max_ttft_ms >= limits.ttft_yellow_ms, "yellow")
    alerts = (
        with_fields_if(stream.read(), is_type(LLM_RESPONSE), "ttft_ms")
        .groupBy(utc_hour("event_time").alias("hour_start"), "agent")
        .agg(
            count("*").alias("events"),
            count_if(is_error()).alias("errors"),
            F.max("ttft_ms").alias("max_ttft_ms"),
        )
        .withColumn("level", level)
        .filter("level IS NOT NULL")
    )
    return stream.start_upserts(alerts, ["hour_start", "agent"])
