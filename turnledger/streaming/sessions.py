"""Streaming jobs for session summaries and activity bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from turnledger.functions.clock import to_micros, shift_timestamp, time_bucket
from turnledger.functions.events import (
    TURN,
    USER_MESSAGE,
    has_turn_key,
    is_error,
    is_type,
)
from turnledger.operators.event_rows import with_usage
from turnledger.operators.frames import union_by_name
from turnledger.operators.joins import broadcast_if_small, null_safe_semi_join
from turnledger.sources.workspace import checkpoint_dataframe
from turnledger.streaming.runner import StreamingJob, deduplicate_stream


def start_live_sessions(stream: StreamingJob, pricing: DataFrame) -> StreamingQuery:
    """Maintain each session's time range, turns, errors, cost and latest event type, with no inactivity timeout."""
    events = stream.read().filter("session_id IS NOT NULL")
    turns = deduplicate_stream(events.filter(has_turn_key()).select(*TURN))
    sessions = (
        union_by_name(with_usage(events, pricing), turns)
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("last_seen"),
            count("event_time").alias("events"),
            count("is_new").alias("turns"),
            count_if(is_error()).alias("errors"),
            F.sum("total_tokens").alias("total_tokens"),
            F.sum("cost_usd").alias("cost_usd"),
            expr("max(struct(event_time, event_type)).event_type AS last_event_type"),
        )
    )
    return stream.start_upserts(sessions, ["session_id"])


def start_activity_bursts(
    stream: StreamingJob, max_gap: timedelta = timedelta(minutes=30)
) -> StreamingQuery:
    """Incrementally split sessions into bursts at inactivity gaps longer than ``max_gap``.

    The target table holds the state. Each batch is pre-aggregated to one span per session and time bucket
    of width ``max_gap``, so no gap within a span can exceed the limit. The spans are then merged with those
    sessions' existing bursts near the batch's time range. Regardless of its event volume, a session
    contributes at most two rows per bucket to the merge.
    """
    table = stream.table(["session_id", "burst_start"], sort_by=["burst_end"])

    def merge_batch(batch_id: str, events: DataFrame) -> None:
        if table.has_applied(batch_id):
            return
        spans = events.groupBy(
            "session_id", time_bucket("event_time", max_gap).alias("period")
        ).agg(
            F.min("event_time").alias("burst_start"),
            F.max("event_time").alias("burst_end"),
            count("*").alias("events"),
            count_if(is_type(USER_MESSAGE)).alias("questions"),
            count_if(is_error()).alias("errors"),
        )
        if table.is_new:
            table.upsert(batch_id, _merge_session_spans(spans, max_gap))
        else:
            spans = checkpoint_dataframe(spans)
            start_us, end_us = spans.selectExpr(
                "unix_micros(min(burst_start))", "unix_micros(max(burst_end))"
            ).first()
            candidates = table.read().filter(
                (
                    col("burst_end")
                    >= timestamp_micros(lit(start_us).cast("long") - to_micros(max_gap))
                )
                & (
                    col("burst_start")
                    <= timestamp_micros(lit(end_us).cast("long") + to_micros(max_gap))
                )
            )
            existing = checkpoint_dataframe(
                null_safe_semi_join(
                    candidates, broadcast_if_small(spans.select("session_id"))
                )
            )
            table.upsert(
                batch_id,
                _merge_session_spans(union_by_name(existing, spans), max_gap),
                replacing=existing,
            )

    session_events = stream.read().filter("session_id IS NOT NULL")
    return stream.start_batches(
        session_events.select("session_id", "event_time", "event_type", "status"),
        merge_batch,
    )


def _merge_session_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each session's spans that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy("session_id").orderBy("burst_start")
    merge_cutoff = F.max(shift_timestamp("burst_end", max_gap)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_pause", col("burst_start") > merge_cutoff)
        .withColumn("burst", count_if("after_pause").over(window))
        .groupBy("session_id", "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            *(
                F.sum(metric).alias(metric)
                for metric in ("events", "questions", "errors")
            ),
        )
        .drop("burst")
    )
