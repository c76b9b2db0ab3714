"""Turn-level streaming jobs for tool calls, latest responses and unanswered turns."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from turnledger.analysis.tools import tool_events
from turnledger.functions.clock import MINUTE, shift_timestamp, time_bucket
from turnledger.functions.events import (
    LLM_RESPONSE,
    TOOL_COMPLETED,
    TOOL_STARTING,
    TURN,
    USER_MESSAGE,
    has_turn_key,
    is_type,
)
from turnledger.functions.json_fields import with_fields
from turnledger.operators.frames import create_small_dataframe, union_by_name
from turnledger.operators.joins import broadcast_if_small, null_safe_semi_join
from turnledger.operators.running import sum_before, with_running_measures
from turnledger.operators.tiled_join import tiled_join
from turnledger.plans.views import FINAL_ANSWER_SQL
from turnledger.sources.batch_tables import BatchLog, BucketedLog, read_keyed_table
from turnledger.sources.workspace import checkpoint_dataframe
from turnledger.streaming.runner import StreamingJob

_TOOL_PAIRS_SCHEMA = {
    "session_id": "string",
    "invocation_id": "string",
    "agent": "string",
    "tool_name": "string",
    "started_at": "timestamp",
    "completed_at": "timestamp",
    "status": "string",
    "latency_ms": "bigint",
}
_TOOL_JOIN_KEYS = ("invocation_id", "tool_name", "period")
_TURN_EVENT_COLUMNS = (*TURN, "event_type", "event_time")


def start_tool_usage(
    stream: StreamingJob, max_wait: timedelta = timedelta(minutes=10)
) -> StreamingQuery:
    """Join each tool start to every completion of the same tool and invocation that follows within ``max_wait``.

    Matched pairs are appended to the target. Either side may arrive first, so both are stored under ``_steps``,
    keyed by the time bucket in which they can match. Each batch reads only the buckets it touches. Unlike
    stream-stream join state, whose partitioning is fixed by key, these rows can be repartitioned in every
    batch, which spreads the skewed join for a looping tool across many tasks.
    """
    table = BatchLog(stream.spark, stream.target)
    step_log = BucketedLog(stream.spark, f"{stream.target}/_steps", ["period"])

    def join_batch(batch_id: str, events: DataFrame) -> None:
        if batch_id in table.names:
            return
        step_id = struct(
            lit(batch_id).alias("batch"), monotonically_increasing_id().alias("row")
        )
        new_steps = step_log.append(
            batch_id,
            _bucket_tool_events(events, max_wait).withColumn("step_id", step_id),
        )
        candidate_steps = step_log.with_keys_of(
            checkpoint_dataframe(new_steps.select("period").distinct())
        )
        table.append(
            batch_id,
            _join_new_pairs(
                candidate_steps, col("step_id.batch") == batch_id, max_wait
            ),
        )

    return stream.start_batches(stream.read(), join_batch)


def read_tool_usage(spark: SparkSession, target: str) -> DataFrame:
    table = BatchLog(spark, target)
    return (
        table.read().select(*_TOOL_PAIRS_SCHEMA)
        if table.names
        else create_small_dataframe(spark, [], _TOOL_PAIRS_SCHEMA)
    )


def _bucket_tool_events(events: DataFrame, max_wait: timedelta) -> DataFrame:
    """Assign each completion to its time bucket, and each start to the one or two its join window overlaps."""
    bucket_size = max(4 * max_wait, MINUTE)
    end_time = when(
        is_type(TOOL_STARTING), shift_timestamp("event_time", max_wait)
    ).otherwise(col("event_time"))
    return (
        tool_events(
            events.filter("invocation_id IS NOT NULL"),
            (TOOL_STARTING, TOOL_COMPLETED),
            "total_ms",
        )
        .withColumn("until", end_time)
        .withColumn(
            "period",
            explode(
                sequence(
                    time_bucket("event_time", bucket_size),
                    time_bucket("until", bucket_size),
                )
            ),
        )
        .select(
            *_TOOL_JOIN_KEYS,
            "event_type",
            "event_time",
            "session_id",
            "agent",
            "status",
            "total_ms",
        )
    )


def _join_new_pairs(steps: DataFrame, is_new: Column, max_wait: timedelta) -> DataFrame:
    """Join new starts to all completions, and existing starts to new completions."""
    starts = steps.filter(is_type(TOOL_STARTING)).withColumn("new_start", is_new)
    new_start_flags = when(is_new, lit([True, False])).otherwise(lit([True]))
    completions = steps.filter(is_type(TOOL_COMPLETED)).withColumn(
        "new_start", explode(new_start_flags)
    )
    join_keys = [*_TOOL_JOIN_KEYS, "new_start"]
    pairs = tiled_join(
        starts.selectExpr(
            *join_keys, "step_id", "event_time AS started_at", "session_id", "agent"
        ),
        completions.selectExpr(
            *join_keys,
            "step_id",
            "event_time AS completed_at",
            "status",
            "total_ms AS latency_ms",
        ),
        join_keys,
        "step_id",
    )
    within_max_wait = col("completed_at").between(
        col("started_at"), shift_timestamp("started_at", max_wait)
    )
    return pairs.filter(within_max_wait).select(*_TOOL_PAIRS_SCHEMA)


def start_final_answers(stream: StreamingJob) -> StreamingQuery:
    """Upsert each turn's latest agent response by event time for the transcript."""
    answers = (
        with_fields(stream.read().filter(is_type(LLM_RESPONSE)), "answer_text")
        .groupBy(*TURN)
        .agg(expr(FINAL_ANSWER_SQL).alias("answer"))
        .select(*TURN, "answer.event_time", "answer.user_id", "answer.message")
    )
    return stream.start_upserts(answers, TURN)


def start_unanswered_turns(
    stream: StreamingJob, patience: timedelta = timedelta(seconds=10)
) -> StreamingQuery:
    """Track turns whose question received no model response within the ``patience`` timeout.

    A turn's ``state`` is ``waiting`` until the stream's maximum event time passes the deadline, then ``never``
    (no response) or ``slow`` (response after the deadline). Late-arriving events can supply an earlier
    question or the missing response, so the timestamps of both are stored under ``_marks``. Each batch
    re-evaluates its own turns and all waiting turns, and retracts any that were answered in time.
    """
    table = stream.table(TURN, sort_by=["state"])
    event_log = BucketedLog(stream.spark, f"{stream.target}/_marks", TURN)

    def upsert_batch(batch_id: str, events: DataFrame) -> None:
        if table.has_applied(batch_id):
            return
        messages = events.filter(has_turn_key() & is_type(USER_MESSAGE, LLM_RESPONSE))
        batch_max_time = events.agg(F.max("event_time").alias("event_time"))
        # The max event time rows have a null turn key, which is looked up like any other key.
        turn_events = event_log.append(
            batch_id, union_by_name(messages.distinct(), batch_max_time)
        )
        existing = None
        if not table.is_new:
            waiting_turns = table.read().filter("state = 'waiting'")
            affected_keys = checkpoint_dataframe(
                union_by_name(waiting_turns, turn_events).select(*TURN).distinct()
            )
            turn_events = event_log.with_keys_of(affected_keys)
            existing = null_safe_semi_join(
                table.read(), broadcast_if_small(affected_keys)
            )
        max_event_time = turn_events.agg(F.max("event_time")).scalar()

        deadline = shift_timestamp("asked_at", patience)
        answered_at = col("first_response_at")
        state = (
            when(deadline >= max_event_time, "waiting")
            .when(answered_at.isNull(), "never")
            .otherwise("slow")
        )
        unanswered_turns = _get_first_responses(turn_events).filter(
            answered_at.isNull() | (answered_at > deadline)
        )
        table.upsert(
            batch_id, unanswered_turns.withColumn("state", state), replacing=existing
        )

    return stream.start_batches(
        stream.read().select(*_TURN_EVENT_COLUMNS), upsert_batch
    )


def read_unanswered_turns(spark: SparkSession, target: str) -> DataFrame:
    """Return the stored turns whose response deadline has passed."""
    return read_keyed_table(spark, target).filter("state <> 'waiting'")


def _get_first_responses(turn_events: DataFrame) -> DataFrame:
    """Return the timestamps of each turn's first question and the first response at or after it."""
    messages = turn_events.filter(has_turn_key()).withColumns(
        {
            "is_response": is_type(LLM_RESPONSE),
            "questions": is_type(USER_MESSAGE).cast("int"),
        }
    )
    order_by = ["event_time", "is_response"]
    return (
        with_running_measures(
            messages, TURN, order_by, asked_before=sum_before("questions")
        )
        .groupBy(*TURN)
        .agg(
            expr("min(event_time) FILTER (WHERE NOT is_response) AS asked_at"),
            expr(
                "min(event_time) FILTER (WHERE is_response AND asked_before > 0) AS first_response_at"
            ),
        )
        .filter("asked_at IS NOT NULL")
    )
