"""Tool usage reports and potential savings from caching, parallel calls or smaller results."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    expr,
    when,
    zeroifnull,
)

from turnledger.functions.clock import millis_between, shift_timestamp, time_bucket
from turnledger.functions.events import (
    TOOL_COMPLETED,
    TOOL_ERROR,
    TOOL_STARTING,
    TURN,
    has_turn_key,
    is_error,
    is_type,
)
from turnledger.functions.json_fields import filter_not_null, with_fields
from turnledger.operators.event_rows import deduplicate_events
from turnledger.operators.frames import union_by_name
from turnledger.operators.joins import join_group_totals
from turnledger.operators.percentiles import summarize_distribution, value_counts
from turnledger.operators.running import (
    max_before,
    row_number,
    sum_before,
    with_running_measures,
)
from turnledger.sources.workspace import checkpoint_dataframe

TOOL_IN_TURN = (*TURN, "tool_name")


def tool_events(
    events: DataFrame, event_types: tuple[str, ...], *fields: str
) -> DataFrame:
    """Return events of the given types with a non-null ``tool_name``, extracting it and ``fields`` from JSON."""
    return filter_not_null(
        with_fields(events.filter(is_type(*event_types)), "tool_name", *fields),
        "tool_name",
    )


def tool_calls_paired(events: DataFrame) -> DataFrame:
    """Pair the n-th start of a tool in a turn with its n-th completion, dropping duplicate and unmatched events."""
    parsed = tool_events(
        events.filter(has_turn_key()),
        (TOOL_STARTING, TOOL_COMPLETED),
        "input_args",
        "total_ms",
    )
    call_events = parsed.withColumn(
        "input_args", when(is_type(TOOL_STARTING), col("input_args"))
    )
    partition_cols = [*TOOL_IN_TURN, "event_type"]
    order_cols = ["event_time", "input_args", "status", "total_ms"]
    deduplicated = deduplicate_events(call_events, *partition_cols, *order_cols)
    numbered = with_running_measures(
        deduplicated, partition_cols, order_cols, call_no=row_number()
    )
    is_start = is_type(TOOL_STARTING)
    is_completion = is_type(TOOL_COMPLETED)
    return (
        numbered.groupBy(*TOOL_IN_TURN, "call_no")
        .agg(
            F.max(when(is_start, col("event_time"))).alias("started_at"),
            F.max(when(is_completion, col("event_time"))).alias("completed_at"),
            F.max("input_args").alias("input_args"),
            F.max(when(is_completion, col("status"))).alias("status"),
            F.max(when(is_completion, col("total_ms"))).alias("latency_ms"),
        )
        .dropna(subset=["started_at", "completed_at"])
    )


def tool_cache_savings(
    events: DataFrame, lifetime: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Estimate the calls and latency saved per tool by a result cache shared across sessions.

    To avoid comparing calls pairwise, time is bucketed by the cache TTL (``lifetime``). A call is a hit if the
    first success in its bucket completed before it started, or the previous bucket's last success has not expired.
    """
    paired = tool_calls_paired(events).filter("input_args IS NOT NULL")
    calls = checkpoint_dataframe(paired.drop(*TURN, "call_no"))
    join_keys = ["tool_name", "input_args", "period"]

    successes = calls.filter("status = 'OK'").withColumn(
        "period", time_bucket("completed_at", lifetime)
    )
    cache_entries = (
        union_by_name(
            successes.selectExpr(*join_keys, "completed_at AS stored_at"),
            successes.selectExpr(
                *join_keys[:-1], "period + 1 AS period", "completed_at AS carried_from"
            ),
        )
        .groupBy(*join_keys)
        .agg(
            F.min("stored_at").alias("stored_at"),
            F.max("carried_from").alias("carried_from"),
        )
    )
    is_hit = (col("stored_at") < col("started_at")) | (
        col("started_at") <= shift_timestamp("carried_from", lifetime)
    )
    return (
        join_group_totals(
            calls.withColumn("period", time_bucket("started_at", lifetime)),
            cache_entries,
            join_keys,
            "left",
        )
        .groupBy("tool_name")
        .agg(
            count("*").alias("calls"),
            countDistinct("input_args").alias("distinct_inputs"),
            count_if(is_hit).alias("avoidable_calls"),
            zeroifnull(F.sum("latency_ms")).alias("total_ms"),
            zeroifnull(F.sum(when(is_hit, col("latency_ms")))).alias("avoidable_ms"),
        )
    )


def tool_parallelism(events: DataFrame) -> DataFrame:
    """Compute wall-clock tool time and the savings from full parallelism for turns with multiple tool calls."""
    timed = filter_not_null(
        with_fields(
            events.filter(is_type(TOOL_COMPLETED) & has_turn_key()), "total_ms"
        ),
        "total_ms",
    )
    # The log records each call's end time and duration, so sweep the intervals in reverse time order.
    intervals = deduplicate_events(
        timed.filter("total_ms > 0"), *TURN, "event_time", "total_ms"
    ).selectExpr(
        "*",
        "-unix_micros(event_time) AS near",
        "near + CAST(total_ms AS DECIMAL(19)) * 1000 AS far",
    )
    with_coverage = with_running_measures(
        intervals, TURN, ["near"], covered=max_before("far")
    )
    return (
        with_coverage.groupBy(*TURN)
        .agg(
            count("*").alias("tool_calls"),
            F.sum("total_ms").alias("summed_ms"),
            F.max("total_ms").alias("longest_ms"),
            expr(
                "sum(greatest(0, far - greatest(near, covered))) DIV 1000 AS waited_ms"
            ),
        )
        .filter("tool_calls > 1")
        .withColumn("possible_saving_ms", expr("waited_ms - longest_ms"))
    )


def tool_retry_recovery(events: DataFrame) -> DataFrame:
    """Summarize each tool's failures, failure streaks within a turn, and time to a successful retry.

    When attempts share a timestamp, failures are ordered first.
    """
    outcomes = tool_events(
        events.filter(has_turn_key()), (TOOL_COMPLETED, TOOL_ERROR)
    ).withColumn("ok", ~is_error())
    attempts = deduplicate_events(
        outcomes, *TOOL_IN_TURN, "event_time", "ok"
    ).withColumn("success", expr("int(ok)"))
    # Gaps and islands: the count of prior successes identifies a failure streak and the success that ends it.
    numbered = with_running_measures(
        attempts, TOOL_IN_TURN, ["event_time", "ok"], run=sum_before("success")
    )
    streaks = numbered.groupBy(*TOOL_IN_TURN, "run").agg(
        expr("count(*) AS attempts"),
        expr("count_if(NOT ok) AS failures"),
        expr("min(event_time) FILTER (WHERE NOT ok) AS failed_at"),
        expr("max(event_time) FILTER (WHERE ok) AS succeeded_at"),
    )
    recovery_ms = millis_between("failed_at", "succeeded_at")
    return streaks.groupBy("tool_name").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        count("failed_at").alias("streaks"),
        count(recovery_ms).alias("recovered_streaks"),
        F.max("failures").alias("longest_streak"),
        avg(recovery_ms).alias("avg_recovery_ms"),
    )


def tool_payload_percentiles(events: DataFrame) -> DataFrame:
    """Summarize each tool's result size in bytes of compact JSON. Large results inflate the context of later calls."""
    results = with_fields(
        events.filter(is_type(TOOL_COMPLETED)), "tool_name", "output_result"
    )
    sizes = results.selectExpr(
        "tool_name", "bigint(octet_length(output_result)) AS bytes"
    )
    counts = value_counts(
        filter_not_null(sizes, "tool_name", "bytes"), ["tool_name"], "bytes"
    )
    return summarize_distribution(
        counts, ["tool_name"], p50_bytes=50, p95_bytes=95
    ).withColumnsRenamed({"count": "results", "sum": "total_bytes", "max": "max_bytes"})


def frequent_tool_inputs(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return cache candidates: tool inputs that account for at least ``min_share`` of all starts.

    The counts are exact. Repeated inputs are partially aggregated before the shuffle, and the total is
    derived from the same counts, so the log is parsed only once.
    """
    starts = with_fields(
        events.filter(is_type(TOOL_STARTING)), "tool_name", "input_args"
    )
    counts = (
        filter_not_null(starts, "tool_name", "input_args")
        .groupBy("tool_name", "input_args")
        .agg(count("*").alias("estimated_starts"))
    )
    with_total = counts.withColumn(
        "total_starts", counts.agg(F.sum("estimated_starts")).scalar()
    )
    return with_total.filter(expr("estimated_starts / total_starts") >= min_share)
