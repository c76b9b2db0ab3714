"""Queries that run each streaming job on a data folder until all available input is processed.

Each run writes to a new directory under ``spark.checkpoint.dir`` and returns the final table. To update
a fixed target incrementally, start the job with your own ``StreamingJob``.
"""

from pyspark.sql import DataFrame, SparkSession

from turnledger.sources.batch_tables import read_keyed_table
from turnledger.sources.data_folder import DataFolder
from turnledger.sources.workspace import new_work_folder
from turnledger.streaming import ingest, sessions, totals, turns
from turnledger.streaming.runner import StreamingJob


def _stream(
    spark: SparkSession, data_dir: str, table: str = "agent_events"
) -> StreamingJob:
    work_dir = new_work_folder(spark, "stream")
    return StreamingJob(
        spark,
        DataFolder(spark, data_dir).path(table),
        f"{work_dir}/table",
        f"{work_dir}/progress",
    )


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the message feed to an event table exactly once, flagging late events."""
    stream = _stream(spark, data_dir, "event_deliveries")
    ingest.start_ingest_deliveries(stream).awaitTermination()
    return ingest.read_ingested_deliveries(spark, stream.target)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, questions, tokens and cost by day."""
    stream = _stream(spark, data_dir)
    totals.start_daily_totals(
        stream, DataFolder(spark, data_dir).pricing
    ).awaitTermination()
    return read_keyed_table(spark, stream.target)


def stream_rolling_model_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tokens and cost per model over six-hour windows that slide hourly."""
    stream = _stream(spark, data_dir)
    totals.start_rolling_model_cost(
        stream, DataFolder(spark, data_dir).pricing
    ).awaitTermination()
    return read_keyed_table(spark, stream.target)


def stream_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise hourly alerts for agents with errors or a high time to first token."""
    stream = _stream(spark, data_dir)
    totals.start_health_alerts(stream).awaitTermination()
    return read_keyed_table(spark, stream.target)


def stream_live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of sessions with their time range, turns, errors, cost and latest event type."""
    stream = _stream(spark, data_dir)
    sessions.start_live_sessions(
        stream, DataFolder(spark, data_dir).pricing
    ).awaitTermination()
    return read_keyed_table(spark, stream.target)


def stream_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into activity bursts at inactivity gaps longer than thirty minutes."""
    stream = _stream(spark, data_dir)
    sessions.start_activity_bursts(stream).awaitTermination()
    return read_keyed_table(spark, stream.target)


def stream_tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tool starts to the completions that follow within ten minutes."""
    stream = _stream(spark, data_dir)
    turns.start_tool_usage(stream).awaitTermination()
    return turns.read_tool_usage(spark, stream.target)


def stream_final_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each turn's latest response for the live transcript."""
    stream = _stream(spark, data_dir)
    turns.start_final_answers(stream).awaitTermination()
    return read_keyed_table(spark, stream.target)


def stream_unanswered_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect turns in which the user got no model response within ten seconds."""
    stream = _stream(spark, data_dir)
    turns.start_unanswered_turns(stream).awaitTermination()
    return turns.read_unanswered_turns(spark, stream.target)
