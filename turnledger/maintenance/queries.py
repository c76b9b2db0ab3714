"""Entry points that run the maintenance jobs on the tables in a data folder.

Each run writes to a new folder under ``spark.checkpoint.dir``; call the underlying job directly to update
a fixed path incrementally.
"""

from pyspark.sql import DataFrame, SparkSession

from turnledger.maintenance import daily_layer, ingest, late_days, summaries, validation
from turnledger.sources.data_folder import DataFolder
from turnledger.sources.workspace import new_work_folder


def ingest_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exported JSON lines into the typed event log and quarantine the invalid ones."""
    lines = DataFolder(spark, data_dir).lines
    return ingest.ingest_event_lines(spark, lines, new_work_folder(spark, "ingest"))


def flatten_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log with its JSON documents flattened into typed columns."""
    return daily_layer.flatten_event_log(DataFolder(spark, data_dir).events)


def validate_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of rows that break the views or silently distort their results."""
    stored_log = spark.read.parquet(DataFolder(spark, data_dir).path("agent_events"))
    return validation.validate_event_log(
        stored_log, new_work_folder(spark, "validation")
    )


def materialize_daily_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened event log with costs, partitioned by date, and return the daily totals."""
    data = DataFolder(spark, data_dir)
    path = new_work_folder(spark, "daily_layer")
    daily_layer.materialize_daily_layer(data.events, data.pricing, path)
    return daily_layer.summarize_daily_layer(daily_layer.read_daily_layer(spark, path))


def refresh_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily metrics and recompute the days affected by new and late-arriving feed events."""
    data = DataFolder(spark, data_dir)
    path = new_work_folder(spark, "daily_figures")
    return late_days.refresh_late_days(data.events, data.deliveries, data.pricing, path)


def merge_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session summary and upsert the sessions affected by the feed."""
    data = DataFolder(spark, data_dir)
    path = new_work_folder(spark, "session_summary")
    return summaries.merge_session_summary(
        data.events, data.deliveries, data.pricing, path
    )


def merge_turn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the turn summary, then upsert and renumber the turns affected by the feed."""
    data = DataFolder(spark, data_dir)
    path = new_work_folder(spark, "turn_summary")
    return summaries.merge_turn_summary(
        data.events, data.deliveries, data.pricing, path
    )
