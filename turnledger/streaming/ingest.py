"""Exactly-once ingestion of an at-least-once message feed into an event table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from turnledger.functions.clock import millis_between, utc_date
from turnledger.sources import files, schemas
from turnledger.sources.workspace import checkpoint_dataframe
from turnledger.streaming.runner import StreamingJob

_TARGET_SCHEMA = {
    **schemas.DELIVERIES,
    "event_date": "date",
    "lag_ms": "bigint",
    "late": "boolean",
}


def start_ingest_deliveries(
    stream: StreamingJob, late_after: timedelta = timedelta(hours=1)
) -> StreamingQuery:
    """Append deduplicated messages to a table partitioned by ``event_date``, flagging those published late.

    Each batch is deduplicated against the target table, so no state store is needed however far apart
    redeliveries are. Retries are idempotent: a replayed batch appends only the message IDs not yet written.
    """

    def append_batch(_: str, batch_df: DataFrame) -> None:
        messages = _filter_new_messages(stream, batch_df.distinct())
        files.append_load(
            files.repartition_by_day(messages, ["message_id"]),
            stream.target,
            "event_date",
        )

    deliveries = (
        stream.read(schemas.DELIVERIES)
        .withColumns(
            {
                "event_date": utc_date("event_time"),
                "lag_ms": millis_between("event_time", "published_at"),
            }
        )
        .withColumn("late", col("lag_ms") > late_after // timedelta(milliseconds=1))
    )
    return stream.start_batches(deliveries, append_batch)


def read_ingested_deliveries(spark: SparkSession, target: str) -> DataFrame:
    return files.read_stored(spark, target, schemas.to_ddl(_TARGET_SCHEMA)).select(
        *_TARGET_SCHEMA
    )


def _filter_new_messages(stream: StreamingJob, messages: DataFrame) -> DataFrame:
    """Return the messages that are not already in the target table.

    Duplicates match on every column, so only the batch's date partitions and ID range are scanned.
    """
    partitions_by_date = files.list_date_partitions(stream.spark, stream.target)
    if not partitions_by_date:
        return messages
    messages = checkpoint_dataframe(messages)
    batch_stats = messages.agg(
        expr("collect_set(string(event_date))"),
        F.min("message_id"),
        F.max("message_id"),
    )
    batch_dates, min_id, max_id = batch_stats.first()
    paths = [
        partitions_by_date[date] for date in batch_dates if date in partitions_by_date
    ]
    if not paths:
        return messages
    existing_ids = (
        stream.spark.read.option("basePath", stream.target)
        .schema("message_id bigint")
        .parquet(*paths)
    )
    return messages.join(
        existing_ids.filter(col("message_id").between(min_id, max_id)),
        "message_id",
        "anti",
    )
