"""Split the event log and the message feed into batches for incremental summary updates."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turnledger.functions.clock import in_utc_date_range, utc_date
from turnledger.sources import files, schemas
from turnledger.sources.batch_tables import AppliedBatches
from turnledger.sources.workspace import materialize_to_workspace, written

FIRST_BATCH = "log"


def iter_event_batches(
    events: DataFrame, deliveries: DataFrame, path: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield named event batches: the log, then new feed messages by UTC publish date, oldest first.

    A batch's message ids are recorded under ``path/_messages`` before it is yielded, so each message belongs to
    exactly one batch, however late it arrives, and an incomplete day gets another batch in the next run.
    The messages are staged next to the ids only until the caller has applied the batch and requests the next.
    Every run yields the log again, and replays any batch left pending by an interrupted run.
    """
    spark = events.sparkSession
    recorded_batches = AppliedBatches(spark, f"{path}/_messages")

    yield FIRST_BATCH, events
    if recorded_batches.names:
        if files.exists(
            spark, replay_path := f"{recorded_batches.folders[-1]}/pending"
        ):
            yield recorded_batches.names[-1], spark.read.schema(
                schemas.to_ddl(schemas.EVENTS)
            ).parquet(replay_path)
        min_id, max_id = deliveries.selectExpr(
            "min(message_id)", "max(message_id)"
        ).first()
        seen_ids = spark.read.schema("message_id bigint").parquet(
            *(f"{folder}/ids" for folder in recorded_batches.folders)
        )
        seen_ids_in_range = seen_ids.filter(col("message_id").between(min_id, max_id))
        deliveries = materialize_to_workspace(
            deliveries.join(seen_ids_in_range, "message_id", "anti")
        )

    for (day,) in sorted(
        deliveries.select(utc_date("published_at")).distinct().collect()
    ):
        # Redeliveries are exact duplicates of the original message, so distinct() removes them.
        messages = (
            deliveries.filter(in_utc_date_range("published_at", day, day))
            .select(*schemas.DELIVERIES)
            .distinct()
        )
        with recorded_batches.adding(
            f"feed-{len(recorded_batches.names)}-of-{day}"
        ) as folder:
            pending = written(messages, f"{folder}/pending")
            pending.select("message_id").write.parquet(f"{folder}/ids")
        yield recorded_batches.names[-1], pending.select(*schemas.EVENTS)
        staging_path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/pending")
        staging_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            staging_path, True
        )
