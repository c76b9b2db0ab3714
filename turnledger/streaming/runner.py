"""Source, sink and checkpoint management for streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from turnledger.session import unless_configured
from turnledger.sources import files, schemas
from turnledger.sources.batch_tables import KeyedTable
from turnledger.sources.workspace import is_local_mode, unique_name

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()
_UNBOUNDED_DURATION = "365000d"


class StreamMismatchError(ValueError):
    """Raised when a stream's target and checkpoint do not match, as resuming would skip or lose batches."""


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job's Parquet source, target and checkpoint directory (``progress``).

    Restarting with the same three paths resumes the job; a checkpoint is only valid for its own target.
    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the job processes all available
    input and stops.
    """

    spark: SparkSession
    source: str
    target: str
    progress: str
    every: str | None = None
    max_files_per_batch: int = 10_000

    def read(self, schema: Mapping[str, str] = schemas.EVENTS) -> DataFrame:
        source = self.source
        if files.is_file(self.spark, source):
            # The streaming file source requires a directory or glob, so express a single file as a glob.
            parent_dir, _, file_name = files.qualify_path(
                self.spark, source
            ).rpartition("/")
            source = f"{parent_dir}/{{{file_name}}}"
        # By default Spark ignores files more than a week older than the newest, which would skip backfills.
        reader = self.spark.readStream.schema(schemas.to_ddl(schema)).option(
            "maxFileAge", _UNBOUNDED_DURATION
        )
        df = (
            reader.option("maxFilesPerTrigger", self.max_files_per_batch)
            .parquet(source)
            .select(*schema)
        )
        # A file with mismatched columns is read as nulls. Fail the query rather than count those rows.
        return df.withColumn(
            "event_time",
            expr("nvl(event_time, raise_error('A source row has no event_time'))"),
        )

    def table(self, keys: Sequence[str], sort_by: Sequence[str] = ()) -> KeyedTable:
        """Return the target as a table that supports upserts on ``keys``."""
        return KeyedTable(self.spark, self.target, keys, sort_by=sort_by)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        self._pair_target_with_progress()
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        settings = dict(_STATE_SETTINGS)
        if is_local_mode(self.spark):
            # Each shuffle partition has its own state store, and Spark's default of 200 is meant for a cluster.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        # A streaming query retains the configuration it started with.
        with _START_LOCK, unless_configured(self.spark, settings):
            return (
                writer.option("checkpointLocation", self.progress)
                .trigger(**trigger)
                .start()
            )

    def start_batches(
        self, df: DataFrame, process_batch: Callable[[str, DataFrame], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch's ID and new or updated rows; interrupted batches are replayed."""
        writer = df.writeStream.outputMode("update")
        return self.start(
            writer.foreachBatch(
                lambda batch_df, batch_id: process_batch(str(batch_id), batch_df)
            )
        )

    def start_upserts(
        self, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Sync the target with a streaming aggregation by upserting the groups updated in each batch."""
        table = self.table(keys)

        def upsert_batch(batch_id: str, batch_df: DataFrame) -> None:
            if table.has_applied(batch_id):
                # The batch is already committed, but the state store only advances if its rows are evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_id, batch_df)

        return self.start_batches(aggregated_df, upsert_batch)

    def _pair_target_with_progress(self) -> None:
        """Write the same marker to the target and checkpoint on first start, and verify they match on restart."""
        marker_dirs = [f"{path}/_stream" for path in (self.target, self.progress)]
        target_markers, checkpoint_markers = (
            files.list_names(self.spark, marker_dir) for marker_dir in marker_dirs
        )
        if target_markers != checkpoint_markers:
            raise StreamMismatchError(
                f"{self.progress} is not the progress of {self.target}"
            )
        if not target_markers:
            marker_name = unique_name("stream")
            for marker_dir in marker_dirs:
                files.create_marker(self.spark, f"{marker_dir}/{marker_name}")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream and add an ``is_new`` flag for exact distinct counts.

    Streaming deduplication has no map-side aggregation, so a hot key would send all its rows to one task.
    Rows are first deduplicated per input partition to limit that skew.
    """
    partially_deduplicated = (
        df.withColumn("_source", spark_partition_id()).dropDuplicates().drop("_source")
    )
    return partially_deduplicated.dropDuplicates().withColumn("is_new", lit(True))
