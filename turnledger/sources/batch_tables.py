"""Parquet tables updated in batches, supporting a single writer and concurrent readers.

Each batch is written to a new folder and committed by creating an empty marker file under ``_applied``.
Readers therefore never see a partial batch, and an interrupted job can resume from the markers.
Files are never overwritten or deleted; ``superseded`` lists the folders that a retention job may remove.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod
from pyspark.sql.types import StructType

from turnledger.operators.frames import create_small_dataframe, union_by_name
from turnledger.operators.joins import (
    broadcast_if_small,
    null_safe_semi_join,
    null_safe_anti_join,
)
from turnledger.operators.ranking import in_order, with_position
from turnledger.sources import files, schemas
from turnledger.sources.workspace import unique_name

_SNAPSHOT_MARKER = "full-copy"


class AppliedBatches:
    """Commit log that tracks the ``names`` and ``folders`` of the batches under a path, oldest first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.names: list[str] = []
        self.folders: list[str] = []
        for marker in files.list_names(spark, f"{path}/_applied"):
            _, attempt, name = marker.split(".", 2)
            self._record(name, attempt)

    @contextmanager
    def adding(self, name: str) -> Iterator[str]:
        """Yield a new output folder and commit it as the next batch if the block exits without an error."""
        attempt = unique_name("try")
        yield self._next_folder(attempt)
        files.create_marker(
            self.spark, f"{self.path}/_applied/{len(self.names):010d}.{attempt}.{name}"
        )
        self._record(name, attempt)

    def note(self, name: str) -> None:
        """Commit a batch with no data files."""
        with self.adding(name):
            pass

    def _next_folder(self, attempt: str) -> str:
        return f"{self.path}/batch={len(self.names)}/attempt={attempt}"

    def _record(self, name: str, attempt: str) -> None:
        self.folders.append(self._next_folder(attempt))
        self.names.append(name)


class BatchLog(AppliedBatches):
    """An append-only table."""

    _schema: StructType | None = None

    def append(self, name: str, df: DataFrame) -> int:
        """Append a batch unless one with that name is already committed, and return its index."""
        if name not in self.names:
            with self.adding(name) as folder:
                df.write.parquet(folder)
        self._schema = df.schema
        return self.names.index(name)

    def read(self, batch_indices: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch index in the ``batch`` column."""
        folders = (
            self.folders
            if batch_indices is None
            else [self.folders[index] for index in batch_indices]
        )
        if not folders:
            raise FileNotFoundError(f"No batch has been applied to {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*folders).drop("attempt")


class DatePartitionedTable(AppliedBatches):
    """A table partitioned by ``event_date``, where each batch replaces the partitions it contains."""

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        super().__init__(spark, path)
        self._columns = columns

    def replace_days(
        self,
        name: str,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        run: Sequence[date | None] = (),
    ) -> None:
        """Replace the partitions in ``df`` and all existing ones in the date range ``run`` (may be open-ended)."""
        with self.adding(name) as folder:
            partitioned_df = files.repartition_by_day(
                df.select(*self._columns), sort_by
            )
            partitioned_df.write.partitionBy("event_date").parquet(folder)
            for day in self._current(*run) if run else ():
                files.create_marker(self.spark, f"{folder}/event_date={day}/_replaced")

    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read an inclusive date range (all dates by default) without listing the files in other partitions."""
        return self._read(list(self._current(start_date, end_date).values()))

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for the given dates."""
        current_partitions = self._current(None, None)
        return self._read(
            [
                current_partitions[day]
                for day in map(str, days)
                if day in current_partitions
            ]
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], self._columns)
        reader = self.spark.read.option("basePath", self.path).schema(
            schemas.to_ddl(self._columns)
        )
        return reader.parquet(*folders).select(*self._columns)

    def superseded(self) -> list[str]:
        all_partitions = self._day_folders()
        current_partitions = dict(all_partitions)
        return [
            folder
            for day, folder in all_partitions
            if folder != current_partitions[day]
        ]

    def _current(
        self, start_date: date | None, end_date: date | None
    ) -> dict[str, str]:
        partitions = self._day_folders()
        return {
            day: folder
            for day, folder in partitions
            if str(start_date or day) <= day <= str(end_date or day)
        }

    def _day_folders(self) -> list[tuple[str, str]]:
        return [
            entry
            for folder in self.folders
            for entry in files.list_date_partitions(self.spark, folder).items()
        ]


class BucketedLog:
    """An append-only table optimized for key lookups.

    Rows are sorted by a hash bucket of their key, so looking up a few keys skips unrelated Parquet pages.
    The log is compacted into one sorted batch every ``compact_every`` batches to limit the files opened per read.
    """

    _BUCKETS = 4096

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 32,
    ):
        self._log = BatchLog(spark, path)
        self._keys = keys
        self._compact_every = compact_every
        self._bucket = pmod(F.hash(*keys), lit(self._BUCKETS))

    @property
    def is_new(self) -> bool:
        return not self._log.names

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        batch_index = self._log.append(
            name, df.withColumn("bucket", self._bucket).sortWithinPartitions("bucket")
        )
        if len(_indices_since_snapshot(self._log.names)) > self._compact_every:
            self._log.append(
                f"{_SNAPSHOT_MARKER}-{name}", in_order(self.read(), "bucket")
            )
        return self._log.read([batch_index])

    def read(self) -> DataFrame:
        return self._log.read(_indices_since_snapshot(self._log.names)).drop("batch")

    def with_keys_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return all rows whose key appears in ``lookup_df``, which is evaluated more than once."""
        buckets = ", ".join(
            str(bucket)
            for (bucket,) in lookup_df.select(self._bucket).distinct().collect()
        )
        candidates_df = self.read().filter(f"bucket IN ({buckets or 'NULL'})")
        return null_safe_semi_join(
            candidates_df, broadcast_if_small(lookup_df.select(*self._keys))
        )


def _indices_since_snapshot(names: Sequence[str]) -> range:
    snapshot_indices = (
        index for index, name in enumerate(names) if name.startswith(_SNAPSHOT_MARKER)
    )
    return range(max(snapshot_indices, default=0), len(names))


class KeyedTable:
    """A table with one row per key that supports upserts. Key matching is null-safe.

    Each batch writes only its changes, and ``read`` merges them onto the latest snapshot (merge-on-read). A new
    snapshot is written every ``compact_every`` batches to limit read cost. All files are sorted
    by ``sort_by``, so filters on those columns skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 32,
        sort_by: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._log = BatchLog(spark, path)
        self._compact_every = compact_every
        self._sort_by = sort_by

    @property
    def is_new(self) -> bool:
        return not self._log.names

    def has_applied(self, name: str) -> bool:
        return name in self._log.names

    def upsert(
        self, name: str, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert a batch idempotently. Keys in ``replacing`` are deleted unless they also appear in ``df``."""
        changes_df = self._present(df)
        if replacing is not None:
            changes_df = union_by_name(
                changes_df, replacing.select(*self.keys, lit(True).alias("_removed"))
            )
        self._log.append(
            name,
            (
                changes_df.sortWithinPartitions(*self._sort_by)
                if self._sort_by
                else changes_df
            ),
        )
        if len(self._batches_in_force()) > self._compact_every:
            snapshot_df = (
                in_order(self.read(), *self._sort_by) if self._sort_by else self.read()
            )
            self._log.append(f"{_SNAPSHOT_MARKER}-{name}", self._present(snapshot_df))

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the table's current state, or its state after the batch named by ``as_of``."""
        batch_indices = self._batches_in_force(as_of)
        df = self._log.read(batch_indices[:1])
        if len(batch_indices) > 1:
            changes_df = self._log.read(batch_indices[1:])
            ranked_df = with_position(
                changes_df, self.keys, [desc("batch"), "_removed"]
            )
            latest_df = ranked_df.filter("position = 1").drop("position")
            df = null_safe_anti_join(df, changes_df.select(*self.keys)).unionByName(
                latest_df
            )
        return df.filter("NOT _removed").drop("_removed", "batch")

    def superseded(self) -> list[str]:
        """Return the folders before the latest snapshot, except the first batch, which is kept for comparison."""
        return self._log.folders[1 : self._batches_in_force().start]

    def _present(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*", lit(False).alias("_removed", metadata={"keys": self.keys})
        )

    def _batches_in_force(self, as_of: str | None = None) -> range:
        names = self._log.names
        return _indices_since_snapshot(
            names if as_of is None else names[: names.index(as_of) + 1]
        )


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a ``KeyedTable``, using the key columns stored in its schema metadata."""
    log = BatchLog(spark, path)
    latest_batch_df = log.read(range(len(log.names))[-1:])
    return KeyedTable(
        spark, path, latest_batch_df.schema["_removed"].metadata["keys"]
    ).read()
