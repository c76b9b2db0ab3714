"""Read and write binary files from Spark tasks in a shared folder on any Arrow-supported file system.

The Parquet listing that Spark commits alongside the files acts as their manifest, so orphaned files
from failed or speculative tasks are never read.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, path = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


class BlobWriter:
    """Writes a temporary file and publishes it under a content-hashed name, so task retries are idempotent."""

    def __init__(self, folder: str, sequence_number: int, suffix: str):
        self._files, self._folder = _resolve_filesystem(folder)
        self._stem = (
            f"shard-{TaskContext.get().partitionId():07d}-{sequence_number:05d}"
        )
        self._suffix = suffix
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(self._draft, compression=None)
        self._digest = xxhash.xxh3_64()

    def write(self, content: bytes) -> None:
        self._stream.write(content)
        self._digest.update(content)

    def publish(self) -> str:
        """Close the file, move it to its final path and return the file name."""
        self._stream.close()
        name = f"{self._stem}-{self._digest.hexdigest()}{self._suffix}"
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


def open_blob(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{name}")


def repartition_file_listing(
    listing: DataFrame, bytes_per_task: int = 2**26
) -> DataFrame:
    """Repartition a listing of ``file`` and ``file_bytes`` to use all cores and limit the bytes read per task."""
    total_bytes = listing.agg(F.sum("file_bytes")).first()[0] or 0
    num_partitions = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        total_bytes // bytes_per_task,
    )
    return listing.repartitionByRange(num_partitions, "file")
