"""Read and write web pages as WARC archives in seekable Zstandard bundles.

Records are grouped into independent frames, which compress far better than one frame per record and still
allow random access to a single record. An archive folder contains the ``.warc.zst`` bundles, a Parquet ``index``
mapping each record id to its bundle, frame and offset within the frame, and a ``manifest`` listing the bundles.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnledger.llm.arrays import chunk_batches, lengths_to_offsets
from turnledger.llm.blobs import BlobWriter, repartition_file_listing, open_blob
from turnledger.llm.corpus import encode_utf8
from turnledger.llm.seekable import SeekableReader, build_seek_table
from turnledger.llm.tables import lookup_join, stored, materialize_to_parquet
from turnledger.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from turnledger.sources.files import qualify_path


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 2**20,
    frames_per_bundle: int = 512,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new folder and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response
    record and its duplicates become revisit records. Null ids sort last, and rows that tie for the lowest id
    are all responses. The record id is a hash of the row, so duplicate rows produce identical records.

    Null html becomes an empty payload, and a large payload is never split across frames. A null or empty URL
    is written as about:blank; spaces and control characters in URLs are percent-encoded. Other columns are
    ignored. Empty input produces an empty archive.
    """
    folder = qualify_path(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = chunk_batches(batches, frame_bytes, "payload")
        for bundle_index, first_frame in enumerate(frames):
            bundle_frames = chain([first_frame], islice(frames, frames_per_bundle - 1))
            yield from _write_bundle(
                BlobWriter(folder, bundle_index, ".warc.zst"), bundle_frames, warc_date
            )

    index_schema = "record_id string, page_id long, frame long, offset long, file string, file_bytes long"
    index = materialize_to_parquet(
        _build_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, index_schema
        ),
        f"{folder}/index",
    )
    index.select("file", "file_bytes").distinct().write.parquet(f"{folder}/manifest")
    return index


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add record ids and revisit references to the pages. Only digests are shuffled to find duplicates."""
    records = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        encode_utf8("html").alias("payload"),
    )
    records = records.withColumn("payload_digest", sha2("payload", 256))
    records = records.withColumn(
        "record_id",
        _to_uuid_urn(md5(to_json(struct("page_id", "url", "payload_digest")))),
    )
    by_digest = records.where(length("payload") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    digest_stats = by_digest.agg(
        expr("min(struct(page_id IS NULL, page_id, record_id)) AS first"),
        count("*").alias("n"),
    )
    originals = digest_stats.where("n > 1").selectExpr(
        "payload_digest", "first.page_id first_id", "first.record_id original"
    )
    joined = lookup_join(records, stored(originals), ["payload_digest"])
    return joined.select(
        *records.columns,
        expr("IF(page_id <=> first_id, NULL, original) AS refers_to_record"),
    )


def _to_uuid_urn(digest: Column) -> Column:
    """Format 32 hex digits as a name-based UUID URN, overwriting the version and variant digits."""
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_bundle(
    writer: BlobWriter, frames: Iterable[pa.RecordBatch], warc_date: str
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frame_sizes, index_entries = [], []
    for frame_index, pages in enumerate(frames):
        records = [format_record(page, warc_date) for page in pages.to_pylist()]
        offsets = lengths_to_offsets([len(record) for record in records])
        frame = compressor.compress(b"".join(records))
        writer.write(frame)
        frame_sizes.append((len(frame), offsets[-1]))
        # Copy the id columns, because a slice would keep the payloads of its whole batch in memory.
        id_columns = {
            name: pa.concat_arrays([pages[name]]) for name in ("record_id", "page_id")
        }
        index_entries.append(
            {
                **id_columns,
                "frame": pa.repeat(frame_index, len(pages)),
                "offset": offsets[:-1],
            }
        )

    seek_table = build_seek_table(frame_sizes)
    writer.write(seek_table)
    file_metadata = {
        "file": writer.publish(),
        "file_bytes": sum(size for size, _ in frame_sizes) + len(seek_table),
    }
    for entry in index_entries:
        yield pa.record_batch(
            entry
            | {
                name: pa.repeat(value, len(entry["offset"]))
                for name, value in file_metadata.items()
            }
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in a folder using each bundle's seek table. Revisit records have an empty ``payload``."""
    folder = qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def iter_records(content: bytes) -> Iterator[dict]:
        offset = 0
        while offset < len(content):
            record, offset = parse_record(content, offset)
            yield record

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with open_blob(folder, file_name) as file:
                reader = SeekableReader(file)
                for frame_index in range(reader.n_frames):
                    yield pa.RecordBatch.from_pylist(
                        list(iter_records(reader.frame(frame_index))), schema
                    )

    return repartition_file_listing(
        spark.read.parquet(f"{folder}/manifest")
    ).mapInArrow(read_partition, RECORD_SCHEMA)


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch the records whose ``record_id`` is in ``record_ids``. Only matching frames are read, once each."""
    spark = record_ids.sparkSession
    folder = qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, bundle_entries in groupby(index_entries, itemgetter("file")):
            with open_blob(folder, file_name) as file:
                reader = SeekableReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.frame(frame_index)
                    records = [
                        parse_record(content, entry["offset"])[0]
                        for entry in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    locations = (
        spark.read.parquet(f"{folder}/index")
        .join(record_ids, "record_id", "semi")
        .select("file", "frame", "offset")
    )
    return (
        locations.repartition("file", "frame")
        .sortWithinPartitions(*locations.columns)
        .mapInArrow(fetch_partition, RECORD_SCHEMA)
    )
