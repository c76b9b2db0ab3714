"""Store a corpus as compressed token ids with random access for training.

A directory holds shard files and a Parquet ``manifest`` that defines their order. The shard layout is little-endian:

1. the bit planes of all blocks (see ``pfor``), then the exception slots, then the exceptions' upper bits;
2. the block index: each block's minimum, first plane and first exception, followed by an end sentinel;
3. the document index: each document's id and token count;
4. a footer with the section sizes.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, xxhash64

from turnledger.llm.arrays import (
    to_binary_array,
    chunk_batches,
    lengths_to_offsets,
    iter_chunk_ranges,
)
from turnledger.llm.blobs import BlobWriter, repartition_file_listing, open_blob
from turnledger.llm.corpus import encode_utf8
from turnledger.llm.pfor import BLOCK, PLANE_BYTES, PackedBlocks, pack, unpack
from turnledger.llm.shipping import broadcast
from turnledger.llm.tables import materialize_to_parquet
from turnledger.llm.tokenization import CHUNK_BYTES, Encoder
from turnledger.operators.ranking import in_order
from turnledger.operators.running import sum_before, with_running_measures
from turnledger.sources.files import qualify_path

_MAGIC = b"PFORIDS1"
# Block, plane, exception and document counts; byte width of an exception's upper bits; magic bytes.
_FOOTER_FORMAT = "<QQQQB8s"
_BLOCK_ENTRY_DTYPE = np.dtype([("base", "<u4"), ("plane", "<u4"), ("exception", "<u4")])
_DOCUMENT_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")]
)
_IDS_PER_READ = 2**19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**26,
    percentile: float = 0.9,
) -> DataFrame:
    """Write each text's token ids, followed by ``end_id``, to a new directory and return the manifest.

    Documents are sorted by ascending ``doc_id``, nulls last, with ties broken by a hash of the text. Duplicate
    rows are preserved. A null or empty text produces only ``end_id``. Documents are never split across
    shards, so a shard may exceed ``shard_tokens``. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    encoder = broadcast(spark, Encoder(tokenizer_path))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_batches(batches, min(CHUNK_BYTES, shard_tokens))
        for shard_index, chunk in enumerate(chunks):
            writer = ShardWriter(BlobWriter(folder, shard_index, ".pfor"), percentile)
            while chunk is not None:
                ids, offsets = encoder.value.encode(chunk["text"])
                writer.add(
                    chunk["doc_id"],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
                chunk = next(chunks, None) if writer.n_tokens < shard_tokens else None
            yield pa.RecordBatch.from_pylist(
                [{"task": TaskContext.get().partitionId(), **writer.finish()}]
            )

    texts = docs.select(col("doc_id").cast("long"), encode_utf8()).withColumn(
        "tie", xxhash64("text")
    )
    ordered = in_order(texts, asc_nulls_last("doc_id"), "tie").drop("tie")
    manifest = ordered.mapInArrow(
        write_shards,
        "task long, file string, file_bytes long, n_documents long, n_tokens long",
    )
    return materialize_to_parquet(manifest, f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    with_offsets = with_running_measures(
        manifest,
        [],
        ["task", "file"],
        expr("task DIV 1024"),
        start=sum_before("n_tokens"),
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_blob(folder, entry["file"]) as file:
                yield from ShardReader(file).documents(entry["start"])

    return repartition_file_listing(with_offsets).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardWriter:
    """Streams bit planes to a shard file, buffering only the exceptions and indexes until ``finish``."""

    def __init__(self, blob: BlobWriter, percentile: float):
        self._blob, self._percentile = blob, percentile
        self._blocks: list[PackedBlocks] = []
        self._documents: list[np.ndarray] = []
        self._pending = np.empty(0, np.uint32)
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            lengths,
        ]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_ENTRY_DTYPE))
        self.n_tokens += len(ids)
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(ids, [len(ids) - len(ids) % BLOCK])
        self._pack(full_blocks)

    def _pack(self, ids: np.ndarray) -> None:
        blocks = pack(ids, self._percentile)
        self._blob.write(blocks.planes.tobytes())
        self._blocks.append(blocks._replace(planes=np.empty(0, np.uint8)))

    def finish(self) -> dict[str, str | int]:
        """Finalize and publish the shard file, and return its manifest entry."""
        self._pack(self._pending)
        blocks = PackedBlocks(*map(np.concatenate, zip(*self._blocks)))
        documents = np.concatenate(self._documents)
        offsets = [
            lengths_to_offsets(blocks.widths),
            lengths_to_offsets(blocks.n_exceptions),
        ]
        index = np.rec.fromarrays(
            [np.append(blocks.bases, 0), *offsets], dtype=_BLOCK_ENTRY_DTYPE
        )
        upper_itemsize = np.min_scalar_type(blocks.upper_bits.max(initial=0)).itemsize
        n_planes = int(blocks.widths.sum())
        sections = (
            blocks.slots,
            blocks.upper_bits.astype(f"<u{upper_itemsize}"),
            index,
            documents,
        )
        sizes = (
            len(blocks.bases),
            n_planes,
            len(blocks.slots),
            len(documents),
            upper_itemsize,
        )
        trailer = b"".join(section.tobytes() for section in sections) + struct.pack(
            _FOOTER_FORMAT, *sizes, _MAGIC
        )
        self._blob.write(trailer)
        return {
            "file": self._blob.publish(),
            "file_bytes": n_planes * PLANE_BYTES + len(trailer),
            "n_documents": len(documents),
            "n_tokens": self.n_tokens,
        }


class ShardReader:
    """Reads any range of token ids from a shard, fetching only the blocks that contain it."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer = file.read_at(
            struct.calcsize(_FOOTER_FORMAT),
            max(0, file.size() - struct.calcsize(_FOOTER_FORMAT)),
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("The file is not a complete token shard")
        n_blocks, n_planes, n_exceptions, n_documents, upper_itemsize, _ = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        self._slots_at = n_planes * PLANE_BYTES
        self._upper_at = self._slots_at + n_exceptions
        self._upper_type = np.dtype(f"<u{upper_itemsize}")
        index_offset = self._upper_at + n_exceptions * upper_itemsize
        self._index = self._entries(index_offset, _BLOCK_ENTRY_DTYPE, 0, n_blocks + 1)
        self._documents = self._entries(
            index_offset + self._index.nbytes, _DOCUMENT_ENTRY_DTYPE, 0, n_documents
        )

    def _entries(
        self, section_offset: int, dtype: np.dtype, start: int, end: int
    ) -> np.ndarray:
        buffer = self._file.read_at(
            int(end - start) * dtype.itemsize,
            section_offset + int(start) * dtype.itemsize,
        )
        return np.frombuffer(buffer, dtype)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at shard positions ``[start, end)``."""
        index = self._index[start // BLOCK : -(-end // BLOCK) + 1]
        plane_offsets = index["plane"].astype(np.int64)
        exception_offsets = index["exception"].astype(np.int64)
        blocks = PackedBlocks(
            index["base"][:-1],
            np.diff(plane_offsets),
            np.diff(exception_offsets),
            self._entries(
                0,
                np.dtype("u1"),
                plane_offsets[0] * PLANE_BYTES,
                plane_offsets[-1] * PLANE_BYTES,
            ),
            self._entries(
                self._slots_at,
                np.dtype("u1"),
                exception_offsets[0],
                exception_offsets[-1],
            ),
            self._entries(
                self._upper_at,
                self._upper_type,
                exception_offsets[0],
                exception_offsets[-1],
            ),
        )
        return unpack(blocks)[start % BLOCK :][: end - start]

    def documents(self, shard_start: int = 0) -> Iterator[pa.RecordBatch]:
        offsets = lengths_to_offsets(self._documents["n_tokens"])
        for start, end in iter_chunk_ranges(offsets, _IDS_PER_READ):
            entries = self._documents[start:end]
            bounds = offsets[start : end + 1]
            ids = self.ids(bounds[0], bounds[-1]).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": shard_start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(
                        ids.view(np.uint8), 4 * (bounds - bounds[0])
                    ),
                }
            )
