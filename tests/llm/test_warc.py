import random
import struct
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.llm.corpora import generate_text, count_rows_by, with_conflicting_columns
from turnledger.llm import warc
from turnledger.llm.seekable import SeekableReader
from turnledger.operators.frames import create_small_dataframe

# Synthetic pages. One payload mimics a record boundary and one URL attempts header injection.
_RNG = random.Random(1)
PAGES = [
    (page_id, f"http://a.org/{page_id}", generate_text(_RNG, 150))
    for page_id in range(100, 160)
] + [
    (7, "http://a.org/copy", "é" * 50),
    (3, "http://a.org/first", "é" * 50),
    (3, "http://a.org/first", "é" * 50),
    (None, "http://a.org/unnamed", "é" * 50),
    (10, None, "x" * 99),
    (11, "", "x" * 99),
    (12, "http://a.org/ é\r\nContent-Length: 0", None),
    (13, "http://a.org/fake", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (14, "http://a.org/long", generate_text(_RNG, 300_000)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
        )
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "a folder"
    warc_date = datetime(2025, 1, 2, tzinfo=UTC)
    return archive_dir, warc.write_archives(
        make_pages_df(spark, PAGES),
        str(archive_dir),
        warc_date,
        frame_bytes=2_000,
        frames_per_bundle=2,
    )


def test_payloads_round_trip_and_duplicates_become_revisits_of_lowest_id(
    spark, archive
):
    records_df = warc.read_archives(spark, str(archive[0]))
    expected = Counter(
        (
            (page_id, "revisit", b"")
            if page_id in (7, None)
            else (page_id, "response", (html or "").encode())
        )
        for page_id, _, html in PAGES
    )
    assert count_rows_by(records_df, "page_id", "record_type", "payload") == expected
    by_page = {row.page_id: row for row in records_df.drop("payload").collect()}
    assert (
        by_page[7].refers_to_record
        == by_page[None].refers_to_record
        == by_page[3].record_id
    )
    assert by_page[7].payload_digest == by_page[3].payload_digest
    assert (by_page[10].url, by_page[12].url) == (
        "about:blank",
        "http://a.org/%20é%0D%0AContent-Length:%200",
    )


def test_bundles_are_valid_zstandard_with_seek_table(archive):
    n_records = 0
    for path in archive[0].glob("*.warc.zst"):
        compressed = path.read_bytes()
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .read()
        )
        n_frames, _, magic = struct.unpack("<IBI", compressed[-9:])
        sizes = struct.unpack(f"<{2 * n_frames}I", compressed[-9 - 8 * n_frames : -9])
        assert magic == 0x8F92EAB1 and 1 <= n_frames <= 2
        assert (sum(sizes[0::2]) + 17 + 8 * n_frames, sum(sizes[1::2])) == (
            len(compressed),
            len(decompressed),
        )
        n_records += decompressed.count(b"\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n")
    assert n_records == len(PAGES)


def test_fetches_individual_records_using_index(archive):
    archive_dir, index_df = archive
    requested_df = index_df.filter("page_id >= 100 AND offset > 0")
    page_ids = {row.page_id for row in requested_df.collect()}
    expected = {
        (page_id, html.encode()): 1 for page_id, _, html in PAGES if page_id in page_ids
    }
    assert (
        expected
        and count_rows_by(
            warc.fetch_records(requested_df, str(archive_dir)), "page_id", "payload"
        )
        == expected
    )


def test_rejects_truncated_bundle(archive):
    compressed = next(archive[0].glob("*.warc.zst")).read_bytes()
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(compressed[:-3]))


def test_does_not_overwrite_existing_archive(spark, archive):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        warc.write_archives(make_pages_df(spark, PAGES[:1]), str(archive[0]))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()
