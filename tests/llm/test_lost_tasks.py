"""Files written directly by tasks must be identical when every task fails once and is retried."""

import random
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from tests.llm.corpora import (
    make_corpus_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    count_rows_by,
)
from turnledger.llm.blobs import BlobWriter
from turnledger.llm.token_files import read_token_files, write_token_files
from turnledger.llm.tokenization import resolve_tokenizer_path
from turnledger.llm.warc import read_archives, write_archives


def through_token_files(docs, folder):
    write_token_files(
        docs,
        folder,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
        shard_tokens=5_000,
    )
    return count_rows_by(
        read_token_files(docs.sparkSession, folder),
        "doc_id",
        "start",
        "n_tokens",
        "crc32(ids)",
    )


def through_archives(docs, folder):
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    write_archives(
        pages,
        folder,
        datetime(2025, 1, 1, tzinfo=UTC),
        frame_bytes=2_000,
        frames_per_bundle=2,
    )
    return count_rows_by(
        read_archives(docs.sparkSession, folder),
        "page_id",
        "record_id",
        "record_type",
        "crc32(payload)",
    )


def fail_first_attempts(monkeypatch, folder, marker_dir, fail_after_publish):
    """Fail each task's first attempt to publish a file in ``folder``.

    The patched class is serialized with the tasks and persists on the workers.
    """
    original_publish = BlobWriter.publish

    def publish_or_fail(writer):
        task_context = TaskContext.get()
        if task_context.attemptNumber() > 0 or writer._folder != folder:
            return original_publish(writer)
        if fail_after_publish:
            original_publish(writer)
        (marker_dir / f"lost-{task_context.partitionId()}").touch()
        raise ConnectionError("A made-up loss of the executor")

    monkeypatch.setattr(BlobWriter, "publish", publish_or_fail)


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize("round_trip", [through_token_files, through_archives])
def test_retry_is_idempotent_when_task_fails_before_or_after_publish(
    spark, tmp_path, monkeypatch, round_trip, published
):
    rng = random.Random(3)
    docs = make_corpus_df(
        spark,
        make_documents(generate_text(rng, 100) for _ in range(200))
        + make_edge_case_documents(),
    )
    expected = round_trip(docs, f"{tmp_path}/calm")
    fail_first_attempts(monkeypatch, f"{tmp_path}/troubled", tmp_path, published)
    assert round_trip(docs, f"{tmp_path}/troubled") == expected
    assert list(tmp_path.glob("lost-*")) and expected.total() == docs.count()
