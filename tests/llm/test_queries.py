"""End-to-end tests of the queries and pipeline against data directories. All documents and pages are synthetic."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    make_documents,
    make_edge_case_documents,
    generate_text,
    count_rows_by,
    with_conflicting_columns,
)
from turnledger.llm import queries
from turnledger.llm.tokenization import resolve_tokenizer_path
from turnledger.operators.frames import create_small_dataframe
from turnledger.sources.workspace import materialize_to_workspace

_RNG = random.Random(1)
BENCHMARK_QUESTION = generate_text(_RNG, 30)
CLEAN_TEXTS = [generate_text(_RNG, _RNG.randint(200, 260)) for _ in range(30)]
DIRTY_TEXTS_BY_ID = {
    100: " ".join(f"{word}$$$" for word in generate_text(_RNG, 200).split()),
    101: CLEAN_TEXTS[0],
    102: apply_random_edits(_RNG, CLEAN_TEXTS[1], 2),
    103: f"{generate_text(_RNG, 100)} {BENCHMARK_QUESTION} Under the MIT License or CC BY-NC 4.0",
}


def write_corpus_tables(spark, data_dir, documents, pages):
    tables = {
        "documents": make_corpus_df(spark, documents),
        "pages": with_conflicting_columns(
            create_small_dataframe(
                spark, pages, {"page_id": "bigint", "url": "string", "html": "string"}
            )
        ),
        "benchmark": create_small_dataframe(
            spark,
            [(10, BENCHMARK_QUESTION), (9, BENCHMARK_QUESTION)],
            {"item_id": "bigint", "text": "string"},
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    documents = (
        make_documents(CLEAN_TEXTS)
        + make_documents(DIRTY_TEXTS_BY_ID.values(), first_id=100)
        + make_edge_case_documents()
    )
    pages = [(doc_id, None, text) for doc_id, text, *_ in documents] + [
        (None, None, CLEAN_TEXTS[0]),
        (7, "a://b", ""),
    ]
    return write_corpus_tables(spark, tmp_path_factory.mktemp("odd"), documents, pages)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.web_archives]
)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), query.__name__, data_dir)


def test_license_report_summarizes_matches(spark, odd_dir):
    report_df = (
        queries.license_scan(spark, odd_dir)
        .filter("doc_id IN (103, 9000)")
        .orderBy("doc_id")
    )
    assert collect_rows(report_df) == [
        (103, 140, 2, 132, 135, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (9_000, 0, 0, None, None, "", "", 0.0),
    ]


def test_passage_report_hashes_retained_text(spark, odd_dir):
    report_df = (
        queries.repeated_passages(spark, odd_dir)
        .filter("doc_id IN (0, 2)")
        .orderBy("doc_id")
    )
    duplicate = CLEAN_TEXTS[0].encode()
    unique = CLEAN_TEXTS[2].encode()
    assert collect_rows(report_df) == [
        (
            0,
            len(duplicate),
            len(duplicate),
            1,
            hashlib.sha256().hexdigest(),
            len(CLEAN_TEXTS[0].split()),
        ),
        (2, len(unique), 0, 0, hashlib.sha256(unique).hexdigest(), 0),
    ]


def test_passage_report_counts_shared_passages_too_short_to_remove(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in (("a", 51), ("b", 50))
    )
    texts = [
        f"{CLEAN_TEXTS[0]} {at_threshold} {CLEAN_TEXTS[1]}",
        at_threshold,
        f"{CLEAN_TEXTS[2]} {below_threshold}",
        f"{below_threshold} {CLEAN_TEXTS[3]}",
    ]
    report_df = queries.repeated_passages(
        spark, write_corpus_tables(spark, tmp_path, make_documents(texts), [])
    )
    actual = collect_rows(
        report_df.select("doc_id", "n_removed", "n_shared_words").orderBy("doc_id")
    )
    assert actual == [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0)]


def test_each_pipeline_stage_produces_expected_output(spark, odd_dir):
    docs = queries.read_table(spark, odd_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_to_workspace(
                stage(spark, results[-1] if results else docs, odd_dir)
            )
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    filtered, deduplicated, decontaminated, mixed, _ = (
        Counter(row.doc_id for row in result.collect()) for result in results
    )
    assert filtered == Counter(
        [*range(30), 101, 102, 103, 9_004, 9_005, 9_005, 9_005, None, None]
    )
    assert filtered - deduplicated == Counter([101, 102, 9_005])
    assert deduplicated - decontaminated == Counter([103])
    assert (
        decontaminated <= mixed <= decontaminated + decontaminated
        and mixed != decontaminated
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    tokenized_docs = [
        (row.doc_id, [*tokenizer.encode(row.text).ids, queries.EOS_TOKEN_ID])
        for row in results[-2].collect()
    ]
    expected = Counter(
        (doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, token_ids in tokenized_docs
    )
    assert count_rows_by(results[-1], "doc_id", "n_tokens", "ids_crc32") == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, [], [])
    ).isEmpty()
