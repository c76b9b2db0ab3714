from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_documents,
    count_rows_by,
    with_conflicting_columns,
)
from turnledger.llm.token_counts import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from turnledger.llm.tokenization import resolve_tokenizer_path
from turnledger.operators.frames import create_small_dataframe


def counts(spark, *rows):
    schema = {
        "source": "string",
        "lang": "string",
        "tokenizer": "string",
        "n_tokens": "bigint",
    }
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema)
    ).withColumn("tokens", lit(-1))


def totals(ledger, as_of=None):
    return {tuple(row[:3]): tuple(row[3:]) for row in ledger.totals(as_of).collect()}


def test_token_counts_match_full_text_tokenization(spark):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = make_edge_case_documents()
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    expected = Counter(
        (row[0], row[3], row[2], "byte_bpe_50k", len(encoding))
        for row, encoding in zip(rows, encodings)
    )
    assert (
        count_rows_by(count_tokens(make_corpus_df(spark, rows), tokenizer_path), "*")
        == expected
    )
    assert count_tokens(make_corpus_df(spark, []), tokenizer_path).isEmpty()


def test_insert_delete_and_update_deltas_are_applied_exactly_once(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert totals(ledger) == {}
    web_key = ("web", "en", "v1")
    book_key = ("book", "de", "v1")
    null_key = (None, None, "v2")
    inserts_df = build_insert_deltas(
        counts(
            spark,
            (*web_key, 10),
            (*web_key, 10),
            (*web_key, None),
            (*book_key, 7),
            (*null_key, 5),
        )
    )
    assert ledger.commit("crawl/1", inserts_df)
    assert ledger.commit("nothing", build_insert_deltas(counts(spark)))
    updates_df = build_update_deltas(
        counts(spark, (*web_key, 10), (*null_key, 5)),
        counts(spark, ("web", "fr", "v1", 12), (*null_key, 6)),
    )
    assert ledger.commit(
        "fixes", updates_df.union(build_delete_deltas(counts(spark, (*book_key, 7))))
    )

    reopened = TokenLedger(spark, str(tmp_path))
    assert not reopened.commit("crawl/1", inserts_df)
    assert totals(reopened) == {
        web_key: (2, 10),
        ("web", "fr", "v1"): (1, 12),
        null_key: (1, 6),
    }
    assert totals(reopened, "crawl/1") == {
        web_key: (3, 20),
        book_key: (1, 7),
        null_key: (1, 5),
    }


def test_batch_retried_after_failed_commit_is_counted_once(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    batch_df = build_insert_deltas(counts(spark, ("web", "en", "v1", 3)))
    ledger.commit("first", batch_df)

    def fail(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr("turnledger.sources.files.create_marker", fail)
        ledger.commit("second", batch_df)
    assert totals(ledger) == {("web", "en", "v1"): (1, 3)}
    assert ledger.commit("second", batch_df)
    assert totals(ledger) == {("web", "en", "v1"): (2, 6)}
