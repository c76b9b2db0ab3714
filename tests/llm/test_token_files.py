import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_corpus_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from turnledger.llm import pfor, tokenization
from turnledger.llm.token_files import ShardReader, read_token_files, write_token_files
from turnledger.llm.tokenization import Encoder, resolve_tokenizer_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"ab Z9 \n\t\r.,!#'<|_`{@éà÷×字😀\x00\x1c\x7f\x85\xa0\u2028\u3000\u0301",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(resolve_tokenizer_path(name))


def expected_ids(text, name=BYTE_LEVEL):
    return library(name).encode(text or "", add_special_tokens=False).ids


def encode_texts(texts, name=BYTE_LEVEL):
    ids, offsets = encoder(name).encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_piecewise_encoding_matches_reference_tokenizer(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 30)))
        for _ in range(3_000)
    ]
    assert encode_texts(texts, name) == [expected_ids(text, name) for text in texts]
    assert encode_texts([""], name) == [[]]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 2_000)
    rng = random.Random(2)
    for text in (generate_text(rng, 200) for _ in range(20)):
        assert encode_texts([text]) == [expected_ids(text)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2**32 - 1) | st.integers(0, 9), st.integers(1, 300)),
        max_size=8,
    ),
    st.sampled_from([0, 0.5, 0.9, 1]),
)
def test_pfor_pack_unpack_round_trip(runs, percentile):
    values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    assert (
        pfor.unpack(pfor.pack(values, percentile))[: len(values)].tolist()
        == values.tolist()
    )


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 1_000 + np.arange(pfor.BLOCK, dtype=np.uint32) % 8
    values[[5, 200]] = 50_000
    blocks = pfor.pack(values)
    assert (blocks.bases.tolist(), blocks.widths.tolist(), blocks.slots.tolist()) == (
        [1_000],
        [3],
        [5, 200],
    )
    assert blocks.planes.nbytes == 3 * pfor.PLANE_BYTES


def test_documents_round_trip_in_id_order_across_shards(spark, tmp_path):
    rng = random.Random(3)
    rows = (
        make_documents(
            (generate_text(rng, rng.randint(0, 90)) for _ in range(200)), first_id=-20
        )
        + make_edge_case_documents()
    )
    rng.shuffle(rows)
    manifest = write_token_files(
        make_corpus_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_LEVEL),
        2,
        shard_tokens=5_000,
    )
    actual_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    token_ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in actual_rows]
    doc_ids = [row.doc_id for row in actual_rows]
    assert Counter(zip(doc_ids, token_ids)) == Counter(
        (row[0], (*expected_ids(row[1]), 2)) for row in rows
    )
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in actual_rows] == [0, *accumulate(map(len, token_ids))][
        :-1
    ]

    assert manifest.count() > 5
    token_stream = [token for doc_tokens in token_ids for token in doc_tokens]
    shard = ShardReader(
        pa.BufferReader((tmp_path / manifest.orderBy("file").first().file).read_bytes())
    )
    for start, end in [(0, 1), (255, 257), (512, 1_024), (700, 700), (1_234, 4_321)]:
        assert shard.ids(start, end).tolist() == token_stream[start:end]


def test_rejects_truncated_shard():
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(bytes(100)))


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_token_files(
        make_corpus_df(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_LEVEL), 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
