import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from tests.compare import collect_rows
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    split_normalized_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from turnledger.llm.repeated_passages import remove_repeated_passages
from turnledger.llm.suffix_array import find_longest_repeats, build_suffix_array
from turnledger.llm.tables import scratch
from turnledger.operators.frames import create_small_dataframe


def brute_force_repeated_passages(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                removed_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        yield row[0], len(text), sum(removed_mask), spans, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


def brute_force_shared_passages(rows, length):
    words_by_doc = [split_normalized_words(row[1]) for row in rows]
    hashes_by_doc = [
        [
            hash(tuple(words[start : start + length]))
            for start in range(len(words) - length + 1)
        ]
        for words in words_by_doc
    ]
    doc_frequencies = Counter(
        window_hash for hashes in hashes_by_doc for window_hash in set(hashes)
    )
    for row, words, hashes in zip(rows, words_by_doc, hashes_by_doc):
        shared_mask = bytearray(len(words))
        for start, window_hash in enumerate(hashes):
            if doc_frequencies[window_hash] > 1:
                shared_mask[start : start + length] = b"\1" * length
        yield row[0], tuple(match.span() for match in re.finditer(b"\1+", shared_mask))


def assert_matches_brute_force(spark, rows, length, **kwargs):
    result_rows = remove_repeated_passages(
        make_corpus_df(spark, rows), length, **kwargs
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.spans)),
            bytes(row.kept),
        )
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_repeated_passages(rows, length))
    return result_rows


def test_suffix_array_order_and_longest_repeats_match_brute_force(spark):
    rng = random.Random(1)
    strings = [
        [rng.choice([-5, 0, 0, 0, 7]) for _ in range(rng.randint(1, 27))]
        for _ in range(90)
    ] + [[0] * 27] * 2
    suffixes = {
        (string_id, start): tuple(symbols[start:])
        for string_id, symbols in enumerate(strings)
        for start in range(len(symbols))
    }
    schema = dict.fromkeys(("string", "position", "symbol"), "bigint")
    symbols_df = create_small_dataframe(
        spark, [(*key, suffix[0]) for key, suffix in suffixes.items()], schema
    )
    with scratch(spark) as store:
        suffix_array_df = build_suffix_array(symbols_df, 27, store)
        ranked_rows = sorted(
            collect_rows(suffix_array_df.select("number", "string", "position"))
        )
        repeat_lengths = {
            (string_id, start): length
            for string_id, start, length in collect_rows(
                find_longest_repeats(suffix_array_df, 27)
            )
        }

    assert [row[0] for row in ranked_rows] == list(range(len(suffixes)))
    expected = sorted(suffixes.values())
    assert [suffixes[row[1:]] for row in ranked_rows] == expected
    lcp_lengths = [
        0,
        *(len(commonprefix(pair)) for pair in zip(expected, expected[1:])),
        0,
    ]
    assert [repeat_lengths[row[1:]] for row in ranked_rows] == [
        max(pair) for pair in zip(lcp_lengths, lcp_lengths[1:])
    ]


def test_removes_injected_passages_at_exact_byte_offsets(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 400)
    original = generate_text(rng, 900)
    letters = "".join(rng.choices("abcdefgh", k=1_200))
    excerpts = [passage[rng.randrange(900) :][: rng.randrange(900)] for _ in range(30)]
    texts = [
        generate_text(rng, 30) + excerpt + generate_text(rng, 30)
        for excerpt in excerpts
    ]
    texts += [apply_random_edits(rng, original, rng.randint(1, 25)) for _ in range(8)]
    texts += [
        f"1{letters[:399]}2",
        f"3{letters[:399]}4",
        f"5{letters[400:800]}6",
        letters[400:800],
    ]
    # A passage split across two adjacent documents must not count as a duplicate of the full passage.
    texts += [letters[800:], letters[800:1_000], letters[1_000:]]
    texts += [
        "z" * 400,
        "y" * 401,
        "ab" * 700,
        generate_text(rng, 70) * 3,
        "short",
        "short",
        passage[:700],
        passage[:700],
    ]
    rows = make_documents(texts) + make_edge_case_documents()
    longest_text = max(
        row[1].encode() for row in rows if row[1] and len(row[1]) > 2**17
    )
    rows.append(
        (
            500,
            longest_text[2**18 - 500 : 2**18 + 500].decode(errors="ignore"),
            "en",
            "web",
        )
    )
    assert_matches_brute_force(spark, rows, 400)


def test_removal_is_exact_for_frequent_and_rare_passages(spark):
    rng = random.Random(3)
    common = generate_text(rng, 90)
    rare = generate_text(rng, 90)
    texts = [
        generate_text(rng, 30) + common[rng.randrange(9) :] + generate_text(rng, 30)
        for _ in range(900)
    ]
    texts += [
        f"{generate_text(rng, 30)}{common}{generate_text(rng, 90)}{rare}{generate_text(rng, 30)}"
        for _ in range(3)
    ]
    assert_matches_brute_force(
        spark, make_documents([*texts, "z" * 400, f"1{'z' * 9_000}2"]), 400
    )


@pytest.mark.parametrize("length, depth", [(14, 9), (40, 3)])
def test_low_entropy_texts_match_brute_force(spark, length, depth):
    rng = random.Random(length)
    fragments = ["a", "b"] if length < 20 else ["aaaa", "abé", "b", "ababab"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(70)]
    assert_matches_brute_force(spark, make_documents(texts), length, depth=depth)


@pytest.mark.parametrize("min_words", [9, 51])
def test_reports_cross_document_word_spans_without_removing_them(spark, min_words):
    rng = random.Random(min_words)
    passage = generate_text(rng, 200).split()
    original = generate_text(rng, 900)
    repeated_text = generate_text(rng, 70)
    excerpts = [
        " ".join(passage[rng.randrange(120) :][: rng.randint(40, 70)])
        for _ in range(20)
    ]
    texts = [
        f"{generate_text(rng, 30)} {excerpt} {generate_text(rng, 30)}"
        for excerpt in excerpts
    ]
    texts += [
        original,
        original,
        *(apply_random_edits(rng, original, rng.randint(1, 25)) for _ in range(8)),
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(20)]
    # This text repeats within one document; no other document contains more than 50 consecutive words of it.
    texts += [
        f"{repeated_text} {repeated_text} {repeated_text}",
        " ".join(repeated_text.split()[:50]),
        " ".join(repeated_text.split()[50:]),
    ]
    texts += ["x " * 51, "X, " * 200, "y " * 50, "y " * 50, "z " * 51, "z " * 51]
    rows = make_documents(texts) + make_edge_case_documents()
    result_rows = assert_matches_brute_force(spark, rows, 400, min_words=min_words)
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.shared_spans))) for row in result_rows
    )
    assert actual == Counter(brute_force_shared_passages(rows, min_words))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus_df(spark, [])).isEmpty()
    assert remove_repeated_passages(make_corpus_df(spark, []), min_words=51).isEmpty()
