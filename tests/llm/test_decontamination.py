import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    make_corpus_df,
    split_normalized_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
    count_rows_by,
    with_conflicting_columns,
)
from turnledger.llm.decontamination import drop_contaminated, find_contamination
from turnledger.operators.frames import create_small_dataframe


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, {"item_id": "bigint", "text": "string"})
    )


def brute_force_contamination(row, items):
    words = split_normalized_words(row[1])
    hit_positions = set()
    matched_ids = set()
    for item_id, text in items:
        item_words = split_normalized_words(text)
        length = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
            if item_words
        }
        starts = [
            start
            for start in range(len(words))
            if tuple(words[start : start + length]) in ngrams
        ]
        hit_positions.update(
            start + offset for start in starts for offset in range(length)
        )
        matched_ids.update([str(item_id)] if starts and item_id is not None else [])
    return (
        row[0],
        len(words),
        len(hit_positions),
        ",".join(sorted(matched_ids)),
        bool(hit_positions),
    )


def assert_matches_brute_force(spark, rows, items, **kwargs):
    result_df = find_contamination(
        make_corpus_df(spark, rows), make_benchmark_df(spark, items), **kwargs
    )
    columns = ("doc_id", "n_words", "n_hit", "array_join(items, ',')", "contaminated")
    assert count_rows_by(result_df, *columns) == Counter(
        brute_force_contamination(row, items) for row in rows
    )


def test_handles_injected_passages_short_items_and_edge_cases(spark):
    rng = random.Random(1)
    rows = make_edge_case_documents()
    question = generate_text(rng, 40).split()
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:25])),
        (2, "Quick BROWN fox"),
        (2, "Quick BROWN fox"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (None, "no name"),
        (5, rows[4][1][-200:]),
        (6, rows[5][1]),
        (7, "É"),
    ]
    texts = [
        " ".join(question[start : start + length])
        for start in (0, 3, 17, 30)
        for length in (9, 10, 11)
    ]
    texts += [
        f"{generate_text(rng, 20)} {text.replace('k', 'K').replace(' ', ', ')}. {generate_text(rng, 20)}"
        for text in texts
    ]
    texts += [
        "quick brown",
        "fox",
        "the quick-brown_fox quick brown fox",
        "No name",
        "é",
        "É",
    ]
    assert_matches_brute_force(spark, rows + make_documents(texts), items)


@pytest.mark.parametrize("gram", [1, 7, 10])
def test_finds_all_matching_ngrams_with_many_tied_fingerprints(spark, gram):
    rng = random.Random(gram)

    def generate_repetitive_text(max_words):
        return " ".join(rng.choices("aab", k=rng.randint(6, max_words)))

    rows = make_documents(generate_repetitive_text(80) for _ in range(60))
    assert_matches_brute_force(
        spark,
        rows,
        [(item_id, generate_repetitive_text(16)) for item_id in range(12)],
        gram=gram,
    )


def test_filtering_drops_only_contaminated_rows(spark):
    docs = make_corpus_df(
        spark,
        [
            (1, "the secret answer", "en", "a"),
            (1, "clean", "en", "a"),
            (None, None, None, None),
        ],
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(0, "Secret answer")]))
    assert clean_df.dtypes == docs.dtypes
    assert count_rows_by(clean_df, "doc_id", "text") == {
        (1, "clean"): 1,
        (None, None): 1,
    }


def test_empty_tables(spark):
    assert_matches_brute_force(spark, make_documents(["some words"]), [])
    assert_matches_brute_force(spark, [], [(1, "some words")])
