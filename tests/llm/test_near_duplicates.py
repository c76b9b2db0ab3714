import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    split_normalized_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
    count_rows_by,
)
from turnledger.llm import probminhash
from turnledger.llm.arrays import mix64
from turnledger.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates

SMALL_MULTISETS = st.lists(st.integers(0, 8), min_size=1, max_size=25)


def make_hashed_multiset(items):
    return np.sort(mix64(np.array(items, np.uint64)))


def brute_force_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[item], y[item]) for item in x | y)
    return sum(
        count
        / sum(n * max(a / x_weight, b / y_weight) for (a, b), n in weight_pairs.items())
        for (x_weight, y_weight), count in weight_pairs.items()
        if x_weight and y_weight
    )


def brute_force_classes(texts):
    shingle_counts = [
        Counter(zip(*(split_normalized_words(text)[offset:] for offset in range(5))))
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and brute_force_probability_jaccard(shingle_counts[i], shingle_counts[j])
            >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@settings(deadline=None, database=None)
@given(SMALL_MULTISETS, SMALL_MULTISETS)
def test_similarity_matches_brute_force_and_respects_upper_bound(left, right):
    expected = brute_force_probability_jaccard(Counter(left), Counter(right))
    assert probminhash.probability_jaccard(
        make_hashed_multiset(left), make_hashed_multiset(right)
    ) == pytest.approx(expected)
    assert (
        probminhash.compute_similarity_upper_bounds(
            [make_hashed_multiset(left)], [make_hashed_multiset(right)]
        )[0, 0]
        >= expected - 1e-9
    )


def test_signatures_estimate_weighted_similarity_regardless_of_batching():
    left = [1] * 30 + list(range(2, 60))
    right = [1] * 2 + [2] * 40 + list(range(10, 70))
    signatures = probminhash.compute_signatures(
        [
            make_hashed_multiset(left),
            make_hashed_multiset([5]),
            make_hashed_multiset(right),
            make_hashed_multiset(left * 3),
        ],
        8_192,
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        brute_force_probability_jaccard(Counter(left), Counter(right)), abs=0.02
    )
    assert (signatures[0] == signatures[3]).all()
    assert (
        signatures[2]
        == probminhash.compute_signatures([make_hashed_multiset(right)], 8_192)[0]
    ).all()


def test_clusters_match_brute_force_when_buckets_span_many_tiles(spark):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    boilerplate = generate_text(rng, 100)
    texts = [apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(70)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 60))}" for _ in range(40)
    ]
    texts.append(generate_text(rng, 200))
    for _ in range(20):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    # The first pair shares 8 of 10 shingles, exactly at the threshold; the second shares 7 of 10, below it.
    texts += ["a b c d e f g h i j k l m n", "A, b c d e f g h i j k l!"]
    texts += ["1 2 3 4 5 6 7 8 9 0 p q r s", "1 2 3 4 5 6 7 8 9 0 p"]
    rng.shuffle(texts)

    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, make_documents(texts)), tile_bytes=12_000
    )
    cluster_ids = brute_force_classes(texts)
    expected = [
        (doc_id, cluster_id, cluster_ids.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert count_rows_by(
        clusters_df, "doc_id", "class_id", "class_size", "kept"
    ) == Counter(expected)


def test_links_near_duplicates_when_their_only_bucket_has_unrelated_pivot(spark):
    rng = random.Random(3)
    boilerplate = generate_text(rng, 700)
    originals = [f"{boilerplate} {generate_text(rng, 150)}" for _ in range(12)]
    texts = [text for original in originals for text in (original, f"{original} more")]
    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, make_documents(texts)),
        bands=1,
        band_size=1,
        tile_bytes=30_000,
    )
    assert count_rows_by(clusters_df, "doc_id", "class_id") == Counter(
        (doc_id, doc_id - doc_id % 2) for doc_id in range(24)
    )


def test_keeps_one_row_per_cluster_with_edge_cases(spark):
    duplicate_text = generate_text(random.Random(2), 100)
    rows = make_edge_case_documents() + make_documents(
        [duplicate_text] * 300 + ["Two words", "two, WORDS", "words two", "?!", "!?"]
    )
    docs = make_corpus_df(spark, [*rows, (None, duplicate_text, "en", "web")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [
        0,
        300,
        302,
        303,
        304,
        9_000,
        9_002,
        9_003,
        9_004,
        9_005,
        9_005,
        None,
        None,
    ]
    assert count_rows_by(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).isEmpty()
