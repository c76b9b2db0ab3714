import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    make_corpus_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
    count_rows_by,
)
from turnledger.llm import quality

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def generate_text_with_symbols(rng, n_words):
    return " ".join(
        word + "#" * rng.randint(0, 2) for word in generate_text(rng, n_words).split()
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    alphabet = [
        "a",
        "b",
        "é",
        "😀",
        "#",
        "<",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 400))) for _ in range(150)]
    half_repeated = " ".join(["x"] * 30 + [f"w{i}" for i in range(30)])
    rows = (
        make_documents([*texts, "a a a a", "a b", half_repeated, f"x {half_repeated}"])
        + make_edge_case_documents()
    )
    evaluated_df = quality.evaluate_quality(make_corpus_df(spark, rows))
    assert count_rows_by(
        evaluated_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == Counter((row[0], *brute_force_quality_metrics(row[1])) for row in rows)
    assert evaluated_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_per_source_thresholds_reject_only_outliers(spark):
    rng = random.Random(2)
    rows = make_documents(
        [generate_text(rng, rng.randint(60, 300)) for _ in range(500)]
    )
    rows += make_documents(
        [generate_text_with_symbols(rng, 200) for _ in range(120)], "code", 1_000
    )
    rows += [
        (2_000, generate_text_with_symbols(rng, 200), "en", "web"),
        (2_001, generate_text_with_symbols(rng, 200), "en", "tiny"),
    ]
    rows += [
        (
            2_002,
            " ".join(generate_text(rng, 8).replace(" ", "") for _ in range(80)),
            "en",
            "web",
        )
    ]
    rejected_df = quality.evaluate_quality(make_corpus_df(spark, rows)).filter(
        "NOT kept"
    )
    assert dict(rejected_df.select("doc_id", "outliers").collect()) == {
        2_000: ["symbols"],
        2_001: ["symbols"],
        2_002: ["word_length"],
    }


def test_merged_sketches_estimate_quartiles_within_one_percent(spark):
    rng = random.Random(3)
    texts = [
        " ".join("x" * rng.randint(1, max_length) for _ in range(9))
        for max_length in range(1, 201)
    ]
    metrics_df = quality.compute_quality_metrics(
        make_corpus_df(spark, make_documents(texts))
    )
    partial_sketches = [
        quality.build_quantile_sketches(metrics_df.filter(col("doc_id") % 2 == parity))
        for parity in (0, 1)
    ]
    merged_df = quality.merge_sketches(partial_sketches[0].union(partial_sketches[1]))
    assert count_rows_by(merged_df, "*") == count_rows_by(
        quality.build_quantile_sketches(metrics_df), "*"
    )

    quartiles = (
        quality.compute_quartiles(merged_df).filter("signal = 'word_length'").first()
    )
    expected = np.quantile(
        [len(text.replace(" ", "")) / 9 for text in texts],
        [0.25, 0.75],
        method="inverted_cdf",
    )
    assert [quartiles.lower, quartiles.upper] == pytest.approx(expected, rel=0.01)


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    metrics_df = quality.compute_quality_metrics(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)


def test_filtering_preserves_duplicate_rows_and_schema(spark):
    docs = make_corpus_df(spark, make_edge_case_documents())
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert count_rows_by(filtered_df, "doc_id") == {
        (9_004,): 1,
        (9_005,): 3,
        (None,): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(make_corpus_df(spark, [])).isEmpty()
