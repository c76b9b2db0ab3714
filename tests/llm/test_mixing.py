import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_corpus_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
    count_rows_by,
)
from turnledger.llm import mixing


def make_sized_documents(sizes, source, first_id):
    return make_documents(["w " * size for size in sizes], source, first_id)


def collect_totals_by_source(plan_df):
    totals_df = plan_df.groupBy("source").agg(F.max("target"), F.sum("taken"))
    return {
        source: (target, sampled) for source, target, sampled in totals_df.collect()
    }


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_total_closest_to_budget(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    totals = {
        int(lengths @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert selected_counts @ lengths == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_meets_trillion_scale_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(50, 20_050)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) * 3 // 7
    selected_counts = mixing.fit_budget(lengths, counts, budget, seed=4)
    assert selected_counts @ lengths == budget
    assert selected_counts / counts == pytest.approx(3 / 7, abs=0.001)


def test_redistributes_capped_source_shortfall_by_weight(spark):
    rows = (
        make_sized_documents([10] * 10, "B", 0)
        + make_sized_documents([10] * 40, "a", 100)
        + make_sized_documents(range(1, 45), None, 200)
    )
    plan_df = mixing.plan_mix(
        make_corpus_df(spark, rows), (5, 2, 1), budget_share=1.5, max_epochs=2
    )
    # The budget is 2,235 words. "B" is capped at 200; "a" would get 1,357 of the remainder but is capped at 800.
    assert collect_totals_by_source(plan_df) == {
        "B": (200, 200),
        "a": (800, 800),
        None: (1_235, 1_235),
    }


def test_named_weights_exclude_unlisted_sources(spark):
    rows = (
        make_sized_documents(range(1, 41), "a", 0)
        + make_sized_documents(range(1, 41), None, 100)
        + make_sized_documents(range(1, 41), "c", 200)
    )
    plan_df = mixing.plan_mix(
        make_corpus_df(spark, rows), {"a": 2, None: 1, "absent": 9}, budget_share=0.25
    )
    assert collect_totals_by_source(plan_df) == {
        "a": (410, 410),
        None: (205, 205),
        "c": (0, 0),
    }


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = make_corpus_df(spark, make_sized_documents([7] * 200, "a", 0))

    def sample_doc_ids(df, seed):
        return count_rows_by(
            mixing.plan_mix(df, [1], 0.5, seed=seed).filter("copies > 0"), "doc_id"
        )

    baseline = sample_doc_ids(docs, 1)
    assert len(baseline) == 100
    assert baseline == sample_doc_ids(docs.repartition(3), 1) != sample_doc_ids(docs, 2)


def test_mix_matches_plan_with_edge_cases_and_many_duplicates(spark):
    rows = (
        make_edge_case_documents()
        + [(1, generate_text(random.Random(5), 100), "en", "copies")] * 801
    )
    docs = make_corpus_df(spark, rows)
    mix_settings = {"weights": [1], "budget_share": 1.5, "max_epochs": 2}
    plan_df = mixing.plan_mix(docs, **mix_settings)
    assert sorted(row.size for row in plan_df.collect()) == sorted(
        len(split_on_whitespace(row[1])) for row in rows
    )
    assert plan_df.filter("copies > 2 OR size = 0 AND copies > 0").isEmpty()
    target, sampled = collect_totals_by_source(plan_df)["copies"]
    assert abs(target - sampled) <= 50

    mixed_df = mixing.mix_sources(docs, **mix_settings)
    assert mixed_df.dtypes == docs.dtypes
    planned_copies = plan_df.groupBy("doc_id").sum("copies").collect()
    assert count_rows_by(mixed_df, "doc_id") == {
        (doc_id,): copies for doc_id, copies in planned_copies if copies
    }


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix_sources(make_corpus_df(spark, []), [1]).isEmpty()
