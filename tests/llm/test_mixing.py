from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from farehouse.llm.mixing import (
    assign_round_robin_weights,
    fit_budget,
    apply_mix_plan,
    plan_mix,
    word_count,
)
from farehouse.sources.literals import create_dataframe
from tests.comparing import sort_rows
from tests.llm.corpus import make_documents, make_edge_case_rows


def test_fit_budget_error_matches_brute_force_for_small_budgets():
    rng = random.Random(1)
    for seed in range(200):
        sizes = np.array(sorted(rng.sample(range(60), 4)))
        counts = np.array([rng.randint(1, 5) for _ in sizes])
        budget = rng.randrange(sizes @ counts)
        sampled_counts = fit_budget(sizes, counts, budget, seed)
        subset_sums = (
            np.array(list(product(*(range(count + 1) for count in counts)))) @ sizes
        )
        assert ((0 <= sampled_counts) & (sampled_counts <= counts)).all()
        assert (
            abs(sizes @ sampled_counts - budget) == np.abs(subset_sums - budget).min()
        )


def test_fit_budget_meets_large_budget_exactly_and_samples_lengths_uniformly():
    sizes = np.arange(50, 5000)
    counts = 10**12 // sizes**2 * 100
    budget = int(sizes @ counts) // 3
    sampled_counts = fit_budget(sizes, counts, budget)
    assert sizes @ sampled_counts == budget
    assert sampled_counts / counts == pytest.approx(1 / 3, abs=1e-3)


def count_words_per_source(plan_rows):
    word_counts = Counter()
    for row in plan_rows:
        word_counts[row.row.source, row.source_size, round(row.target, 6)] += (
            row.size * row.copies
        )
    return sort_rows(
        (*source_key, num_words) for source_key, num_words in word_counts.items()
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes_by_source = {
        "B": [1] * 100 + [7] * 100,
        "a": [10, 20, 30, 40, 50],
        "é": [10],
        None: [40, 0],
    }
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    docs = make_documents(
        spark,
        [(doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(rows)],
    )
    plan = plan_mix(
        docs, word_count(docs.text), assign_round_robin_weights(docs, [1, 2, 3])
    )
    assert count_words_per_source(plan.collect()) == [
        ("B", 800, 400, 400),
        ("a", 150, 450, 450),
        ("é", 10, 30, 30),
        (None, 40, 120, 120),
    ]


def test_sampling_equal_length_documents_is_exact_and_deterministic_per_seed(spark):
    docs = make_documents(spark, [(doc_id, "a b") for doc_id in range(5000)])
    weights = create_dataframe(spark, [("web", 1)], "source string, weight int")

    def sample_doc_ids(df, seed):
        return sort_rows(
            apply_mix_plan(
                plan_mix(df, word_count(df.text), weights, 3000, seed=seed)
            ).select("doc_id")
        )

    baseline_ids = sample_doc_ids(docs, 0)
    assert len(set(baseline_ids)) == len(baseline_ids) == 1500
    assert (
        sample_doc_ids(docs.repartition(5), 0)
        == baseline_ids
        != sample_doc_ids(docs, 1)
    )


def test_mix_preserves_columns_of_edge_case_and_duplicate_rows(spark, either_size):
    rows = [
        *((*row, "odd") for row in make_edge_case_rows()),
        *[(None, "a b", "same")] * 10,
        (1, "a", "unweighted"),
        (2, "", "void"),
    ]
    edge_case_word_count = sum(
        len((text or "").split()) for _, text in make_edge_case_rows()
    )
    weights = create_dataframe(
        spark,
        [("odd", 2 * edge_case_word_count), ("same", 6), ("void", 1)],
        "source string, weight long",
    )
    docs = make_documents(spark, rows)
    mixed_df = apply_mix_plan(
        plan_mix(docs, word_count(docs.text), weights, 2 * edge_case_word_count + 6)
    )
    assert sort_rows(mixed_df) == sort_rows(
        make_documents(
            spark, 2 * rows[: len(make_edge_case_rows())] + [(None, "a b", "same")] * 3
        )
    )
