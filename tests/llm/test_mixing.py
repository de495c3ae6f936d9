"""Tests that data mixtures are deterministic and as close to target as whole documents allow."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkledger import session
from sparkledger.llm import mixing
from sparkledger.llm.mixing import fit_budget, plan_mixture, repeat_documents
from sparkledger.llm.queries import rotating_weights, word_count
from tests.llm.corpora import Doc, documents, make_edge_case_docs, words_of
from tests.support import get_final_plan, collect_sorted_rows


def allocate_budget_by_weight(sizes: dict, weights: dict, budget: int) -> dict:
    targets = {
        source: budget * weights[source] / sum(weights.values()) for source in weights
    }
    capped = {
        source: 3 * sizes[source]
        for source in weights
        if targets[source] > 3 * sizes[source]
    }
    if not capped:
        return targets
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return capped | allocate_budget_by_weight(
        sizes, remaining_weights, budget - sum(capped.values())
    )


def make_skewed_source_docs() -> list[Doc]:
    rng = Random(0)
    sources = (
        ["Z"] * 1500
        + ["a"] * 6
        + ["b"] * 200
        + ["é"] * 400
        + ["😀"] * 170
        + [None] * 300
    )
    docs = [Doc(n, "w " * rng.randint(1, 150), "en", s) for n, s in enumerate(sources)]
    return [
        *docs,
        Doc(5000, None, "en", "nothing"),
        *make_edge_case_docs(long_words=2000),
    ]


def test_mixture_meets_capped_source_targets_and_is_deterministic(spark):
    docs, sizes = make_skewed_source_docs(), Counter()
    for doc in docs:
        sizes[doc.source] += len(words_of(doc.text))
    weights = {"Z": 1, "a": 2, "b": 3, "nothing": 1, "web": 2, "é": 3, "😀": 1, None: 2}
    targets = allocate_budget_by_weight(sizes, weights, sizes.total())
    assert (
        2
        < sum(targets[source] == 3 * sizes[source] for source in sizes)
        < len(sizes) - 2
    )

    def collect_plan(docs_df) -> list[tuple]:
        plan_df = plan_mixture(docs_df, rotating_weights(docs_df), word_count())
        return collect_sorted_rows(
            plan_df, "doc_id", "source", "size", "source_size", "target", "copies"
        )

    rows = collect_plan(documents(spark, docs))
    sampled_sizes = Counter()
    assert len(rows) == len(docs)
    for _, source, size, source_size, target, copies in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= copies <= 3
        sampled_sizes[source] += size * copies
    assert all(abs(sampled_sizes[source] - targets[source]) <= 0.5 for source in sizes)
    assert (
        collect_plan(documents(spark, reversed(docs), partitions=5, clashing=False))
        == rows
    )


def test_samples_duplicate_rows_individually_and_excludes_unweighted_sources(spark):
    docs_df = documents(
        spark, [*[Doc(1, "x" * 10)] * 1000, Doc(2, "x", source="unlisted")]
    )
    weights_df = spark.sql("SELECT 'web' AS source, 0.5 AS weight")
    plan_df = plan_mixture(docs_df, weights_df, F.col("n_chars"), budget=12_343)
    counts_df = repeat_documents(plan_df).groupBy("doc_id", "epoch").count()
    assert collect_sorted_rows(counts_df) == [(1, 0, 1000), (1, 1, 234)]


def test_shuffles_texts_only_when_broadcast_limit_is_exceeded(spark, monkeypatch):
    docs_df = documents(spark, [Doc(n, "word " * (n % 7)) for n in range(300)])
    weights_df = spark.sql("SELECT 'web' AS source, 1 AS weight")
    rows_by_limit = {}
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit in (mixing.BROADCAST_BYTES, 0):
            monkeypatch.setattr(mixing, "BROADCAST_BYTES", limit)
            plan_df = plan_mixture(docs_df, weights_df, word_count(), budget=500)
            assert ("Exchange hashpartitioning" in get_final_plan(plan_df)) == (
                limit == 0
            )
            rows_by_limit[limit] = collect_sorted_rows(
                plan_df, "doc_id", "size", "copies"
            )
    assert sum(size * copies for _, size, copies in rows_by_limit[0]) == 500
    assert len(set(map(tuple, rows_by_limit.values()))) == 1


def test_empty_input_produces_empty_plan(spark):
    docs_df = documents(spark, [])
    assert plan_mixture(docs_df, rotating_weights(docs_df), word_count()).isEmpty()


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
def test_fit_budget_selects_subset_closest_to_budget(size_counts, budget_fraction):
    sizes = np.array(list(size_counts), np.int64)
    available = np.array(list(size_counts.values()), np.int64)
    budget = int(budget_fraction * (sizes @ available))
    selected = fit_budget(sizes, available, budget, seed=0)
    subsets = product(*(range(count + 1) for count in available))
    assert ((selected >= 0) & (selected <= available)).all()
    assert abs(sizes @ selected - budget) == min(
        abs(sizes @ counts - budget) for counts in subsets
    )


def test_large_budget_is_met_exactly_with_lengths_sampled_proportionally():
    sizes = np.arange(50, 2050)
    available = np.full(2000, 10**7)
    budget = int(sizes @ available) // 3 + 1
    selected = fit_budget(sizes, available, budget, seed=0)
    assert sizes @ selected == budget
    assert selected / available == pytest.approx(1 / 3, abs=1e-3)
