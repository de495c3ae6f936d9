"""Tests that quality counts match a Python reference and the robust fit resists outlier masking."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkledger.llm.quality.outliers import assess_quality
from sparkledger.llm.quality.robust import RobustFit, chi_square_quantile
from sparkledger.llm.quality.statistics import with_text_statistics
from sparkledger.storage.scratch import Scratch
from tests.llm.corpora import (
    Doc,
    documents,
    make_edge_case_docs,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = Random(0)
    fragments = [
        "a ",
        "b ",
        "ab ",
        "a",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "#",
        "<|>",
        "😀",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(500)]
    docs = [*map(Doc, range(502), [*texts, "a a a", "a a a a"]), *make_edge_case_docs()]
    actual = collect_sorted_rows(
        with_text_statistics(documents(spark, docs)), "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        actual, [(doc.doc_id, *reference_quality_counts(doc.text)) for doc in docs]
    )


def test_fit_tolerates_20_percent_outliers_and_returns_mahalanobis_distances(
    spark, scratch
):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 3, 0], [3, 4, 1], [0, 1, 2]])
    centres = {"near": np.zeros(3), "far": np.full(3, 100)}
    inliers = rng.multivariate_normal(np.zeros(3), covariance, 4000)
    contaminated = np.vstack([inliers, rng.normal([6, -6, 0], 0.5, (1000, 3))])
    x = np.vstack([centres["near"] + contaminated, centres["far"] + inliers])
    table = pa.table(
        {"n": range(9000), "group": ["near"] * 5000 + ["far"] * 4000, "x": list(x)}
    )
    points_df = spark.createDataFrame(table)
    fit = RobustFit(points_df.drop("n"), 3, scratch, ridge=1e-6)
    distances_df = fit.with_distance(points_df, F.col("group"), F.col("x"))
    distances = np.array(collect_sorted_rows(distances_df, "n", "distance"))[:, 1]

    for estimate in fit.estimates.collect():
        cholesky = np.zeros((3, 3))
        cholesky[np.tril_indices(3)] = estimate.factor
        group_mask = np.array(table["group"]) == estimate.group
        expected = (
            np.linalg.solve(cholesky, (x[group_mask] - estimate.centre).T) ** 2
        ).sum(axis=0)
        assert estimate.centre == pytest.approx(centres[estimate.group], abs=0.2)
        assert distances[group_mask] == pytest.approx(expected)
        if estimate.group == "far":
            assert cholesky @ cholesky.T == pytest.approx(covariance, abs=0.5)
    is_outlier = distances > chi_square_quantile(0.999, 3)
    assert is_outlier[4000:5000].all()
    assert is_outlier.sum() < 1030


def test_small_groups_match_brute_force_minimum_covariance_determinant(spark, scratch):
    rng = np.random.default_rng(0)
    samples = rng.normal(0, 1, (20, 12, 2)) + rng.normal(0, 50, (20, 1, 2))
    samples[:, :3] += rng.choice([-30, 30], (20, 3, 2)) + rng.normal(0, 9, (20, 3, 2))
    table = pa.table(
        {"group": np.arange(20).repeat(12), "x": list(samples.reshape(-1, 2))}
    )
    fit = RobustFit(spark.createDataFrame(table).coalesce(2), 2, scratch, ridge=1e-9)
    for sample, (_, centre) in zip(
        samples, collect_sorted_rows(fit.estimates, "group", "centre"), strict=True
    ):
        best_subset = min(
            combinations(sample, 9),
            key=lambda x: np.linalg.det(np.cov(x, rowvar=False)),
        )
        assert centre == pytest.approx(np.mean(best_subset, axis=0))


def test_slow_group_keeps_iterating_after_other_groups_converge(spark, scratch, caplog):
    slow_group = np.random.default_rng(0).normal(0, [10, 0.001], (400, 2))
    slow_group[:100, 1] = np.geomspace(0.02, 5, 100)
    x = np.vstack([slow_group, np.tile([[0, 0], [1, 0], [0, 3], [100, 90]], (500, 1))])
    groups = np.concatenate([np.full(400, -1), np.arange(500).repeat(4)])
    points_df = spark.createDataFrame(
        pa.table({"group": groups, "x": list(x)})
    ).coalesce(2)
    fit = RobustFit(points_df, 2, scratch, ridge=1e-9)
    centre = fit.estimates.where("group = -1").first().centre
    assert centre == pytest.approx(slow_group[100:].mean(axis=0))
    assert not fit.unsettled and "still move" not in caplog.text
    assert RobustFit(points_df, 2, scratch, max_steps=1).unsettled == 1002
    assert "1002 estimates still move" in caplog.text


def test_assesses_quality_per_group_without_python_udfs(spark, monkeypatch):
    rng = Random(0)
    plans = []
    original_keep = Scratch.keep

    def record_plan_and_keep(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_keep(scratch, df)

    def generate_table_text() -> str:
        return generate_text(rng, 150).replace(" ", " | ")

    inliers = [Doc(1, generate_text(rng, rng.randint(50, 600))) for _ in range(300)]
    inliers += [Doc(1, generate_table_text(), None, "tables") for _ in range(40)]
    inliers += [
        Doc(1, generate_table_text(), "en", f"{n} tables")
        for n in (24, 25)
        for _ in range(n)
    ]
    inliers += [
        Doc(1, generate_text(rng, 100), source="more prose") for _ in range(150)
    ]
    inliers += [Doc(1, generate_text(rng, 50), source="rare")]
    outliers = [Doc(2, generate_table_text()) for _ in range(20)]
    outliers += [
        Doc(2, generate_text(rng, 150).upper()),
        Doc(2, generate_table_text(), source="rare"),
    ]
    base_failures = [
        Doc(3, generate_text(rng, 49)),
        Doc(3, f"{generate_text(rng, 49)} {'ha ' * 51}"),
    ]
    docs_df = documents(
        spark, inliers + outliers + base_failures + make_edge_case_docs()
    )

    monkeypatch.setattr(Scratch, "keep", record_plan_and_keep)
    assessed_df = assess_quality(docs_df)
    outcome_counts = Counter(
        collect_sorted_rows(assessed_df, "doc_id", "base_failed", "kept")
    )
    assert outcome_counts.total() == docs_df.count()
    assert outcome_counts[1, False, True] == len(inliers)
    assert outcome_counts[2, False, False] == len(outliers)
    assert outcome_counts[3, True, False] == len(base_failures)
    assert outcome_counts[9000, True, False] == outcome_counts[9001, True, False] == 1
    assert outcome_counts[9005, False, True] == outcome_counts[9010, False, True] == 1
    assert outcome_counts[9008, False, True] == 2
    plans.append(assessed_df._jdf.queryExecution().executedPlan().toString())
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("docs", [[], [Doc(1, generate_text(Random(0), 80).upper())]])
def test_empty_or_single_document_corpus_has_no_outliers(spark, docs):
    assessed_df = assess_quality(documents(spark, docs))
    assert collect_sorted_rows(assessed_df, "distance", "kept") == [
        (pytest.approx(0), True)
    ] * len(docs)


@pytest.mark.parametrize(
    ("chance", "freedom", "value"), [(0.95, 1, 3.841), (0.999, 5, 20.515)]
)
def test_chi_square_quantiles_match_tabulated_values(chance, freedom, value):
    assert chi_square_quantile(chance, freedom) == pytest.approx(value, abs=1e-3)
