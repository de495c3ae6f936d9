"""Tests that top-k search matches brute force while pruning most candidate pairs."""

from __future__ import annotations

import math
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkledger.llm import search
from sparkledger.llm.common.vectors import quantise
from sparkledger.llm.search import METRICS, segment_statistics, top_k
from tests.support import collect_sorted_rows


def reference_nearest_neighbors(
    vectors: dict, query_ids, k: int, metric: str = "inner_product"
) -> list[tuple]:
    def compute_score(left, right) -> int:
        if metric == "euclidean":
            return -sum((a - b) ** 2 for a, b in zip_longest(left, right, fillvalue=0))
        return sum(a * b for a, b in zip(left, right))

    rows = []
    for query_id in sorted(query_ids):
        ranked = sorted(
            (-compute_score(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(ranked[:k], start=1)
        ]
    return rows


def generate_random_walks(count: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(0).integers(-9, 10, (count, dimensions)).cumsum(axis=1)


@pytest.mark.parametrize("metric", METRICS)
def test_matches_brute_force_across_blocks_with_ties(spark, metric):
    tied_vectors = np.random.default_rng(1).integers(-1, 2, (40, 37)).repeat(4, axis=0)
    vectors = dict(
        enumerate(
            np.vstack(
                [tied_vectors, generate_random_walks(300, 37), 0 * tied_vectors[:9]]
            ).tolist()
        )
    )
    table = pa.table({"vec_id": list(vectors), "vector": list(vectors.values())})
    vectors_df = spark.createDataFrame(table).withColumns(
        {"id": F.lit("x"), "score": F.lit("x")}
    )
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    result_df = top_k(
        queries_df, vectors_df, 5, metric, skip_own_id=True, block_components=4000
    )
    assert collect_sorted_rows(result_df) == reference_nearest_neighbors(
        vectors, range(0, len(vectors), 7), 5, metric
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.25]),
        (1, [0.5, 0.25]),
        (2, [0.25, 1.0]),
        (2, [0.75, 1.0]),
        (3, [0.5]),
        (4, []),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [1.0, -math.inf]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    vectors_df = embeddings_df.withColumn("vector", quantise(F.col("embedding"), 256))
    valid_vectors = {0: [256, -1], 1: [128, 64], 2: [64, 256], 3: [128, 0], 4: [0, 0]}
    assert collect_sorted_rows(
        top_k(vectors_df, vectors_df, 5, skip_own_id=True)
    ) == reference_nearest_neighbors(valid_vectors, valid_vectors, 5)


def test_large_magnitude_vectors_raise_only_if_returned_score_overflows(spark):
    embeddings = {0: [1, 0], 1: [7e6, 0], 2: [0.5, 0], 50: [0, 7e6]}
    embeddings |= {3: [-(2.0**90), 2.0**-8], 4: [3, 7e6]}
    table = pa.table(
        {"vec_id": list(embeddings), "embedding": list(embeddings.values())}
    )
    vectors_df = spark.createDataFrame(table).withColumn(
        "vector", quantise(F.col("embedding"), 256)
    )
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    quantised = {
        vec_id: [int(256 * x) for x in vector] for vec_id, vector in embeddings.items()
    }
    assert collect_sorted_rows(
        top_k(queries_df, vectors_df, 4, skip_own_id=True)
    ) == reference_nearest_neighbors(quantised, [0, 50], 4)
    with pytest.raises(Exception, match="a score of query 0 does not fit"):
        top_k(queries_df, vectors_df, 5, skip_own_id=True).collect()


@pytest.mark.parametrize("metric", METRICS)
def test_prunes_most_block_pairs_before_shuffle(spark, rows_written, metric):
    rng = np.random.default_rng(0)
    dispersed_vectors = rng.integers(-9, 10, (2000, 8)) + rng.integers(
        1, 3000, (2000, 1)
    )
    vectors = dict(enumerate([*dispersed_vectors.tolist(), [1] * 200_000]))
    table = pa.table({"vec_id": list(vectors), "vector": list(vectors.values())})
    vectors_df = spark.createDataFrame(table)
    result_df = top_k(
        vectors_df.filter("vec_id % 20 = 1"),
        vectors_df,
        3,
        metric,
        True,
        block_components=8 * 16,
    )
    expected = reference_nearest_neighbors(vectors, range(1, 200, 20), 3, metric)
    assert collect_sorted_rows(result_df.filter("query_id < 200")) == expected

    _, num_blocks, num_query_blocks, _, num_extra_pairs = rows_written
    assert (
        num_blocks < 2100 / 16 + 10
    ), "the wide vector should leave the other blocks as they are"
    assert num_query_blocks + num_extra_pairs < 0.4 * num_query_blocks * (
        num_blocks - num_query_blocks
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_row_df = spark.createDataFrame(pa.table({"vec_id": [1], "vector": [[1, 2]]}))
    assert top_k(single_row_df, single_row_df.limit(0), 3).isEmpty()
    assert top_k(single_row_df.limit(0), single_row_df, 3).isEmpty()


def test_lower_bounds_tighten_with_finer_segments_and_never_exceed_distance():
    vectors = generate_random_walks(200, 50)
    levels = [*(segment_statistics(vectors, length) for length in (32, 8, 2)), vectors]
    distances = [((level[1:] - level[:-1]) ** 2).sum(axis=1) for level in levels]
    assert (np.diff(distances, axis=0) >= -1e-6).all()


def test_prunes_most_pairs_before_exact_scoring(monkeypatch):
    pair_counts = []
    original_full_products = search._full_products

    def full_products_spy(queries, candidates, query_indices, candidate_indices):
        pair_counts.append(len(query_indices))
        return original_full_products(
            queries, candidates, query_indices, candidate_indices
        )

    monkeypatch.setattr(search, "_full_products", full_products_spy)
    vectors = dict(enumerate(generate_random_walks(3000, 64).tolist()))
    table = pa.table({"id": list(vectors), "vector": list(vectors.values())})
    blocks = (search._VectorBlock(table[:10]), search._VectorBlock(table))
    thresholds = np.full(10, search._NO_THRESHOLD)
    result = search._search_block(*blocks, thresholds, 5, "euclidean", skip_own=True)
    expected = reference_nearest_neighbors(vectors, range(10), 5, "euclidean")
    assert result["id"].to_pylist() == [row[2] for row in expected]
    assert sum(pair_counts) < 0.05 * 10 * len(vectors)
