"""Tests that k-means with a pruned nearest-centroid search matches a brute-force reference."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkledger.llm import clustering
from sparkledger.llm.clustering import Codebook, assign_clusters, cluster_vectors
from sparkledger.llm.common.vectors import to_overflow_safe_integers, quantise
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "vec_id bigint, vector array<double>"


def nearest(vector: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    distances = [
        sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_centroids(
    rows: list[tuple], k: int, iterations: int, seed: int
) -> list[list]:
    def sampling_key(row: tuple) -> tuple:
        return row[0] is None, sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:k]]
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[nearest(vector, centroids)[0]].append(vector)
        means = [
            [sum(axis) // len(members) for axis in zip(*members)]
            for members in clusters
        ]
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    return centroids


def points(offset: int) -> st.SearchStrategy:
    point = st.lists(st.integers(offset - 3, offset + 3), min_size=3, max_size=3)
    return st.lists(point, min_size=1, max_size=12)


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from([0, 10**8, 10**20]).flatmap(
        lambda n: st.tuples(points(n), points(n))
    )
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(case):
    vectors, centroids = case
    actual = Codebook(centroids).nearest(
        to_overflow_safe_integers(np.array(vectors, object))
    )
    assert list(zip(*actual)) == [nearest(vector, centroids) for vector in vectors]


def test_search_prunes_most_centroids_when_means_and_deviations_differ(monkeypatch):
    distance_counts = []
    original_squared_distances = clustering._squared_distances

    def squared_distances_spy(vectors, others):
        distance_counts.append(len(vectors))
        return original_squared_distances(vectors, others)

    monkeypatch.setattr(clustering, "_squared_distances", squared_distances_spy)
    rng = np.random.default_rng(0)
    means = rng.normal(0, 30, (100, 1))
    deviations = rng.uniform(0, 200, (100, 1))
    centroids = rng.normal(means, deviations, (100, 16)).astype(np.int64)
    vectors = centroids.repeat(10, axis=0) + rng.integers(-9, 10, (1000, 16))
    actual = Codebook(centroids.tolist()).nearest(vectors)
    assert list(zip(*actual)) == [
        nearest(vec, centroids.tolist()) for vec in vectors.tolist()
    ]
    assert sum(distance_counts) < 0.1 * len(vectors) * len(centroids)


def test_clusters_match_reference_with_invalid_duplicate_and_huge_vectors(spark):
    regular = list(
        enumerate(np.random.default_rng(0).integers(-9, 9, (300, 4)).tolist())
    )
    valid = (
        regular
        + [(1000 + n, [5, 5, 5, 5]) for n in range(150)]
        + [regular[0], (1, [0, 0, 0, 1])]
    )
    valid += [(None, [-3, 0, 0, 0]), (2000, [2**100, 0, -(2**70), 1])]
    invalid = [None, [], [1.0] * 3, [1.0] * 5]
    invalid += [[x, 1.0, 1.0, 1.0] for x in (None, math.nan, math.inf)]
    rows = [(n, [x / 4 + 0.1 for x in vector]) for n, vector in valid] + [
        (7, v) for v in invalid
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumn(
        "vector", quantise(F.col("vector"), 4)
    )
    df = df.withColumns(
        {name: F.lit("x") for name in [*CONFLICTING_COLUMNS, "cluster", "found"]}
    )

    result = cluster_vectors(
        df.coalesce(3), clusters=12, dimensions=4, iterations=4, seed=2
    )
    centroids = reference_centroids(valid, 12, 4, seed=2)
    expected = [(n, *nearest(vector, centroids), "x") for n, vector in valid]
    assert result.centroids == centroids
    assert result.assigned.columns == df.columns
    assert_same_rows(
        collect_sorted_rows(result.assigned, "vec_id", "cluster", "distance", "found"),
        expected,
    )
    assert result.sizes == [sum(row[1] == n for row in expected) for n in range(12)]
    assert result.inertias == [
        sum(row[2] for row in expected if row[1] == n) for n in range(12)
    ]


def test_duplicate_centroids_stay_empty_and_cluster_count_is_capped_by_row_count(spark):
    df = spark.createDataFrame([(n, [1.0, -2.0]) for n in range(3)], SCHEMA).coalesce(1)
    result = cluster_vectors(df, clusters=5, dimensions=2)
    assert result[1:] == ([[1, -2]] * 3, [3, 0, 0], [0, 0, 0])
    empty_result = cluster_vectors(df.limit(0), clusters=5, dimensions=2)
    assert empty_result.assigned.isEmpty() and empty_result.centroids == []


def test_assigns_new_vectors_to_existing_clusters_and_raises_on_distance_overflow(
    spark,
):
    rows = [(1, [4.0, 0.0]), (2, [1.0]), (3, [1e10, 0.0])]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    assigned_df = assign_clusters(df.filter("vec_id < 3"), [[0, 0], [5, 1]])
    assert collect_sorted_rows(assigned_df, "vec_id", "cluster", "distance") == [
        (1, 1, 2)
    ]
    with pytest.raises(Exception, match="OverflowError"):
        assign_clusters(df, [[0, 0]]).collect()
