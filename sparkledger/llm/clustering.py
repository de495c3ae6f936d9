"""K-means over integer vectors, using equal-average equal-variance nearest neighbour search.

For n components, the squared distance between two vectors is at least n * (mean - mean')^2. Adding
n * (std - std')^2 gives a tighter lower bound (Lee and Chen, 1994; Baek, Jeon and Sung, 1997).
Centroids are sorted by mean and searched outward from each vector's mean. The first bound ends the
search and the second prunes individual centroids, so distances are computed only for the rest.

Distances and centroids are exact integers, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.arrays import run_bounds, struct_array
from sparkledger.llm.common.frames import Workspace, unique_column_name
from sparkledger.llm.common.vectors import (
    to_overflow_safe_integers,
    is_finite,
    to_padded_matrix,
)

# The lower bounds are checked in floating point, with this tolerance relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-9

Centroids = Sequence[Sequence[int]]


class ClusteringResult(NamedTuple):
    """The `assigned` rows, plus the centroids, sizes and inertias indexed by cluster ID."""

    assigned: DataFrame
    centroids: Centroids
    sizes: list[int]
    inertias: list[int]


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    dimensions: int,
    iterations: int = 5,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> ClusteringResult:
    """Run k-means and add each row's `cluster` and squared `distance` to its centroid.

    Centroids are initialised to the vectors with the smallest SHA-256 of `seed:id`, in that order.
    Each iteration sets them to the floor of their cluster's mean; empty clusters are unchanged.
    Vectors are never shuffled: each task emits one partial sum per cluster and component regardless
    of skew, and only `clusters * dimensions` totals are collected to the driver.

    Rows are dropped unless their vector has `dimensions` components, all finite. Duplicate rows and
    IDs are counted each time, and null IDs are picked last as initial centroids. Too few vectors
    yield fewer clusters, and empty input yields none. Existing `cluster` and `distance` columns are
    overwritten.
    """
    if clusters < 1 or dimensions < 1:
        raise ValueError("need at least one cluster and one dimension")
    valid_df = _filter_valid_vectors(vectors, vector_col, dimensions)
    workspace = Workspace(vectors.sparkSession)
    with Workspace(vectors.sparkSession) as scratch:
        valid_df = scratch.keep(valid_df)
        sample_hash = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256
        )
        hashed_df = valid_df.select(sample_hash, vector_col).toDF("draw", "vector")
        initial_rows = hashed_df.orderBy(F.asc_nulls_last("draw"), "vector").take(
            clusters
        )
        centroids = [list(map(int, vector)) for _, vector in initial_rows]
        for _ in range(iterations):
            centroids, previous = (
                _update_centroids(hashed_df.select("vector"), centroids),
                centroids,
            )
            if centroids == previous:
                break
        assigned_df = workspace.keep(
            _with_nearest_centroid(valid_df, centroids, vector_col)
        )

    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    totals_df = assigned_df.groupBy("cluster").agg(F.count("*"), F.sum("distance"))
    for cluster, size, inertia in totals_df.collect():
        sizes[cluster], inertias[cluster] = size, inertia
    return ClusteringResult(assigned_df, centroids, sizes, inertias)


def assign_clusters(
    vectors: DataFrame, centroids: Centroids, vector_col: str = "vector"
) -> DataFrame:
    """Add the nearest of the given centroids as `cluster`, and the squared `distance` to it.

    Ties go to the lowest cluster ID. Rows with a non-finite or wrongly sized vector are dropped.
    A distance that overflows 64 bits raises an error.
    """
    dimensions = len(centroids[0]) if centroids else -1
    return _with_nearest_centroid(
        _filter_valid_vectors(vectors, vector_col, dimensions), centroids, vector_col
    )


class Codebook:
    """A search index of centroids sorted by mean, with an infinite sentinel at each end."""

    def __init__(self, centroids: Centroids) -> None:
        self._centroids = to_overflow_safe_integers(np.array(centroids, object))
        means, stds = _scaled_statistics(self._centroids)
        order = np.argsort(means)
        self._means = np.pad(means[order], 1, constant_values=(-np.inf, np.inf))
        self._deviations = np.pad(stds[order], 1)
        self._numbers = np.pad(order, 1)
        self._longest = np.hypot(means, stds).max()

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid ID and squared distance, using a vectorised search.

        `vectors` must come from `to_overflow_safe_integers`.
        """
        count, (means, stds) = len(vectors), _scaled_statistics(vectors)
        tolerance = _ROUNDING_TOLERANCE * (np.hypot(means, stds) + self._longest)
        best_ids = np.full(count, -1, np.int32)
        radius = np.full(count, np.inf)
        min_distances = np.zeros(count, np.result_type(vectors, self._centroids))
        active = np.arange(count)
        right = np.searchsorted(self._means, means)
        left = right - 1

        for _ in range(len(self._centroids)):
            left_gap = means[active] - self._means[left]
            right_gap = self._means[right] - means[active]
            in_range = np.minimum(left_gap, right_gap) <= radius[active]
            if not in_range.any():
                break
            active = active[in_range]
            step_left = (left_gap <= right_gap)[in_range]
            positions = np.where(step_left, left[in_range], right[in_range])
            left = left[in_range] - step_left
            right = right[in_range] + ~step_left

            mean_diff = means[active] - self._means[positions]
            std_diff = stds[active] - self._deviations[positions]
            is_candidate = np.hypot(mean_diff, std_diff) <= radius[active]
            rows = active[is_candidate]
            centroid_ids = self._numbers[positions[is_candidate]]

            distances = _squared_distances(vectors[rows], self._centroids[centroid_ids])
            wins_tie = (distances == min_distances[rows]) & (
                centroid_ids < best_ids[rows]
            )
            is_better = (
                (best_ids[rows] < 0) | (distances < min_distances[rows]) | wins_tie
            )
            rows = rows[is_better]
            best_ids[rows], min_distances[rows] = (
                centroid_ids[is_better],
                distances[is_better],
            )
            radius[rows] = (
                np.sqrt(min_distances[rows].astype(np.float64)) + tolerance[rows]
            )
        return best_ids, min_distances


def _scaled_statistics(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row means and standard deviations, scaled by sqrt(dimensions) to distance units."""
    scaled = vectors.astype(np.float64) * math.sqrt(vectors.shape[1])
    return scaled.mean(axis=1), scaled.std(axis=1)


def _squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)


def _filter_valid_vectors(
    vectors: DataFrame, vector_col: str, dimensions: int
) -> DataFrame:
    return vectors.filter(
        (F.size(vector_col) == dimensions) & is_finite(F.col(vector_col))
    )


def _with_nearest_centroid(
    df: DataFrame, centroids: Centroids, vector_col: str
) -> DataFrame:
    def find_nearest(vectors: pa.Array) -> pa.Array:
        cluster, distance = Codebook(centroids).nearest(
            to_overflow_safe_integers(to_padded_matrix(vectors))
        )
        return struct_array(cluster=cluster, distance=distance.astype(np.int64))

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    search_udf = F.arrow_udf(
        find_nearest, "cluster int, distance bigint"
    ).asNondeterministic()
    result_col = unique_column_name(df, "found")
    fields = {name: F.col(result_col)[name] for name in ("cluster", "distance")}
    return (
        df.withColumn(result_col, search_udf(vector_col))
        .withColumns(fields)
        .drop(result_col)
    )


def _update_centroids(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Run one k-means iteration over the `vector` column and return the updated centroids."""
    if not centroids:
        return centroids
    codebook = Codebook(centroids)
    shape = (len(centroids), len(centroids[0]))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(shape, np.int64)
        sums = np.zeros(shape, object)
        for batch in batches:
            matrix = to_overflow_safe_integers(to_padded_matrix(batch["vector"]))
            assignments, _ = codebook.nearest(matrix)
            order = np.argsort(assignments)
            bounds = run_bounds(assignments[order])
            cluster_ids = assignments[order[bounds[:-1]]]
            sizes[cluster_ids] += np.diff(bounds)[:, None]
            sums[cluster_ids] += np.add.reduceat(matrix[order], bounds[:-1]).astype(
                object
            )
        cluster, axis = nonempty = np.nonzero(sizes)
        total = pa.array(sums[nonempty].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {"cluster": cluster, "axis": axis, "total": total, "n": sizes[nonempty]}
        )

    partials_df = vectors.mapInArrow(
        compute_partial_sums, "cluster long, axis long, total decimal(38), n long"
    )
    totals_df = partials_df.groupBy("cluster", "axis").agg(F.sum("total"), F.sum("n"))
    updated = [list(centroid) for centroid in centroids]
    for cluster, axis, total, size in totals_df.collect():
        updated[cluster][axis] = int(total) // size
    return updated
