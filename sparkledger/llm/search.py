"""Exact top-k search over integer-valued vectors, pruned by segment means and standard deviations.

Split two vectors into segments of n components. Their squared distance is at least the sum over the
segments of n * ((mean - mean')^2 + (deviation - deviation')^2) (Hwang, Han and Ahn, 2012). As the
inner product is (|q|^2 + |x|^2 - distance^2) / 2, the same sum gives an upper bound on it. Shorter
segments cost more but give tighter bounds, so they are applied from coarse to fine:

1. The coarsest segment is the whole vector. Both sides are sorted into blocks by its statistics.
2. Each query block is searched against its most promising candidate block. A query's k-th score
   there becomes its pruning threshold (the `bar` column).
3. Any other block pair is shuffled only if its upper bound reaches at least one query's threshold.
4. Within a block pair, progressively shorter segments prune individual candidates, and the
   remaining ones are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.arrays import run_bounds
from sparkledger.llm.common.frames import Workspace
from sparkledger.llm.common.vectors import (
    MAX_EXACT_DOUBLE_INT,
    to_overflow_safe_integers,
    is_finite,
    to_padded_matrix,
)
from sparkledger.operators.groups import top_per_group
from sparkledger.operators.pairing import join_group_members, salt_members

METRICS = ("inner_product", "euclidean")

# Maximum vector components per query or candidate block. A block always holds at least one vector.
BLOCK_COMPONENTS = 1 << 21

# Scores are clipped to this magnitude. Reaching it is an error only if the score is in the result.
_OVERFLOW_SENTINEL = 2**63 - 1
_NO_THRESHOLD = -(2**63)

# Dense matrix multiplication beats per-pair products until less than this fraction of pairs remain.
_SPARSE_FRACTION = 1 / 32

_PAIR_BATCH_SIZE = 1 << 18
_COMPONENT_BATCH_SIZE = 1 << 16
_ROUNDING_TOLERANCE = 1e-9
_BLOCK_KEYS = ["query_block", "row_block"]
_STATISTICS = ("mean", "deviation")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_own_id: bool = False,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` best candidates per query, as `query_id`, `rank`, `id_col` and `score`.

    The score is the inner product or the negated squared distance. Ties go to the smaller id.
    Neither side has to fit on one machine, and identical vectors can span multiple blocks.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. All other
    rows are searched regardless of magnitude, but a result score that overflows 64 bits raises an
    error. Shorter vectors are zero-padded. Rows are deduplicated by integer id, keeping the
    lexicographically smallest vector. No other columns are read. If either input is empty, so is
    the result.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"need k >= 1 and one of the metrics {METRICS}")
    workspace = Workspace(queries.sparkSession)
    is_query = F.col("asks")
    columns = F.col(id_col).cast("bigint"), vector_col
    combined = queries.select(F.lit(True), *columns).union(
        candidates.select(F.lit(False), *columns)
    )
    vectors = workspace.keep(
        _assign_blocks(combined.toDF("asks", "id", "vector"), block_components)
    )
    pairs = _build_block_pairs(vectors, metric, k, workspace)

    def search_cogroup(query_table: pa.Table, rows: pa.Table) -> pa.Table:
        query_table = query_table.sort_by("id")
        rows = rows.sort_by("id")
        # Subtract 1 because a candidate that ties with another block's threshold may win on id.
        thresholds = query_table["bar"].fill_null(-_OVERFLOW_SENTINEL).to_numpy() - 1
        with np.errstate(over="ignore", invalid="ignore"):
            return _search_block(
                _VectorBlock(query_table),
                _VectorBlock(rows),
                thresholds,
                k,
                metric,
                skip_own_id,
            )

    def search_block_pairs(query_vectors: DataFrame, pairs: DataFrame) -> DataFrame:
        left = _replicate_to_block_pairs(query_vectors, pairs, "query_block")
        right = _replicate_to_block_pairs(vectors, pairs, "row_block")
        return (
            left.groupBy(_BLOCK_KEYS)
            .cogroup(right.groupBy(_BLOCK_KEYS))
            .applyInArrow(search_cogroup, "query_id bigint, id bigint, score bigint")
        )

    best_row_block = F.max_by("row_block", F.struct("appeal", "row_block")).alias(
        "row_block"
    )
    seed_pairs = workspace.keep(pairs.groupBy("query_block").agg(best_row_block))
    query_vectors = vectors.filter(is_query)
    seed_matches = workspace.keep(
        search_block_pairs(
            query_vectors.withColumn("bar", F.lit(None).cast("bigint")), seed_pairs
        )
    )

    kth_score = F.when(F.count("*") == k, F.min("score")).alias("bar")
    query_vectors = query_vectors.join(
        seed_matches.groupBy(F.col("query_id").alias("id")).agg(kth_score), "id", "left"
    )
    min_threshold = F.min(F.coalesce("bar", F.lit(-math.inf))).alias("bar")
    block_thresholds = query_vectors.groupBy(F.col("block").alias("query_block")).agg(
        min_threshold
    )
    viable_pairs = pairs.join(block_thresholds, "query_block").filter(
        F.col("promise") >= F.col("bar")
    )
    remaining_pairs = workspace.keep(
        viable_pairs.select(_BLOCK_KEYS).join(seed_pairs, _BLOCK_KEYS, "left_anti")
    )

    matches = seed_matches.union(search_block_pairs(query_vectors, remaining_pairs))
    score = F.col("score")
    top_matches = top_per_group(matches, "query_id", [-score, F.col("id")], k, "rank")
    error_message = F.format_string(
        "a score of query %d does not fit 64 bits", "query_id"
    )
    checked_score = F.when(F.abs(score) < _OVERFLOW_SENTINEL, score).otherwise(
        F.raise_error(error_message)
    )
    return top_matches.select(
        "query_id", "rank", F.col("id").alias(id_col), checked_score.alias("score")
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return the mean and standard deviation of each segment of each vector.

    Values are scaled so that distances between output rows are lower bounds on the true distances.
    """
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
    )
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


def _assign_blocks(vectors: DataFrame, block_components: int) -> DataFrame:
    """Deduplicate the valid vectors and add their scaled `mean` and `deviation`, and a `block`.

    Vectors in a block come from the same side and have the same `width` and similar norms. Widths
    are powers of two, so no vector is padded to more than twice its size.
    """
    valid = vectors.filter(F.col("id").isNotNull() & is_finite(F.col("vector")))
    deduplicated = valid.groupBy("asks", "id").agg(F.min("vector").alias("vector"))
    width = F.pow(2, F.ceil(F.log2(F.greatest(F.size("vector"), F.lit(1)))))
    total = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x)
    sum_of_squares = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    with_stats = deduplicated.withColumns(
        {"width": width, "mean": total / F.sqrt(width), "norm": F.sqrt(sum_of_squares)}
    )

    norm = F.col("norm")
    mean = F.col("mean")
    width = F.col("width")
    ordered = with_stats.orderBy("asks", width, F.rint(2 * F.log2(norm)), mean, "id")
    capacity = F.greatest(F.floor(block_components / width), F.lit(1))
    block_number = F.call_function(
        "div", F.monotonically_increasing_id(), capacity
    ).alias("number")
    deviation = F.sqrt(F.greatest(norm * norm - mean * mean, F.lit(0.0)))
    return ordered.withColumns(
        {"block": F.struct("asks", width, block_number), "deviation": deviation}
    )


def _build_block_pairs(
    vectors: DataFrame, metric: str, k: int, workspace: Workspace
) -> DataFrame:
    """Cross join query and candidate blocks, rating each pair from block-level statistics only.

    `promise` is an upper bound on the pair's scores. `appeal` is a heuristic sort key that favours
    pairs likely to yield a high pruning threshold.
    """
    margin = math.sqrt(_ROUNDING_TOLERANCE) * F.col("norm")
    ranges = [
        F.array(F.min(F.col(name) - margin), F.max(F.col(name) + margin)).alias(name)
        for name in _STATISTICS
    ]
    block_stats = vectors.groupBy("block").agg(F.count("*").alias("rows"), *ranges)
    is_query = F.col("block.asks")
    block_stats, num_row_blocks = workspace.keep_measured(
        block_stats, F.count_if(~is_query)
    )

    global_group_columns = {"key": F.lit(0), "size": F.lit(max(num_row_blocks, 1))}
    row_blocks = (
        block_stats.filter(~is_query)
        .select(F.struct("*").alias("row"))
        .withColumns(global_group_columns)
    )
    query_blocks = block_stats.filter(is_query).select(F.struct("*").alias("query"))
    group = F.struct(
        *[value.alias(name) for name, value in global_group_columns.items()]
    )
    query, row = F.col("query"), F.col("row")

    def upper_bound_term(name: str) -> Column:
        query_range, row_range = query[name], row[name]
        if metric == "inner_product":
            return F.greatest(
                *[query_range[i] * row_range[j] for i in (0, 1) for j in (0, 1)]
            )
        return -F.pow(
            F.greatest(
                query_range[0] - row_range[1], row_range[0] - query_range[1], F.lit(0.0)
            ),
            2,
        )

    def midpoint_term(name: str) -> Column:
        query_mid, row_mid = (
            (stats[name][0] + stats[name][1]) / 2 for stats in (query, row)
        )
        return (
            query_mid * row_mid
            if metric == "inner_product"
            else -F.pow(query_mid - row_mid, 2)
        )

    # Statistics computed over different widths are not comparable, so they give no bound.
    same_width = query["block"]["width"] == row["block"]["width"]
    upper_bound = F.when(same_width, sum(map(upper_bound_term, _STATISTICS))).otherwise(
        math.inf
    )
    priority = F.struct(
        row["rows"] > k, same_width, sum(map(midpoint_term, _STATISTICS))
    )
    pairs = join_group_members(query_blocks, group, salt_members(row_blocks, "row"))
    scored_pairs = pairs.select(query["block"], row["block"], upper_bound, priority)
    return scored_pairs.toDF(*_BLOCK_KEYS, "promise", "appeal")


def _replicate_to_block_pairs(
    vectors: DataFrame, pairs: DataFrame, side: str
) -> DataFrame:
    """Replicate each vector once per block pair whose `side` column matches its block."""
    joined = vectors.withColumnRenamed("block", side).join(pairs, side)
    columns = [
        name for name in (*_BLOCK_KEYS, "id", "vector", "bar") if name in joined.columns
    ]
    # Both sides of the cogroup share lineage, so re-alias the columns to avoid ambiguous references.
    return joined.select(columns).toDF(*columns)


class _VectorBlock:
    """A block of vectors: their `ids`, original values (`stored`) and float64 values (`doubles`)."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["id"].to_numpy()
        self.stored = to_padded_matrix(rows["vector"])
        self.doubles = self.stored.astype(np.float64, copy=False)
        self.squared_norms = np.einsum("ij,ij->i", self.doubles, self.doubles)

    def levels(self, width: int) -> list[np.ndarray]:
        """Return segment statistics from coarse to fine.

        Segments of length two are skipped because they would cost as much as exact scoring.
        """
        lengths = [4**power for power in range((width.bit_length() - 1) // 2, 0, -1)]
        return [
            segment_statistics(self.doubles[:, :width], length) for length in lengths
        ]


def _search_block(
    queries: _VectorBlock,
    rows: _VectorBlock,
    thresholds: np.ndarray,
    k: int,
    metric: str,
    skip_own: bool,
) -> pa.Table:
    """Return each query's top `k` rows that score above its threshold.

    Rows are scanned in growing batches, and `thresholds` is raised in place as matches are found.
    """
    width = min(queries.doubles.shape[1], rows.doubles.shape[1])
    levels, start = list(zip(queries.levels(width), rows.levels(width))), 0
    top_queries = top_rows = top_scores = np.empty(0, np.int64)
    while start < len(rows.ids) and len(thresholds):
        end = min(
            start + min(start + k, max(_PAIR_BATCH_SIZE // len(thresholds), k)),
            len(rows.ids),
        )
        min_products = _min_inner_products(
            queries.squared_norms, rows.squared_norms[start:end], thresholds, metric
        )
        query_idx, row_idx = _prune_pairs(
            [(query_stats, row_stats[start:end]) for query_stats, row_stats in levels],
            min_products,
        )
        query_matrix = queries.doubles[:, :width]
        row_matrix = rows.doubles[start:end, :width]
        products = _full_products(query_matrix, row_matrix, query_idx, row_idx)
        is_viable = ~(products < min_products[query_idx, row_idx])
        query_idx = query_idx[is_viable]
        row_idx = row_idx[is_viable] + start

        scores = _exact_scores(
            queries, rows, query_idx, row_idx, products[is_viable], metric
        )
        # Rows are scanned in ascending id order, so a score equal to the threshold loses the tie.
        is_match = (scores > thresholds[query_idx]) & ~(
            skip_own & (queries.ids[query_idx] == rows.ids[row_idx])
        )
        top_queries = np.append(top_queries, query_idx[is_match])
        top_rows = np.append(top_rows, row_idx[is_match])
        top_scores, start = np.append(top_scores, scores[is_match]), end
        if len(top_scores) > 1.25 * k * len(thresholds) or start == len(rows.ids):
            order = np.lexsort((top_rows, -top_scores, top_queries))
            query_bounds = run_bounds(top_queries[order])
            rank = np.arange(len(order)) - np.repeat(
                query_bounds[:-1], np.diff(query_bounds)
            )
            kth_idx = order[rank == k - 1]
            top_idx = order[rank < k]
            thresholds[top_queries[kth_idx]] = top_scores[kth_idx]
            top_queries = top_queries[top_idx]
            top_rows = top_rows[top_idx]
            top_scores = top_scores[top_idx]
    return pa.table(
        {
            "query_id": queries.ids[top_queries],
            "id": rows.ids[top_rows],
            "score": top_scores,
        }
    )


def _min_inner_products(
    of_queries: np.ndarray, of_rows: np.ndarray, thresholds: np.ndarray, metric: str
) -> np.ndarray:
    """Return the inner product below which each pair cannot beat its query's threshold.

    `of_queries` and `of_rows` hold the squared norms of the two sides.
    """
    squared_norm_sums = of_queries[:, None] + of_rows
    min_scores = np.where(thresholds == _NO_THRESHOLD, -np.inf, thresholds)[:, None]
    return (
        min_scores
        if metric == "inner_product"
        else (min_scores + squared_norm_sums) / 2
    ) - _ROUNDING_TOLERANCE * squared_norm_sums


def _prune_pairs(
    levels: list[tuple[np.ndarray, np.ndarray]], min_products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the pairs that pass every pruning level.

    Segment statistics preserve norms, so their inner product is an upper bound on the true one.
    """
    viable_mask = np.ones(min_products.shape, bool)
    while (
        levels and np.count_nonzero(viable_mask) > _SPARSE_FRACTION * viable_mask.size
    ):
        query_stats, row_stats = levels.pop(0)
        viable_mask &= ~(query_stats @ row_stats.T < min_products)
    query_idx, row_idx = np.nonzero(viable_mask)
    for query_stats, row_stats in levels:
        is_viable = ~(
            _inner_products(query_stats, row_stats, query_idx, row_idx)
            < min_products[query_idx, row_idx]
        )
        query_idx = query_idx[is_viable]
        row_idx = row_idx[is_viable]
    return query_idx, row_idx


def _full_products(
    of_queries: np.ndarray, of_rows: np.ndarray, query: np.ndarray, row: np.ndarray
) -> np.ndarray:
    if len(query) > _SPARSE_FRACTION * len(of_queries) * len(of_rows):
        return (of_queries @ of_rows.T)[query, row]
    return _inner_products(of_queries, of_rows, query, row)


def _exact_scores(
    queries: _VectorBlock,
    rows: _VectorBlock,
    query: np.ndarray,
    row: np.ndarray,
    products: np.ndarray,
    metric: str,
) -> np.ndarray:
    """Convert float64 products to scores, recomputing in integers where precision may be lost."""
    squared_norm_sums = queries.squared_norms[query] + rows.squared_norms[row]
    scores = (
        products if metric == "inner_product" else 2 * products - squared_norm_sums
    ).astype(np.int64)
    for i in np.flatnonzero(2 * squared_norm_sums >= MAX_EXACT_DOUBLE_INT):
        pair = queries.stored[query[i]], rows.stored[row[i]]
        query_vec, row_vec = to_overflow_safe_integers(to_padded_matrix(pa.array(pair)))
        score = (
            query_vec @ row_vec
            if metric == "inner_product"
            else (query_vec - row_vec) @ (row_vec - query_vec)
        )
        scores[i] = max(min(int(score), _OVERFLOW_SENTINEL), -_OVERFLOW_SENTINEL)
    return scores


def _inner_products(
    of_queries: np.ndarray, of_rows: np.ndarray, query: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute the inner product for each (`query`, `row`) index pair, in batches."""
    products = np.empty(len(query))
    batch_size = max(_COMPONENT_BATCH_SIZE // of_rows.shape[1], 1)
    for start in range(0, len(query), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", of_queries[query[batch]], of_rows[row[batch]]
        )
    return products
