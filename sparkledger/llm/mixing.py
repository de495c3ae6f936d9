"""Mix sources to target weights, solving a subset-sum problem to fill each source's budget."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.frames import Workspace, unique_column_name
from sparkledger.operators.lookups import lookup
from sparkledger.operators.timeline import Timeline, total

# Tokens of each budget reserved for the knapsack solver. The rest is allocated proportionally,
# which preserves the source's document length distribution.
KNAPSACK_TOKENS = 1 << 15

# Broadcast threshold for the decisions (one per source and size). Above it, use a shuffle join.
BROADCAST_BYTES = 32 << 20
_DECISION_BYTES = 128


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute each document's repeat count. Adds `size`, `source_size`, `target` and `copies`.

    `weights` contains the source column and `weight`. The `budget`, by default the sum of all
    sizes, is split across sources by weight. Each target is capped at `max_epochs` times the source
    size, and the excess is redistributed. A source is repeated for as many full epochs as fit. For
    the remainder, documents are grouped by exact size, a knapsack solver sets a quota per size, and
    a seeded hash selects the documents.

    Null is treated as a separate source, and sources without a positive weight get no budget. Null
    or negative sizes become 0, and those documents are included only in full epochs. Rows with null
    or duplicate ids are kept. Results are deterministic, except for ties between rows with the same
    source, size and id. Existing columns with the four output names are overwritten, and empty
    input returns an empty DataFrame.
    """
    workspace = Workspace(docs.sparkSession)
    row_id_col = unique_column_name(docs, "row")
    token_count = F.greatest(size.cast("bigint"), F.lit(0))
    indexed_docs = workspace.keep(
        docs.withColumns(
            {"size": token_count, row_id_col: F.monotonically_increasing_id()}
        )
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col(source_col).alias("name")).alias("source")
    sample_hash = F.xxhash64(F.lit(seed), id_col).alias("draw")
    doc_keys = indexed_docs.select(
        source_key, "size", sample_hash, F.col(row_id_col).alias("row")
    )

    size_counts = workspace.keep(
        doc_keys.groupBy("source", "size").agg(F.count("*").alias("stock"))
    )
    source_sizes = size_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("stock")).alias("source_size")
    )
    weighted_sources = lookup(
        source_sizes,
        weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
        "source",
    )
    targets = _with_targets(workspace.keep(weighted_sources), budget, max_epochs)
    quotas = workspace.keep(
        _compute_quotas(lookup(size_counts, targets, "source"), seed)
    )

    # Rank with sliced windows to handle skew: duplicates can give a third of all rows one size.
    timeline = Timeline(doc_keys, ["source", "size"], ["draw", "row"])
    ranked = timeline.running(doc_keys, rank=total(F.lit(1)))
    ranked = lookup(
        ranked.withColumn("kind", F.struct("source", "size")), quotas, "kind"
    )
    cutoffs = ranked.filter("rank = quota").select(
        "kind", F.struct("draw", "row").alias("last")
    )

    decision_col = unique_column_name(indexed_docs, "decision")
    decision = F.col(decision_col)
    decisions = lookup(quotas, cutoffs, "kind").select(
        F.struct("*").alias(decision_col)
    )
    estimated_bytes = F.sum(
        F.octet_length(decision["kind"].cast("string")) + _DECISION_BYTES
    )
    decisions, estimated_bytes = workspace.keep_measured(decisions, estimated_bytes)
    decisions = (
        F.broadcast(decisions)
        if (estimated_bytes or 0) <= BROADCAST_BYTES
        else decisions
    )

    is_sampled = (
        F.struct(sample_hash, F.col(row_id_col).alias("row")) <= decision["last"]
    ).eqNullSafe(True)
    output_cols = {column: decision[column] for column in ("source_size", "target")}
    output_cols["copies"] = decision["epochs"] + is_sampled.cast("int")
    joined = indexed_docs.join(
        decisions, F.struct(source_key, "size") == decision["kind"]
    )
    return (
        joined.drop(*output_cols)
        .withColumns(output_cols)
        .drop(decision_col, row_id_col)
    )


def repeat_documents(plan: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `epoch` column."""
    epoch = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return plan.filter(F.col("copies") > 0).withColumn("epoch", epoch)


def fit_budget(
    sizes: np.ndarray,
    doc_counts: np.ndarray,
    budget: int,
    seed: int,
    knapsack_tokens: int = KNAPSACK_TOKENS,
) -> np.ndarray:
    """Return how many documents of each size to select, up to `doc_counts`, to approach the budget.

    The result is optimal for budgets up to `knapsack_tokens`.
    """
    sample_rate = Fraction(
        max(budget - knapsack_tokens, 0), max(int(sizes @ doc_counts), 1)
    )
    quotas = np.zeros(len(sizes), np.int64)
    carry = Fraction(0)
    # Allocate in descending size order, carrying the rounding remainder over to the next size.
    for index in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        size = int(sizes[index])
        available = int(doc_counts[index])
        carry += sample_rate * size * available
        quotas[index] = count = min(available, carry // size)
        carry -= count * size
    return quotas + _bounded_knapsack(
        sizes, doc_counts - quotas, budget - int(sizes @ quotas), seed
    )


def _bounded_knapsack(
    sizes: np.ndarray, doc_counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return per-size counts whose total is closest to the budget, preferring the lower on a tie.

    Uses binary splitting: each count is split into bundles of 1, 2, 4, ... documents, which are
    tried in a seeded random order. `backpointers` stores the bundle that first reached each total.
    """
    bundles = []
    for index in np.flatnonzero(sizes):
        remaining_docs = min(doc_counts[index], 2 * budget // sizes[index])
        count = 1
        while remaining_docs > 0:
            bundles.append((index, min(count, remaining_docs)))
            remaining_docs = remaining_docs - count
            count = 2 * count
    np.random.default_rng(seed).shuffle(bundles)

    reachable = np.zeros(2 * budget + 1, bool)
    backpointers = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for bundle_index, (index, count) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = sizes[index] * count
        new_totals = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_totals], backpointers[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    quotas = np.zeros(len(sizes), np.int64)
    remaining_tokens = totals[np.abs(totals - budget).argmin()]
    while remaining_tokens:
        index, count = bundles[backpointers[remaining_tokens]]
        quotas[index] += count
        remaining_tokens -= sizes[index] * count
    return quotas


def _with_targets(sources: DataFrame, budget: int | None, max_epochs: int) -> DataFrame:
    """Set targets by water-filling: raise tokens per unit weight until no new source is capped."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * tokens_per_weight > cap
        num_capped, capped_tokens, uncapped_weight, total_size = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.sum("source_size"),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        remaining = (total_size if budget is None else budget) - capped_tokens
        tokens_per_weight = max(tokens_per_weight, remaining / uncapped_weight)
        prev_num_capped = num_capped
    return sources.select(
        "source",
        "source_size",
        F.least(weight * tokens_per_weight, cap).alias("target"),
    )


def _compute_quotas(size_counts: DataFrame, seed: int) -> DataFrame:
    """Compute the full `epochs` and the `quota` of extra documents per `kind` (source and size).

    Each group holds one source's distinct sizes, at most sqrt(2n) rows for a source of n tokens.
    """

    def fit_source(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        target = group["target"][0].as_py()
        source_size = group["source_size"][0].as_py()
        epochs, remainder = divmod(round(target), max(source_size, 1))
        quotas = fit_budget(
            group["size"].to_numpy(), group["stock"].to_numpy(), remainder, seed
        )
        full_epochs = np.full(len(quotas), epochs, np.int32)
        return group.append_column("quota", [quotas]).append_column(
            "epochs", [full_epochs]
        )

    schema = size_counts.withColumns(
        {"quota": F.col("stock"), "epochs": F.lit(0)}
    ).schema.toNullable()
    fitted = size_counts.groupBy("source").applyInArrow(fit_source, schema)
    join_key = F.struct("source", "size").alias("kind")
    return fitted.select(join_key, "source_size", "target", "epochs", "quota")
