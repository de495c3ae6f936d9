"""Connected components of a graph whose edges have integer `src` and `dst`."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.operators.lookups import lookup
from sparkledger.storage.scratch import Scratch

# Number of edges a task holds in memory at once.
BLOCK_EDGES = 500_000


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    scratch: Scratch,
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Return each vertex `id` with the ID of its connected `component`."""
    labelled = vertices.join(
        component_labels(edges, scratch, block_edges), "id", "left"
    )
    return scratch.keep(
        labelled.select("id", F.coalesce("label", "id").alias("component"))
    )


def component_labels(
    edges: DataFrame, scratch: Scratch, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each non-isolated vertex `id` with its component's representative vertex as `label`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020), extended to multiple hops per
    pass. Each block of edges proposes the lowest-hash reachable vertex as a candidate label. Each
    vertex takes its lowest-hash candidate, and vertices with the same label are merged. The graph
    shrinks by at least a constant factor per pass, even if it is one long chain, and the edges of a
    high-degree vertex never need to be in the same partition.

    `block_edges=1` takes more passes, but needs no Python on the executors.
    """
    with Scratch(edges.sparkSession) as checkpoints:
        active_edges, num_edges = checkpoints.keep_measured(
            _to_undirected(edges), F.count("*")
        )
        label_maps = []
        while num_edges:
            labels = checkpoints.keep(
                _select_best_labels(
                    active_edges, num_edges, len(label_maps), block_edges
                )
            )
            label_maps.append(labels)
            merged = active_edges
            for endpoint in ("src", "dst"):
                merged = (
                    lookup(merged, labels, "id", endpoint)
                    .drop(endpoint)
                    .withColumnRenamed("label", endpoint)
                )
            merged, num_edges = checkpoints.keep_measured(
                _to_undirected(merged), F.count("*")
            )
            checkpoints.release(active_edges)
            active_edges = merged

        # Resolve from the smallest graph back to the largest, so each table is joined only once.
        resolved = label_maps.pop() if label_maps else active_edges.toDF("id", "label")
        for labels in reversed(label_maps):
            joined = lookup(
                labels, resolved.withColumnRenamed("label", "final"), "id", "label"
            )
            resolved = joined.select("id", F.coalesce("final", "label").alias("label"))
        return scratch.keep(resolved)


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _select_best_labels(
    edges: DataFrame, num_edges: int, seed: int, block_edges: int
) -> DataFrame:
    if block_edges == 1:
        src_has_lower_hash = F.xxhash64(F.lit(seed), "src") < F.xxhash64(
            F.lit(seed), "dst"
        )
        label = F.when(src_has_lower_hash, F.col("src")).otherwise(F.col("dst"))
        candidates = edges.select(F.explode(F.array("src", "dst")), label).toDF(
            "id", "label"
        )
    else:
        blocks = edges.hint("rebalance", "src").coalesce(
            math.ceil(num_edges / block_edges)
        )
        candidates = _propose_labels_by_block(blocks, seed, block_edges)
    best_label = F.min_by("label", F.xxhash64(F.lit(seed), "label"))
    return candidates.groupBy("id").agg(best_label.alias("label"))


def _propose_labels_by_block(
    edges: DataFrame, seed: int, block_edges: int
) -> DataFrame:
    # These functions are nested so that they are pickled by value and shipped to the executors.
    def label_block(block: pa.Table) -> pa.RecordBatch:
        src, dst, src_hash, dst_hash = (column.to_numpy() for column in block.columns)
        ids, first_indices, endpoints = np.unique(
            np.append(src, dst), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.append(src_hash, dst_hash)[first_indices])
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parents = np.arange(len(ids))
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"id": ids[hash_order], "label": ids[hash_order][parents]}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else []), batch]
            )
            while len(buffer) >= block_edges:
                yield label_block(buffer[:block_edges])
                buffer = buffer[block_edges:]
        if buffer:
            yield label_block(buffer)

    endpoint_columns = [F.col(endpoint).cast("bigint") for endpoint in ("src", "dst")]
    hashes = [F.xxhash64(F.lit(seed), endpoint) for endpoint in endpoint_columns]
    hashed_edges = edges.select(*endpoint_columns, *hashes).toDF(
        "src", "dst", "h1", "h2"
    )
    return hashed_edges.mapInArrow(label_partition, "id bigint, label bigint")
