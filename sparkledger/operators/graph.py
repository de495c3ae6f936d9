"""Algorithms on the payment graph. Edges have `src` and `dst`; vertices have `id`.

Edges are partitioned once, and each iteration shuffles only vertex state. Even a hub with a third
of all edges is spread across tasks. Each iteration is checkpointed to scratch space.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.operators.lookups import lookup
from sparkledger.operators.ordering import partition_by_range
from sparkledger.session import cached, fixed_partitions
from sparkledger.storage.scratch import IncrementalUnion, Scratch

# A vertex's outgoing edges are salted into buckets of about this size.
EDGES_PER_BUCKET = 100_000

# Approximate number of time-ordered edges processed by one task.
RANGE_EDGES = 100_000


def page_rank(
    vertices: DataFrame,
    edges: DataFrame,
    scratch: Scratch,
    iterations: int = 20,
    damping: float = 0.85,
    lane_edges: int = EDGES_PER_BUCKET,
) -> DataFrame:
    """Compute each vertex's weighted PageRank `score` from distinct edges with a positive `weight`.

    The edges are partitioned and cached once; each iteration shuffles only the scores. A score is
    the sum of incoming contributions plus a uniform share of the remaining rank, which includes
    the rank of dangling vertices.
    """
    num_vertices = max(vertices.count(), 1)
    inflow = F.coalesce("inflow", F.lit(0.0))
    base_score = 1 / num_vertices
    inflows = vertices.select(
        "id", F.lit(1).alias("lanes"), F.lit(0.0).alias("inflow")
    ).limit(0)
    salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    with cached(
        _build_transition_edges(edges, damping, lane_edges, scratch)
    ) as transitions:
        for iteration in range(iterations):
            salted_inflows = inflows.select(
                F.col("id").alias("src"), salt.alias("lane"), "inflow"
            )
            next_inflows = (
                transitions.join(salted_inflows, ["src", "lane"], "left")
                .groupBy(F.col("dst").alias("id"), "lanes")
                .agg(F.sum((inflow + base_score) * F.col("share")).alias("inflow"))
            )
            next_inflows, total_inflow = scratch.keep_measured(
                next_inflows, F.sum("inflow")
            )
            if iteration:
                scratch.release(inflows)
            inflows, base_score = next_inflows, (1 - (total_inflow or 0)) / num_vertices
    return vertices.join(inflows, "id", "left").select(
        "id", (inflow + base_score).alias("score")
    )


def temporal_reach(
    origins: DataFrame,
    edges: DataFrame,
    scratch: Scratch,
    range_edges: int = RANGE_EDGES,
) -> DataFrame:
    """Find the non-origin vertices reachable from an origin by a path of strictly increasing `time`.

    Returns the earliest `reached_at` and the fewest `hops`, which may come from different paths.

    The edges are range-partitioned by time. In each pass, every range with a non-empty frontier
    traverses all paths within it, however long, and arrivals that improve on the known ones form
    the frontier for later ranges. The number of passes never exceeds the number of ranges or hops.
    """
    spark = edges.sparkSession
    origin_ids = origins.select("id").distinct()
    with Scratch(spark) as checkpoints:
        pruned_edges = checkpoints.keep(
            lookup(edges, origin_ids, "id", by="dst", how="left_anti")
        )
        ranged, _ = partition_by_range(
            pruned_edges, ["time", "src", "dst"], range_edges, checkpoints
        )
        source_ranges = checkpoints.keep(
            ranged.select(F.col("src").alias("id"), "range").distinct()
        )
        null_time = F.lit(None).cast(edges.schema["time"].dataType)
        frontier = lookup(source_ranges, origin_ids, "id", how="left_semi")
        frontier = frontier.withColumns({"hops": F.lit(0), "time": null_time})

        arrivals = IncrementalUnion(checkpoints)
        partitioned = ranged.repartition(fixed_partitions(spark), "range")
        arrivals.add(frontier.limit(0))
        with cached(partitioned):
            while True:
                known = arrivals.union().select(
                    "id", F.struct("time", "hops").alias("known")
                )
                candidates = _expand_frontier(partitioned, frontier).withColumnRenamed(
                    "id", "vertex"
                )
                is_dominated = F.expr(
                    "vertex = id AND known.time <= time AND known.hops <= hops"
                )
                improved = candidates.join(
                    known, is_dominated, "left_anti"
                ).withColumnRenamed("vertex", "id")
                improved = checkpoints.keep(improved)
                arrivals.add(improved)
                next_frontier = source_ranges.join(
                    improved.withColumnRenamed("range", "found_in"), "id"
                )
                next_frontier = next_frontier.filter(
                    F.col("range") > F.col("found_in")
                ).drop("found_in")
                frontier, frontier_size = checkpoints.keep_measured(
                    next_frontier, F.count("*")
                )
                if not frontier_size:
                    break
        aggregates = F.min("time").alias("reached_at"), F.min("hops").alias("hops")
        return scratch.keep(arrivals.union().groupBy("id").agg(*aggregates))


def _expand_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the earliest `time` and `range` reachable from the frontier, per `id` and `hops`."""

    # Nested so that it is pickled by value; executors do not need this package installed.
    def traverse_range(edges: pa.Table, frontier: pa.Table) -> pa.Table:
        seed_events = frontier.rename_columns({"id": "dst"})
        events = pa.concat_tables([edges, seed_events], promote_options="default")
        time_ranks = pc.rank(
            events["time"], null_placement="at_start", tiebreaker="dense"
        )
        events = events.append_column("instant", time_ranks).sort_by("instant")

        min_hops: dict[int, float] = {}
        pending_hops = {}
        current_rank = None
        row_indices = []
        hop_counts = []
        columns = [
            events[name].to_pylist() for name in ("instant", "src", "dst", "hops")
        ]
        for row_index, (time_rank, src, dst, seed_hops) in enumerate(zip(*columns)):
            if time_rank != current_rank:
                # An arrival can only be extended by edges with a strictly later time.
                min_hops.update(pending_hops)
                pending_hops, current_rank = {}, time_rank
            hops = min_hops.get(src, math.inf) + 1 if seed_hops is None else seed_hops
            if hops < pending_hops.get(dst, min_hops.get(dst, math.inf)):
                pending_hops[dst] = hops
                if seed_hops is None:
                    row_indices.append(row_index)
                    hop_counts.append(hops)
        reached = events.select(["dst", "time", "range"]).take(
            pa.array(row_indices, pa.int64())
        )
        return reached.append_column("hops", pa.array(hop_counts, pa.int32()))

    schema = edges.select(
        "dst", "time", "range", F.lit(0).alias("hops")
    ).schema.toNullable()
    active_ranges = frontier.select(F.col("range").alias("active")).distinct()
    grouped_edges = edges.join(
        active_ranges, F.col("range") == F.col("active"), "left_semi"
    ).groupBy("range")
    reached = grouped_edges.cogroup(
        frontier.toDF(*frontier.columns).groupBy("range")
    ).applyInArrow(traverse_range, schema)
    earliest = F.min("time").alias("time"), F.min("range").alias("range")
    return reached.groupBy(F.col("dst").alias("id"), "hops").agg(*earliest)


def _build_transition_edges(
    edges: DataFrame, damping: float, lane_edges: int, scratch: Scratch
) -> DataFrame:
    """Compute each edge's score `share`, salt (`lane`) and destination bucket count (`lanes`)."""
    edges = scratch.keep(edges)
    num_buckets = F.ceil(F.count("*") / lane_edges).cast("int").alias("lanes")
    source_stats = scratch.keep(
        edges.groupBy("src").agg(F.sum("weight").alias("outflow"), num_buckets)
    )
    shares = lookup(edges, source_stats, "src").select(
        "src",
        F.pmod(F.hash("dst"), "lanes").alias("lane"),
        "dst",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    hubs = source_stats.filter(F.col("lanes") > 1).select("src", "lanes")
    transitions = lookup(shares, hubs, "src", by="dst").fillna({"lanes": 1})
    partitioned = transitions.repartition(
        fixed_partitions(edges.sparkSession), "src", "lane"
    )
    return partitioned.sortWithinPartitions("src", "lane")
