"""Detection of directed three-edge cycles that complete within a time limit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.clock import period_number, span
from sparkledger.operators.lookups import lookup
from sparkledger.operators.pairing import join_group_members, salt_members
from sparkledger.storage.scratch import Scratch

_EDGE_NAMES = ("first", "second", "third")


def find_temporal_triangles(
    edges: DataFrame, max_duration: timedelta, scratch: Scratch
) -> DataFrame:
    """Find all cycles A -> B -> C -> A with strictly increasing `time`, within `max_duration`.

    Edges must not be self-loops. They are returned as the structs `first`, `second` and `third`.

    Joining a hub's incoming and outgoing edges would be quadratic. Edges are therefore grouped into
    bundles by vertex pair and period, and each triangle of bundles is found once, from its
    lowest-degree vertex. Only the bundles in such a triangle are expanded back into edges.
    """
    bundle_key = F.struct(
        "src", "dst", period_number(F.col("time"), max_duration).alias("period")
    )
    members = scratch.keep(
        edges.select(bundle_key.alias("key"), F.struct("*").alias("edge"))
    )
    bundles = scratch.keep(
        members.groupBy("key").agg(
            F.count("*").alias("size"),
            F.min("edge.time").alias("earliest"),
            F.max("edge.time").alias("latest"),
        )
    )
    rotations = [
        F.struct(
            *[
                F.col(side).alias(f"{name}_bundle")
                for side, name in zip(sides, _EDGE_NAMES)
            ]
        )
        for sides in ("abc", "bca", "cab")
    ]
    cycles = _find_candidate_cycles(bundles, scratch).select(
        F.inline(F.array(*rotations))
    )
    cycles = scratch.keep(cycles.filter(_is_time_feasible(max_duration, opened=())))

    sizes = [
        F.struct(f"{name}_bundle.key", f"{name}_bundle.size") for name in _EDGE_NAMES
    ]
    cycle_bundles = cycles.select(F.inline(F.array(*sizes))).distinct()
    members = scratch.keep(
        salt_members(lookup(members, cycle_bundles, "key", how="inner"), "edge")
    )
    for n_expanded, name in enumerate(_EDGE_NAMES, start=1):
        cycles = join_group_members(
            cycles, F.col(f"{name}_bundle"), members.withColumnRenamed("edge", name)
        )
        cycles = cycles.filter(
            _is_time_feasible(max_duration, opened=_EDGE_NAMES[:n_expanded])
        )
    return cycles.select(*_EDGE_NAMES)


def _find_candidate_cycles(bundles: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each directed triangle of bundles in adjacent periods once, as `a`, `b` and `c`."""
    endpoints = bundles.select(F.explode(F.array("key.src", "key.dst")).alias("id"))
    degrees = endpoints.groupBy("id").agg(F.struct(F.count("*"), "id").alias("rank"))
    ranked = bundles.select("key.*", F.struct("*").alias("bundle"))
    for end in ("src", "dst"):
        ranked = lookup(ranked, degrees, "id", end).withColumnRenamed(
            "rank", f"{end}_rank"
        )
    rank_increases = (F.col("src_rank") < F.col("dst_rank")).alias("uphill")
    ranked = scratch.keep(
        ranked.select("src", "dst", "period", "bundle", rank_increases)
    )

    def explode_adjacent_periods(*period_cols: str) -> Column:
        """Generate a row for each period that is at most one away from all the given periods."""
        periods = F.array(*period_cols)
        return F.explode(
            F.sequence(F.array_max(periods) - 1, F.array_min(periods) + 1)
        ).alias("period")

    incoming = ranked.filter(~F.col("uphill")).select(
        F.col("dst").alias("corner"),
        explode_adjacent_periods("period"),
        F.col("bundle").alias("a"),
    )
    outgoing = ranked.filter("uphill").select(
        F.col("src").alias("corner"), "period", F.col("bundle").alias("b")
    )
    wedges = incoming.join(outgoing, ["corner", "period"]).select(
        "a",
        "b",
        F.col("b.key.dst").alias("src"),
        F.col("a.key.src").alias("dst"),
        explode_adjacent_periods("a.key.period", "b.key.period"),
    )
    triangles = wedges.join(ranked, ["src", "dst", "period"])
    return triangles.select("a", "b", F.col("bundle").alias("c"))


def _is_time_feasible(max_duration: timedelta, opened: tuple[str, ...]) -> Column:
    """Check whether a candidate cycle can satisfy the time constraints.

    Expanded bundles, named in `opened`, use their edge's exact time. Others use their time range.
    """

    def get_time(edge_name: str, bound: str) -> Column:
        return F.col(
            f"{edge_name}.time"
            if edge_name in opened
            else f"{edge_name}_bundle.{bound}"
        )

    return (
        (get_time("first", "earliest") < get_time("second", "latest"))
        & (get_time("second", "earliest") < get_time("third", "latest"))
        & (get_time("first", "earliest") < get_time("third", "latest"))
        & (
            get_time("third", "earliest")
            <= get_time("first", "latest") + span(max_duration)
        )
    )
