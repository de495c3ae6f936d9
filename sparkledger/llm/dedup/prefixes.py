"""Exact search for cross-component matches that the star-shaped candidate edges missed.

Uses positional prefix filtering (Xiao, Wang, Lin and Yu, 2008). Shingles are ordered by ascending
frequency. The overlap of two sets is limited to their rarest shared shingle and the shingles after
it. Only the rare end of a set, its prefix, can therefore generate candidates, and the later the
position in the prefix, the smaller a matching set must be.

Documents that only share a passage, or that diverge too far from a common template, have prefixes
made up of unique shingles. They generate no candidate pairs, however many of them there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.common.frames import Workspace
from sparkledger.llm.dedup.similarity import SimilarityConfig
from sparkledger.operators.lookups import lookup, disable_broadcast
from sparkledger.operators.pairing import join_group_members, salt_members

_SIZE_CLASSES_PER_E_FOLD = 64


def find_cross_component_edges(
    nodes: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return candidate edges covering every similar pair of `nodes` with different `label`s.

    Nodes that share a prefix token are grouped by size. Each node is joined only to groups that may
    contain a match from a larger component, so nodes in the same component are never paired.
    """
    components = nodes.groupBy("label").agg(
        F.struct(F.count("*"), "label").alias("rank")
    )
    ranked = sets.join(workspace.keep(lookup(nodes, components, "label")), "node")
    prefix_index = workspace.keep(_build_prefix_index(ranked, similarity))

    member, hub = F.col("member"), F.col("hub")
    size_class = F.floor(_SIZE_CLASSES_PER_E_FOLD * F.log(member["size"])).alias(
        "size_class"
    )
    keyed = prefix_index.select(F.struct("token", size_class).alias("key"), member)
    groups = keyed.groupBy("key").agg(
        F.count("*").alias("size"),
        F.min(member["size"]).alias("smallest"),
        F.max(member["room"]).alias("room"),
        F.max(member["rank"]).alias("rank"),
    )
    group = F.col("group")
    groups_by_token = groups.select("key.token", F.struct("*").alias("group"))
    hubs = prefix_index.withColumnRenamed("member", "hub").join(
        groups_by_token, "token"
    )
    hubs = hubs.filter(
        (hub["rank"] < group["rank"])
        & (hub["size"] <= group["room"])
        & (group["smallest"] <= hub["room"])
    )
    members = salt_members(lookup(keyed, groups, "key", how="inner"), "member")
    edges = join_group_members(hubs, group, members).filter(
        (hub["rank"] < member["rank"])
        & (hub["size"] <= member["room"])
        & (member["size"] <= hub["room"])
    )
    return edges.select(
        hub["node"].alias("src"), member["node"].alias("dst")
    ).distinct()


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index from prefix `token` to `member`.

    `room` is the maximum size of a set that can match the member through that token. Shingles that
    occur in exactly the same nodes, such as those of one passage, collapse into a single token.
    Shingles confined to one component generate no candidates and are treated as the rarest.
    """
    node_shingles = sets.select("node", "label", F.explode("shingles").alias("shingle"))
    shingle_stats = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("node")).alias("token"),
        (F.min("label") < F.max("label")).alias("crosses"),
    )
    cross_shingles = lookup(
        disable_broadcast(node_shingles),
        shingle_stats.filter("crosses"),
        "shingle",
        how="inner",
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(F.desc("holders"), "token")
    tokens = cross_shingles.groupBy("node", "holders", "token").count()
    tokens = tokens.withColumn("common", F.sum("count").over(by_frequency_desc))

    size = F.col("n_shingles")
    max_overlap = F.col("common")
    max_union = similarity.largest_union(max_overlap)
    member = F.struct(
        "node",
        "rank",
        size.alias("size"),
        (max_union - size + max_overlap).alias("room"),
    )
    prefix_tokens = tokens.join(sets.select("node", "rank", size), "node").filter(
        size <= max_union
    )
    return prefix_tokens.select("token", member.alias("member"))
