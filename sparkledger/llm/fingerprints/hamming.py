"""Find all fingerprint pairs within a Hamming radius using permuted block tables.

The 64 bits are split into blocks. Fingerprints that differ in at most r bits differ in at most r
blocks. One table is built for each way of omitting r blocks, keyed by the remaining blocks as if
they were permuted to the front, so every such pair shares a key in at least one table (Manku, Jain
and Das Sarma, 2007). More blocks mean more tables with longer keys, but the same result.
"""

from __future__ import annotations

import math
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.frames import Workspace, quoted_columns
from sparkledger.llm.fingerprints.simhash import BITS, hamming_distance
from sparkledger.operators.components import component_labels
from sparkledger.operators.lookups import lookup, disable_broadcast
from sparkledger.operators.pairing import join_group_members, salt_members

DEFAULT_RADIUS = 3

# Cost model for choosing the block count: the cost of one table entry, measured in comparisons, and
# the probability that unrelated texts match on a bit, given that many share a language.
_ENTRY_COST = 50
_BIT_MATCH_PROBABILITY = 0.55


def cluster_fingerprints(
    docs: DataFrame,
    radius: int = DEFAULT_RADIUS,
    id_col: str = "doc_id",
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Cluster rows by the Hamming distance between their fingerprints.

    Adds `n_links` (the number of other rows within `radius`) and `class_id` (the minimum id in the
    row's connected component), replacing any existing columns with those names.

    Fingerprints are deduplicated before the search, so exact duplicates add no work. Duplicate rows
    are linked like any other rows with the same fingerprint. Null ids are ignored unless every id
    in the cluster is null, and a null fingerprint yields null in both columns. Empty input returns
    no rows. `docs` is scanned twice and joined, so write out its fingerprints without the text first.
    """
    workspace = Workspace(docs.sparkSession)
    fingerprint = F.col(fingerprint_col)
    with Workspace(docs.sparkSession) as scratch:
        by_fingerprint = docs.filter(fingerprint.isNotNull()).groupBy(
            fingerprint.alias("id")
        )
        nodes = scratch.keep(
            by_fingerprint.agg(F.count("*").alias("rows"), F.min(id_col).alias("least"))
        )
        edges = scratch.keep(
            find_pairs_within_radius(nodes.select("id"), radius, scratch).toDF(
                "src", "dst", "d"
            )
        )
        labels = component_labels(edges, scratch, block_edges=1)

        symmetric_edges = edges.select("src", "dst").union(edges.select("dst", "src"))
        neighbor_counts = (
            lookup(symmetric_edges, nodes, "id", "dst")
            .groupBy("src")
            .agg(F.sum("rows").alias("near"))
        )
        nodes = lookup(lookup(nodes, labels, "id"), neighbor_counts, "src", "id")
        n_links = (F.col("rows") - 1 + F.coalesce("near", F.lit(0))).alias("n_links")
        label = F.coalesce("label", "id").alias("label")
        nodes = workspace.keep(nodes.select("id", "least", n_links, label))

    clusters = nodes.groupBy("label").agg(F.min("least").alias("class_id"))
    rows = docs.select(
        F.struct(quoted_columns(docs.columns)).alias("row"), fingerprint.alias("id")
    )
    output_row = F.col("row")
    for name in ("n_links", "class_id"):
        output_row = output_row.withField(name, F.col(name))
    clustered = lookup(rows, lookup(nodes, clusters, "label"), "id")
    return clustered.select(output_row.alias("row")).select("row.*")


def find_pairs_within_radius(
    fingerprints: DataFrame,
    radius: int,
    workspace: Workspace,
    num_blocks: int | None = None,
) -> DataFrame:
    """Find all pairs within `radius` in a single-column DataFrame of distinct fingerprints.

    Returns each pair once as `one`, `other` and `distance`, with `one < other`. Skewed buckets are
    salted to spread their comparisons across all tasks, and pairs outside the radius are never
    materialized.
    """
    if not 0 <= radius < (num_blocks or BITS) <= BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {BITS}")
    masks = table_masks(
        radius, num_blocks or choose_num_blocks(radius, fingerprints.count())
    )
    left, right = F.col("one"), F.col("other")
    keys = F.posexplode(F.array(*map(right.bitwiseAND, masks))).alias("table", "bits")
    entries = fingerprints.toDF("other").select(right, keys)
    entries = disable_broadcast(
        entries.select(right, F.struct("table", "bits").alias("key"))
    )
    buckets = (
        entries.groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    members = workspace.keep(lookup(entries, buckets, "key", how="inner"))

    probes = members.select(right.alias("one"), F.struct("key", "size").alias("bucket"))
    candidates = join_group_members(
        probes, F.col("bucket"), salt_members(members, "other")
    )
    distance = hamming_distance(left, right)
    # A pair may share a key in several tables. Emit it only from the first to avoid duplicates.
    masked_diffs = F.array(*map(left.bitwiseXOR(right).bitwiseAND, masks))
    is_first_table = F.array_position(masked_diffs, 0) - 1 == F.col("bucket.key.table")
    pairs = candidates.filter((left < right) & (distance <= radius) & is_first_table)
    return pairs.select(left, right, distance.alias("distance"))


def table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return each table's key bitmask as a signed long."""
    boundaries = [1 << BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [high - low for low, high in pairwise(boundaries)]
    masks = map(sum, combinations(block_masks, num_blocks - radius))
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def choose_num_blocks(radius: int, num_fingerprints: int) -> int:
    """Return the block count with the lowest estimated cost, assuming unrelated fingerprints."""

    def estimate_cost(num_blocks: int) -> float:
        key_bits = BITS * (num_blocks - radius) / num_blocks
        return math.comb(num_blocks, radius) * (
            _ENTRY_COST + num_fingerprints * _BIT_MATCH_PROBABILITY**key_bits
        )

    return min(range(radius + 1, BITS + 1), key=estimate_cost)
