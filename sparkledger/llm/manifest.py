"""Merkle manifests: a root hash for a corpus and a compact inclusion proof for each document.

Each source has a Merkle tree whose leaves are its documents. The roots of those trees (subroots)
are the leaves of a top-level tree. A manifest is a regular table with one row per node:

    tree, size     the source index or `TOP_TREE`, and that tree's leaf count
    level, lo, hi  the node's height, and the half-open range of leaf ranks it covers
    digest         a leaf's SHA-256, or the SHA-256 of the children's concatenated hex digests
    id, source     the document id of a leaf, and the source of a top-level leaf
    fanout         the maximum number of children per node

The hierarchy is encoded as nested intervals rather than parent pointers. A node's parent is the
node one level up, in the same bucket, whose interval contains its own. Its siblings cover the rest
of that interval. A bucket holds at most `fanout` nodes, so these joins have no hot keys regardless
of source size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.common.frames import Workspace, quoted_columns
from sparkledger.operators.lookups import lookup
from sparkledger.operators.ordering import number_rows
from sparkledger.operators.timeline import Timeline, total

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP_TREE = -1

# A proof has one step per level from the leaf up: the concatenated left and right sibling digests.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"

# Maximum nodes per block. Each shuffle builds as many tree levels as a block of this size allows.
_BLOCK_NODES = 1024

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    fanout: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Build the Merkle tree nodes over the `leaf_digest` of every row, without shuffling text.

    Leaves are sorted by id and subroots by the bytes of their source, ascending with nulls first.
    Each group of `fanout` consecutive nodes gets a parent, as does a partial last group, until a
    single node remains.

    Values are hashed in full, and null and empty values hash differently. Rows with duplicate ids
    become separate leaves, ordered by digest. Other columns are ignored, and empty input returns an
    empty manifest.
    """
    if fanout < 2:
        raise ValueError("a node needs room for at least two children")
    workspace = Workspace(docs.sparkSession)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col(source_col).alias("name"))
    projected = docs.select(
        source_key, id_col, leaf_digest(fields), F.monotonically_increasing_id()
    )
    with Workspace(docs.sparkSession) as temp_workspace:
        hashed = temp_workspace.keep(projected.toDF("source", "id", "digest", "row"))
        source_sizes = hashed.groupBy("source").agg(F.count("*").alias("size"))
        sources = number_rows(source_sizes, ["source"], "tree", temp_workspace)
        sources, (num_sources, max_tree_size) = temp_workspace.keep_measured(
            sources.withColumn("tree", F.col("tree") - 1),
            F.struct(F.count("*"), F.max("size")),
        )

        timeline = Timeline(hashed, ["source"], ["id", "digest", "row"])
        ranked = timeline.running(hashed, lo=total(F.lit(1), before=True))
        leaves = lookup(ranked, sources, "source").select(
            "tree", "size", "lo", "digest", "id"
        )
        source_trees = _build_merkle_trees(
            leaves, max_tree_size or 0, fanout, workspace
        )

        subroots = source_trees.filter(_is_tree_root()).join(
            sources.drop("size"), "tree"
        )
        subroots = subroots.select("tree", "digest", "source.name").toDF(
            "lo", "digest", "source"
        )
        top_tree_cols = {
            "tree": F.lit(TOP_TREE).cast("bigint"),
            "size": F.lit(num_sources).cast("bigint"),
        }
        top_tree = _build_merkle_trees(
            subroots.withColumns(top_tree_cols), num_sources, fanout, workspace
        )
    return _union(source_trees, top_tree).withColumn("fanout", F.lit(fanout))


def get_manifest_root(manifest: DataFrame) -> str | None:
    """Return the Merkle root of the corpus, or None if the corpus is empty."""
    root = manifest.filter((F.col("tree") == TOP_TREE) & _is_tree_root()).first()
    return root and root["digest"]


def build_inclusion_proofs(manifest: DataFrame) -> DataFrame:
    """Return the `id`, `source`, `leaf`, `subroot`, `root` and `proof` of every document."""
    return _with_proofs(manifest).select(
        "id", "source", "leaf", "subroot", "root", "proof"
    )


def verify_documents(
    manifest: DataFrame,
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Verify a copy of the corpus against the manifest's inclusion proofs.

    Returns the columns of `build_inclusion_proofs` plus `folded_root`, recomputed from the row in
    `docs` and its proof, and `verified`, which is true if that matches the root. `folded_root` is
    null for documents missing from `docs`. For duplicate ids, including null, an unchanged row is
    preferred, falling back to the smallest digest. Added rows have no proof and are not reported;
    use `diff_manifests` to find them.
    """
    workspace = Workspace(docs.sparkSession)
    is_document = (F.col("tree") != TOP_TREE) & (F.col("level") == 0)
    with Workspace(docs.sparkSession) as temp_workspace:
        doc_digests = temp_workspace.keep(
            docs.select(id_col, leaf_digest(fields)).toDF("id", "digest")
        )
        exact_key = F.struct("id", "digest")
        id_key = F.struct("id")
        exact_digests = doc_digests.select(
            exact_key.alias("key"), F.col("digest").alias("same")
        ).distinct()
        fallback_digests = doc_digests.groupBy(id_key.alias("key")).agg(
            F.min("digest").alias("least")
        )
        leaves = lookup(manifest.filter(is_document), exact_digests, "key", exact_key)
        leaves = lookup(leaves, fallback_digests, "key", id_key)
        leaves = leaves.select(
            *manifest.columns, F.coalesce("same", "least").alias("presented")
        )
        leaves = workspace.keep(leaves).filter(is_document)

    proofs = _with_proofs(_union(leaves, manifest.filter(~is_document)))
    folded_root = fold_proof(F.col("presented"), F.col("proof")).alias("folded_root")
    result = proofs.select(
        "id", "source", "leaf", "subroot", "root", "proof", folded_root
    )
    return result.withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))


def diff_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count rows `removed` and `added` for each `source` and `id` that differs between manifests.

    No documents are read, and sources with an unchanged subroot are skipped. A row that was updated
    or moved to another source counts as one removal and one addition. Ids and sources are compared
    null-safely, and duplicate rows are counted individually. Identical corpora, including empty
    ones, return no rows. Both manifests must cover the same fields; fanouts may differ.
    """
    sign = F.col("sign")
    net = F.col("net")
    in_top_tree = F.col("tree") == TOP_TREE
    combined = _union(
        old.withColumn("sign", F.lit(-1)), new.withColumn("sign", F.lit(1))
    )
    leaves = combined.filter(F.col("level") == 0)

    net_count = F.sum(sign).over(Window.partitionBy("source", "digest"))
    changed_subroots = (
        leaves.filter(in_top_tree).withColumn("net", net_count).filter(net != 0)
    )
    changed_trees = changed_subroots.select(
        F.struct(sign, F.col("lo").alias("tree")).alias("key"), "source"
    )
    doc_leaves = leaves.filter(~in_top_tree).select(sign, "tree", "id", "digest")
    candidates = lookup(
        doc_leaves, changed_trees, "key", F.struct(sign, "tree"), "inner"
    )

    deltas = candidates.groupBy("source", "id", "digest").agg(F.sum(sign).alias("net"))
    removed, added = (F.sum(F.greatest(delta, F.lit(0))) for delta in (-net, net))
    by_document = deltas.filter(net != 0).groupBy("source", "id")
    return by_document.agg(removed.alias("removed"), added.alias("added"))


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of `fields`, each encoded as `<UTF-8 length>:<text>`, or `-` if null."""
    values = [column.cast("string") for column in quoted_columns(fields)]
    length_prefixed = [
        F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values
    ]
    return F.sha2(
        F.concat(*[F.coalesce(value, F.lit("-")) for value in length_prefixed]), 256
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof, to verify a row against a known root."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], digest, step["after"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def _is_tree_root() -> Column:
    return (F.col("lo") == 0) & (F.col("hi") == F.col("size"))


def _bucket(bucket_size: int) -> Column:
    """Return a node's bucket key, where each bucket covers `bucket_size` leaf ranks of a tree."""
    bucket_index = F.call_function("div", F.col("lo"), F.lit(bucket_size)).alias(
        "stretch"
    )
    return F.struct("tree", bucket_index).alias("bucket")


def _build_merkle_trees(
    leaves: DataFrame, max_tree_size: int, fanout: int, workspace: Workspace
) -> DataFrame:
    """Return the given leaves (`tree`, `size`, `lo`, `digest`) and all of their ancestor nodes."""
    levels_per_shuffle = max(int(math.log(_BLOCK_NODES, fanout)), 1)
    leaves = workspace.keep(leaves).withColumns(
        {"hi": F.col("lo") + 1, "level": F.lit(0)}
    )
    node_dfs, base_level, level = [leaves], 0, F.col("level")
    while fanout**base_level < max_tree_size:
        heights = [
            n
            for n in range(base_level + 1, base_level + levels_per_shuffle + 1)
            if fanout ** (n - 1) < max_tree_size
        ]
        frontier = node_dfs[-1].filter(
            (level == base_level) & (F.col("size") > fanout**base_level)
        )
        nodes = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias(
            f"at_{base_level}"
        )
        blocks = frontier.groupBy(_bucket(fanout ** heights[-1]), "size").agg(nodes)
        for height in heights:
            parents = _build_parent_nodes(F.col(f"at_{height - 1}"), height, fanout)
            needs_level = F.col("size") > fanout ** (height - 1)
            blocks = blocks.withColumn(f"at_{height}", F.when(needs_level, parents))
        new_nodes = F.flatten(
            F.array_compact(F.array(*[f"at_{height}" for height in heights]))
        )
        # With an inner explode, Spark would infer a filter on the array and recompute every hash.
        materialized = workspace.keep(
            blocks.select("bucket.tree", "size", F.inline_outer(new_nodes))
        )
        # An explicit level range lets Spark prune the other union branches when filtering by level.
        node_dfs.append(materialized.filter(level.between(heights[0], heights[-1])))
        base_level = heights[-1]
    return reduce(_union, node_dfs)


def _build_parent_nodes(nodes: Column, level: int, fanout: int) -> Column:
    def build_parent(children: Column) -> Column:
        return F.struct(
            F.array_min(children["lo"]).alias("lo"),
            F.array_max(children["hi"]).alias("hi"),
            F.sha2(F.array_join(children["digest"], ""), 256).alias("digest"),
            F.lit(level).alias("level"),
        )

    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
    return F.transform(
        F.transform(starts, lambda start: F.slice(nodes, start, fanout)), build_parent
    )


def _with_proofs(manifest: DataFrame) -> DataFrame:
    """Return the document leaves with their `source`, `subroot`, `root` and `proof` attached."""
    workspace = Workspace(manifest.sparkSession)
    in_top_tree = F.col("tree") == TOP_TREE
    heights = [
        F.max(F.when(condition, F.col("level")))
        for condition in (in_top_tree, ~in_top_tree)
    ]
    tree_stats = F.struct(*map(F.zeroifnull, [F.max("fanout"), *heights]))
    tree_roots, (fanout, top_height, source_height) = workspace.keep_measured(
        manifest.filter(_is_tree_root()), tree_stats
    )

    root_cols = {"proof": F.array().cast(PROOF_SCHEMA), "root": F.col("digest")}
    root = tree_roots.filter(in_top_tree).withColumns(root_cols)
    subroots = _propagate_proofs(manifest.filter(in_top_tree), root, top_height, fanout)
    subroots = subroots.selectExpr(
        "lo AS tree", "digest AS subroot", "source", "proof", "root"
    )
    source_roots = workspace.keep(tree_roots.drop("source").join(subroots, "tree"))
    leaves = _propagate_proofs(
        manifest.filter(~in_top_tree).drop("source"),
        source_roots,
        source_height,
        fanout,
    )
    return leaves.withColumnRenamed("digest", "leaf")


def _propagate_proofs(
    nodes: DataFrame, roots: DataFrame, height: int, fanout: int
) -> DataFrame:
    """Propagate the `proof` and other extra columns from each tree's root down to its leaves.

    Each node extends its parent's proof, so each level needs one interval containment join. Only
    the parent side carries proofs, so the far more numerous leaf proofs are never shuffled.
    """
    inherited_cols = [name for name in roots.columns if name not in nodes.columns]
    lo = F.col("lo")
    hi = F.col("hi")
    parent = F.col("parent")
    level = F.col("level")
    bucket_nodes = F.collect_list(F.struct(lo, hi, "digest")).over(
        Window.partitionBy("bucket")
    )

    def concat_sibling_digests(low: Column, high: Column) -> Column:
        siblings = F.filter(
            "family", lambda node: (low <= node["lo"]) & (node["hi"] <= high)
        )
        return F.array_join(siblings["digest"], "")

    before = concat_sibling_digests(parent["lo"], lo)
    after = concat_sibling_digests(hi, parent["hi"])
    step = F.struct(before.alias("before"), after.alias("after"))
    proof = F.concat(F.array(step), parent["proof"]).alias("proof")
    inherited_exprs = [
        proof if name == "proof" else parent[name].alias(name)
        for name in inherited_cols
    ]

    frontier = roots.filter(level == height)
    for parent_level in range(height, 0, -1):
        bucket = _bucket(fanout**parent_level)
        parents = frontier.select(
            bucket, F.struct(lo, hi, *inherited_cols).alias("parent")
        )
        children = nodes.filter(level == parent_level - 1).select("*", bucket)
        joined = children.withColumn("family", F.sort_array(bucket_nodes)).join(
            parents, "bucket"
        )
        contained = joined.filter((parent["lo"] <= lo) & (hi <= parent["hi"]))
        frontier = contained.select(*nodes.columns, *inherited_exprs)
        frontier = frontier.unionByName(roots.filter(level == parent_level - 1))
    return frontier
