"""Groups of near-duplicate documents, by MinHash buckets and star-shaped candidate edges.

1. Documents with equal shingle sets become one node, so copies cost nothing more.
2. Nodes fall into a bucket per band. A bucket proposes edges only from its hubs to its members, so
   there are at most two per node and band, however large the bucket is.
3. An edge becomes a link if the full sets are similar enough, and links form components.
4. A star misses two members that resemble each other but not the hub. So the nodes of buckets that
   still span several components get an exact check, in `prefixes`.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.common.arrays import list_array, struct_array
from sparkledger.llm.common.frames import (
    Workspace,
    annotate,
    quoted_columns,
    low_disk_usage,
    unique_column_name,
)
from sparkledger.llm.common.sieve import BloomFilter
from sparkledger.llm.dedup.minhash import (
    BINS,
    compute_band_buckets,
    compute_shingle_sets,
    compute_signatures,
    compute_sketches,
)
from sparkledger.llm.dedup.prefixes import find_cross_component_edges
from sparkledger.llm.dedup.similarity import SimilarityConfig
from sparkledger.operators.components import component_labels
from sparkledger.operators.lookups import first_per_key, lookup, disable_broadcast


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: its id, `n_shingles`, `component_id` (the least id linked to it) and `kept`.

    `kept` says that the row has that least id. A null or wordless text is linked with nothing, and
    long texts are read whole. Rows that share an id are still separate documents. A null id is the
    least only in a group that has no other. No other column is read, and an empty table gives no
    rows.
    """
    rows = _find_components(docs, similarity, id_col, text_col)
    least = rows.groupBy("component").agg(F.min("key.id").alias("component_id"))
    kept = F.col("key.id").eqNullSafe(F.col("component_id")).alias("kept")
    grouped = lookup(rows, least, "component")
    return grouped.select(
        F.col("key.id").alias(id_col), "n_shingles", "component_id", kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The row with the least id of each group, with all its columns.

    Exactly one row stays, even if several have that id. Wordless rows all stay, but for repeats of
    the same id and text.
    """
    rows = _find_components(docs, similarity, id_col, text_col)
    key = unique_column_name(docs, "key")
    first = F.min(F.struct(F.col("key.id").isNull(), "key"))["key"]
    winners = rows.groupBy("component").agg(first.alias(key)).select(key)
    keyed = docs.withColumn(key, _row_key(id_col, text_col))

    # Only the texts of keys that lose a row need to be joined.
    losers = BloomFilter(
        rows.select("key").exceptAll(winners.distinct()), Workspace(docs.sparkSession)
    )
    contested = (
        losers.passing(keyed, key).join(winners, key, "left_semi").dropDuplicates([key])
    )
    columns = quoted_columns(docs.columns)
    return losers.others(keyed, key).select(columns).union(contested.select(columns))


def _row_key(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Each row's `key`, `n_shingles` and an arbitrary label of its `component`."""
    workspace = Workspace(docs.sparkSession)
    texts = docs.select(
        _row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    with Workspace(docs.sparkSession) as steps, low_disk_usage(docs.sparkSession):
        rows = steps.keep(_compute_minhash_rows(texts, similarity))
        members = steps.keep(_find_shared_buckets(rows))
        involved = rows.withColumnRenamed("row", "node").join(
            members, "node", "left_semi"
        )
        likely = BloomFilter(involved.select("key"), steps).passing(texts, "key")
        sets = steps.keep(_compute_node_shingles(likely, involved, similarity))

        labels = component_labels(
            _confirmed(_build_star_edges(members), sets, similarity), steps
        )
        crossing = find_cross_component_edges(
            _find_mixed_bucket_nodes(members, labels), sets, similarity, steps
        )
        missed = _confirmed(crossing, sets, similarity)
        labels = component_labels(labels.toDF("src", "dst").union(missed), steps)

        classes = rows.groupBy("digest").agg(F.min("row").alias("node"))
        labelled = lookup(rows, lookup(classes, labels, "id", "node"), "digest")
        component = F.coalesce("label", "node", "row").alias("component")
        return workspace.keep(labelled.select("key", "n_shingles", component))


def _compute_minhash_rows(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """A unique `row` number, and the size, `digest`, `buckets` and `sketch` of each text's set."""
    width = similarity.shingle_words
    band_rows = similarity.band_rows

    def sign(texts: pa.Array) -> pa.Array:
        hashes, bounds = compute_shingle_sets(texts, width)
        digests = [
            xxhash.xxh3_128_digest(hashes[low:high]) for low, high in pairwise(bounds)
        ]
        signed = compute_signatures(hashes, bounds)
        sizes = np.diff(bounds)
        return struct_array(
            n_shingles=sizes,
            digest=pa.array(digests, "binary", mask=sizes == 0),
            buckets=_matrix_to_list_array(
                compute_band_buckets(signed, band_rows), sizes == 0
            ),
            sketch=_matrix_to_list_array(compute_sketches(signed), sizes < BINS),
        )

    schema = (
        "n_shingles bigint, digest binary, buckets array<bigint>, sketch array<bigint>"
    )
    signed = annotate(texts, "text", sign, schema).drop("text")
    return signed.withColumn("row", F.monotonically_increasing_id())


def _matrix_to_list_array(matrix: np.ndarray, absent: np.ndarray) -> pa.Array:
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(bounds, matrix.ravel(), mask=pa.array(absent))


def _find_shared_buckets(rows: DataFrame) -> DataFrame:
    """Each `node` of each `bucket` that has several, and the `company` it has in all of them."""
    worded = rows.filter(F.col("digest").isNotNull()).drop("key", "sketch")
    nodes = first_per_key(worded, "digest", ["row"]).withColumnRenamed("row", "node")
    members = nodes.select(F.explode("buckets").alias("bucket"), "node", "n_shingles")
    shared = members.groupBy("bucket").count().filter(F.col("count") > 1)
    together = lookup(disable_broadcast(members), shared, "bucket", how="inner")
    company = F.sum("count").over(Window.partitionBy("node"))
    return together.withColumn("company", company).drop("count")


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The `shingles` of the few nodes that need them. All sets together would outweigh the text."""
    width = similarity.shingle_words

    def shingles(texts: pa.Array) -> pa.Array:
        hashes, bounds = compute_shingle_sets(texts, width)
        return struct_array(shingles=list_array(hashes.view(np.int64), bounds))

    wanted = nodes.select("key", "node", "n_shingles", "sketch")
    found = (
        lookup(texts, wanted, "key", how="inner").drop("key").dropDuplicates(["node"])
    )
    return annotate(found, "text", shingles, "shingles array<bigint>").drop("text")


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Edges to all members of a bucket from the two that are likeliest to resemble them.

    Among edited copies that is the original, which has the most company. Among documents that add
    to a common passage it is the smallest.
    """
    company = F.col("company")
    size = F.col("n_shingles")
    central = F.min_by("node", F.struct(-company, size, "node"))
    smallest = F.min_by("node", F.struct(size, -company, "node"))
    hubs = members.groupBy("bucket").agg(F.array(central, smallest).alias("hubs"))
    edges = (
        lookup(members, hubs, "bucket")
        .select(F.explode("hubs"), "node")
        .toDF("src", "dst")
    )
    return edges.filter(F.col("src") != F.col("dst")).distinct()


def _confirmed(
    edges: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The edges whose ends are similar enough, first by their sketches and then on full sets."""

    def with_ends(edges: DataFrame, column: str) -> DataFrame:
        for end in ("src", "dst"):
            of_end = sets.select("node", F.col(column).alias(f"of_{end}"))
            edges = lookup(edges, of_end, "node", end)
        return edges

    one, other = F.col("of_src"), F.col("of_dst")
    likely = (
        with_ends(edges, "sketch")
        .filter(similarity.plausible(one, other))
        .select("src", "dst")
    )
    overlaps = with_ends(likely, "shingles").select(
        "src",
        "dst",
        (F.size(one) + F.size(other)).alias("both"),
        # Out of an explode, the intersection is computed once and not for each use in the filter.
        F.explode(F.array(F.size(F.array_intersect(one, other)))).alias("common"),
    )
    similar = F.col("both") - F.col("common") <= similarity.largest_union(
        F.col("common")
    )
    return overlaps.filter(similar).select("src", "dst")


def _find_mixed_bucket_nodes(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Each `node`, with its `label`, that shares a bucket with a node of another component."""
    labelled = lookup(members, labels, "id", "node")
    labelled = labelled.select(
        "bucket", "node", F.coalesce("label", "node").alias("label")
    )
    buckets = labelled.groupBy("bucket").agg(
        (F.min("label") < F.max("label")).alias("mixed")
    )
    mixed = lookup(labelled, buckets.filter("mixed"), "bucket", how="left_semi")
    return mixed.select("node", "label").distinct()
