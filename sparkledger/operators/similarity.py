"""Fuzzy matching of rows within edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.operators.components import component_labels
from sparkledger.operators.lookups import lookup, disable_broadcast
from sparkledger.operators.pairing import join_group_members, salt_members
from sparkledger.storage.scratch import Scratch


def pairs_within_one_edit(
    df: DataFrame,
    key_col: str,
    text_col: str,
    blocking_cols: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Find all row pairs that match on `blocking_cols` and whose texts are 0 or 1 edits apart.

    Returns `low_key`, `high_key` and `distance`. Exact matches are first deduplicated into one
    spelling, so a common name is matched once and only expanded back to rows in the result.
    """
    row_spellings, spellings = _deduplicate_spellings(
        df, key_col, text_col, blocking_cols, scratch
    )
    group = F.struct("key", "size")
    exact_matches = spellings.filter(F.col("size") > 1).select(
        group.alias("one"), group.alias("other"), F.lit(0).alias("distance")
    )
    matches = exact_matches.unionByName(
        _find_pairs_one_edit_apart(spellings, text_col, blocking_cols, scratch)
    )

    members = scratch.keep(
        salt_members(lookup(row_spellings, spellings, "spelling"), "member")
    )
    for side in ("one", "other"):
        matches = join_group_members(
            matches, F.col(side), members.withColumnRenamed("member", f"{side}_key")
        )
    is_canonical_pair = (F.col("distance") > 0) | (
        F.col("one_key") < F.col("other_key")
    )
    return matches.filter(is_canonical_pair).select(
        F.least("one_key", "other_key").alias("low_key"),
        F.greatest("one_key", "other_key").alias("high_key"),
        "distance",
    )


def groups_within_one_edit(
    df: DataFrame,
    key_col: str,
    text_col: str,
    blocking_cols: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Map each row's integer key to `first_key`, the minimum in its connected component of matches.

    Pairs are never enumerated. Identical spellings share a vertex, and those that differ at one
    position are linked only to the first of them, so the work is linear in the total text length.
    """
    row_spellings, spellings = _deduplicate_spellings(
        df, key_col, text_col, blocking_cols, scratch
    )
    labels = component_labels(
        _build_spanning_edges(spellings, text_col, blocking_cols, scratch), scratch
    )
    min_keys = labels.groupBy("label").agg(F.min("id").alias("first_key"))
    grouped = lookup(spellings, lookup(labels, min_keys, "label"), "id", "key")
    grouped = grouped.select(
        "spelling", F.coalesce("first_key", "key").alias("first_key")
    )
    return lookup(row_spellings, grouped, "spelling").select(
        F.col("member").alias(key_col), "first_key"
    )


def _deduplicate_spellings(
    df: DataFrame,
    key_col: str,
    text_col: str,
    blocking_cols: Sequence[str],
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return each `member`'s `spelling`, and distinct spellings with minimum `key` and `size`."""
    row_spellings = df.select(
        F.col(key_col).alias("member"),
        F.struct(*blocking_cols, text_col).alias("spelling"),
    )
    aggregates = F.min("member").alias("key"), F.count("*").alias("size")
    return row_spellings, scratch.keep(
        row_spellings.groupBy("spelling").agg(*aggregates)
    )


def _build_spanning_edges(
    spellings: DataFrame, text_col: str, blocking_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Build `src` to `dst` edges with the same connected components as all pairs at distance 1.

    Hashes only select which deletion variants to materialize. Edges come from the variant strings
    themselves, so a hash collision can neither add an edge nor drop one.
    """
    variants, originals = _hash_deletion_variants(
        spellings, text_col, blocking_cols, scratch
    )
    join_keys = ["block", "rest", "at"]
    shared = variants.groupBy(*join_keys).count().filter(F.col("count") > 1)
    substitution_candidates = disable_broadcast(variants).join(
        shared, join_keys, "left_semi"
    )
    # All deletions in a run of repeated characters give the same variant, so keep only the first.
    deletion_candidates = disable_broadcast(variants.filter("opens_run")).join(
        originals, ["block", "rest"], "left_semi"
    )

    def apply_deletions(candidates: DataFrame) -> DataFrame:
        variant_text = F.overlay(
            F.col("spelling")[text_col], F.lit(""), F.col("at") + 1, 1
        )
        variant = F.col("spelling").withField(text_col, variant_text).alias("rest")
        return candidates.join(spellings, "key").select(
            F.col("key").alias("src"), "at", variant
        )

    substitutions = scratch.keep(
        apply_deletions(substitution_candidates).select(
            "src", F.struct("rest", "at").alias("place")
        )
    )
    hubs = substitutions.groupBy("place").agg(F.min("src").alias("dst"))
    deletions = lookup(
        apply_deletions(deletion_candidates), spellings, "spelling", "rest", how="inner"
    )
    star_edges = lookup(substitutions, hubs, "place").select("src", "dst")
    return star_edges.union(deletions.select("src", "key"))


def _find_pairs_one_edit_apart(
    spellings: DataFrame, text_col: str, blocking_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Find each pair of spellings at distance 1 once, in time linear in the total text length.

    Two texts are one edit apart exactly if, after deleting a character from one and at most one
    from the other, the prefixes and suffixes around the deletion match. Joining on a hash of those
    parts yields very few false positives, and the final check removes these hash collisions.
    """
    text = F.col("spelling")[text_col]
    position = F.col("at")
    variants, originals = _hash_deletion_variants(
        spellings, text_col, blocking_cols, scratch
    )
    variants = variants.drop("opens_run")

    left_variants = disable_broadcast(variants.withColumnRenamed("key", "one"))
    substitutions = left_variants.join(
        variants.withColumnRenamed("key", "other"), ["block", "rest", "at"]
    )
    pairs = (
        substitutions.filter(F.col("one") < F.col("other"))
        .unionByName(left_variants.join(originals, ["block", "rest"]))
        .groupBy("one", "other")
        .agg(F.min(position).alias("at"))
    )
    details = spellings.select(
        "key", F.struct("key", "size").alias("group"), text.alias("text")
    )
    for side in ("one", "other"):
        pairs = lookup(pairs, details, "key", side).drop(side)
        pairs = pairs.withColumnsRenamed({"group": side, "text": f"{side}_text"})
    left, right = (
        F.overlay(f"{side}_text", F.lit(""), position + 1, 1)
        for side in ("one", "other")
    )
    confirmed = pairs.filter((left == right) | (left == F.col("other_text")))
    return confirmed.select("one", "other", F.lit(1).alias("distance"))


def _hash_deletion_variants(
    spellings: DataFrame, text_col: str, blocking_cols: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return hashes of the single-character deletion variants and of the original texts.

    `block` hashes the blocking columns, `rest` hashes the text, and `at` is the deleted position.
    """
    block = F.xxhash64(
        F.lit(0), *[F.col("spelling")[name] for name in blocking_cols]
    ).alias("block")
    hashes = _text_hashes(F.col("spelling")[text_col]).alias("hashes")
    hashed = scratch.keep(spellings.select("key", block, hashes))

    def build_variant(variant_hash: Column, position: Column) -> Column:
        is_run_start = ~variant_hash.eqNullSafe(F.get("hashes.cut", position - 1))
        return F.struct(
            position.alias("at"),
            variant_hash.alias("rest"),
            is_run_start.alias("opens_run"),
        )

    variants = hashed.select(
        "key", "block", F.inline(F.transform("hashes.cut", build_variant))
    )
    return variants, hashed.select("key", "block", "hashes.whole").toDF(
        "other", "block", "rest"
    )


def _text_hashes(text: Column) -> Column:
    """Compute polynomial hashes of the full text (`whole`) and each deletion variant (`cut`)."""
    base = 0x9E3779B97F4A7C15

    # Nested so it is serialized with the task; executors don't need this package installed.
    def hash_batch(texts: pa.Array) -> pa.Array:
        strings = texts.fill_null("").to_pylist()
        codes = np.frombuffer(
            "".join(strings).encode("utf-32-le"), np.uint32
        ) + np.uint64(1)
        lengths = [len(string) for string in strings]
        offsets = np.cumsum([0, *lengths])
        starts = np.repeat(offsets[:-1], lengths)
        ends = np.repeat(offsets[1:], lengths)
        powers = np.cumprod(np.full(max(lengths), base, np.uint64))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[np.arange(len(codes)) - starts], out=sums[1:])
        # Characters after a deletion shift left by one, which divides their terms by the base.
        variant_hashes = (
            sums[:-1] - sums[starts] + (sums[ends] - sums[1:]) * pow(base, -1, 2**64)
        )
        hash_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), variant_hashes.view(np.int64)
        )
        full_hashes = np.diff(sums[offsets]).view(np.int64)
        return pa.StructArray.from_arrays([full_hashes, hash_lists], ["whole", "cut"])

    return F.arrow_udf(hash_batch, "whole bigint, cut array<bigint>")(
        F.make_valid_utf8(text)
    )
