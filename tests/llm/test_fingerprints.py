"""Tests that SimHash fingerprints and blocked Hamming search match brute-force references."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from sparkledger.llm.common.frames import Workspace
from sparkledger.llm.fingerprints.hamming import (
    choose_num_blocks,
    cluster_fingerprints,
    find_pairs_within_radius,
    table_masks,
)
from sparkledger.llm.fingerprints.simhash import (
    as_hex,
    fingerprint_documents,
    hamming_similarity,
)
from sparkledger.storage.scratch import Scratch
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    Doc,
    documents,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    pattern = r"[\p{L}\p{M}\p{N}]+|[^\t-\r\p{Z}\p{L}\p{M}\p{N}]+"
    votes = [0] * 64
    for term, count in Counter(regex.findall(pattern, (text or "").lower())).items():
        weight = int(min(len(term), 8) * (1 + math.log(count)))
        code = xxhash.xxh64_intdigest(term.encode(), seed=42) & ~15 | min(len(term), 8)
        hashed = xxhash.xxh64_intdigest(code.to_bytes(8, "little"), seed=42)
        votes = [
            v + (weight if hashed >> bit & 1 else -weight)
            for bit, v in enumerate(votes)
        ]
    return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def reference_fingerprint_clusters(rows: list[tuple[int | None, int]]) -> list[tuple]:
    """Return (id, fingerprint, neighbour count within 3 bits, min id in component) per row."""
    neighbours = [
        [n for n, row in enumerate(rows) if hamming_distance(bits, row[1]) <= 3]
        for _, bits in rows
    ]
    component_ids = {}
    for start in range(len(rows)):
        visited, stack = set(), [] if start in component_ids else [start]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited, stack = visited | unvisited, [*stack, *unvisited]
        ids = [rows[n][0] for n in visited if rows[n][0] is not None]
        component_ids |= dict.fromkeys(visited, min(ids, default=None))
    return [
        (*row, len(neighbours[n]) - 1, component_ids[n]) for n, row in enumerate(rows)
    ]


def generate_clustered_fingerprints(rng: Random) -> list[int]:
    """Generate small clusters, a long chain, and a skewed bucket that spans several tiles."""

    def flip_bits(bits: int, max_flips: int, width: int = 64) -> int:
        return bits ^ sum(
            1 << bit for bit in rng.sample(range(width), rng.randint(0, max_flips))
        )

    centres = [0, 2**63, 2**64 - 1, *[rng.getrandbits(64) for _ in range(60)]]
    fingerprints = [flip_bits(centre, 4) for centre in centres for _ in range(6)]
    fingerprints += [centres[5] ^ (1 << 3 * step) - 1 for step in range(21)]
    fingerprints += [flip_bits(centres[4], 9, width=30) for _ in range(700)]
    return list(map(signed, fingerprints))


def test_fingerprints_match_reference_simhash(spark):
    rng = Random(0)
    texts = [
        generate_text(rng, size, "de") for size in (*range(1, 300, 7), 127, 128, 129)
    ]
    texts += [
        "ab cd",
        "!?",
        "heavyweight " * 400_000,
        " ".join(f"{n:08}" for n in range(256)) * 90,
    ]
    docs = [*map(Doc, range(len(texts)), texts), *make_edge_case_docs()]
    docs_df = documents(spark, docs).coalesce(1).withColumn("fingerprint", F.lit("old"))
    result_df = fingerprint_documents(docs_df, keep=["doc_id", "row", "a.b"])
    assert result_df.columns == ["doc_id", "row", "a.b", "fingerprint"]
    expected = [(doc.doc_id, "row", "a.b", reference_simhash(doc.text)) for doc in docs]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    rng, rows = Random(0), []
    for doc_id in range(40):
        original, replacement = (generate_text(rng, 600).split() for _ in range(2))
        rows.append((doc_id, None, " ".join(original)))
        rows += [
            (doc_id, n, "\n".join(replacement[:n] + original[n:]).upper())
            for n in (0, 6, 200, 600)
        ]
    texts_df = spark.createDataFrame(rows, "doc_id int, replaced int, text string")
    result_df = fingerprint_documents(texts_df, keep=["doc_id", "replaced"])
    originals_df = result_df.where("replaced IS NULL").selectExpr(
        "doc_id", "fingerprint AS original"
    )
    avg_similarity = F.avg(hamming_similarity(F.col("original"), F.col("fingerprint")))
    means = dict(
        collect_sorted_rows(
            result_df.join(originals_df, "doc_id")
            .groupBy("replaced")
            .agg(avg_similarity)
        )
    )
    assert 1 == means[0] > means[6] > 0.94 > means[200] > 0.7 > 0.6 > means[600] > 0.45


def test_formats_fingerprint_as_16_hex_digits(spark):
    actual = collect_sorted_rows(spark.range(-1, 11, 11).select(as_hex(F.col("id"))))
    assert actual == [("000000000000000a",), ("ffffffffffffffff",)]


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (7, None), (0, None)])
def test_finds_every_pair_within_radius_exactly_once(spark, radius, blocks):
    distinct = sorted(set(generate_clustered_fingerprints(Random(0))))
    pairs = [
        (left, right, hamming_distance(left, right))
        for left, right in combinations(distinct, 2)
    ]
    df = spark.createDataFrame(pa.table({"bits": distinct}))
    pairs_df = find_pairs_within_radius(df, radius, Workspace(spark), blocks)
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in pairs if pair[2] <= radius
    ]


def test_key_width_grows_with_corpus_to_bound_bucket_size():
    for count in (10**3, 10**6, 10**9, 10**12):
        masks = table_masks(3, choose_num_blocks(3, count))
        assert count / 2 ** min(hamming_distance(mask, 0) for mask in masks) < 50


def test_clusters_match_reference_without_python_udfs_or_cross_joins(
    spark, monkeypatch
):
    rng = Random(1)
    plans = []
    original_keep = Scratch.keep

    def keep_spy(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_keep(scratch, df)

    rows = list(enumerate(generate_clustered_fingerprints(rng)))
    rows += [rows[9]] * 500 + [
        (None, rows[20][1]),
        (None, 0x5555_5555_5555_5555),
        (7, 0x0F0F0F0F),
    ]
    input_df = spark.createDataFrame(
        [*rows, (-1, None)], "doc_id bigint, fingerprint bigint"
    )
    input_df = input_df.withColumns(
        {name: F.lit("x") for name in [*CONFLICTING_COLUMNS, "n_links", "class_id"]}
    )
    monkeypatch.setattr(Scratch, "keep", keep_spy)
    result_df = cluster_fingerprints(input_df)
    assert result_df.columns == input_df.columns
    expected = [
        (*row, "x")
        for row in [*reference_fingerprint_clusters(rows), (-1, None, None, None)]
    ]
    assert_same_rows(
        collect_sorted_rows(
            result_df, "doc_id", "fingerprint", "n_links", "class_id", "id"
        ),
        expected,
    )
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))


def test_empty_input_produces_no_clusters(spark):
    assert cluster_fingerprints(fingerprint_documents(documents(spark, []))).isEmpty()
