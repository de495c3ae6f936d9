"""Tests that MinHash groups match the connected components of an all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sparkledger.llm.common import sieve
from sparkledger.llm.dedup import near_duplicates
from sparkledger.llm.dedup.minhash import compute_shingle_sets, compute_signatures
from sparkledger.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    Doc,
    documents,
    make_edge_case_docs,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows


def extract_shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def reference_near_duplicates(docs: list[Doc]) -> list[tuple]:
    shingle_sets, labels = [extract_shingles(doc.text) for doc in docs], list(
        range(len(docs))
    )
    for i, j in combinations(range(len(docs)), 2):
        overlap = labels[i] != labels[j] and len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    rows = []
    for doc, shingles, doc_label in zip(docs, shingle_sets, labels):
        ids = {
            other.doc_id for other, label in zip(docs, labels) if label == doc_label
        } - {None}
        min_id = min(ids, default=None)
        rows.append((doc.doc_id, len(shingles), min_id, doc.doc_id == min_id))
    return rows


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = words_of(text)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_reference_for_duplicates_chains_borderline_pairs_and_edge_cases(
    spark,
):
    rng = Random(0)
    duplicate_text = generate_text(rng, 120)
    template = generate_text(rng, 400)
    originals = [generate_text(rng, rng.randint(40, 500)) for _ in range(40)]
    texts = [
        *[duplicate_text] * 60,
        duplicate_text.upper(),
        *originals,
        *[
            apply_random_edits(rng, text, len(words_of(text)) // 33)
            for text in originals
        ],
        *[apply_random_edits(rng, template, rng.randint(3, 12)) for _ in range(60)],
        *[
            make_numbered_words("chain", 10 * step, 10 * step + 100)
            for step in range(40)
        ],
        *[make_numbered_words("at", 0, 304), make_numbered_words("at", 0, 404)],
        *[make_numbered_words("below", 0, 303), make_numbered_words("below", 0, 404)],
        *[make_numbered_words("tiny", 0, 7), make_numbered_words("tiny", 0, 8)],
        *["few WORDS", "Few\twords", "few words more", "É", "é"],
    ]
    docs = [
        *map(Doc, rng.sample(range(5000), len(texts)), texts),
        *make_edge_case_docs(),
    ]
    assert_same_rows(
        collect_sorted_rows(near_duplicate_groups(documents(spark, docs))),
        reference_near_duplicates(docs),
    )


def test_finds_pair_in_large_buckets_when_neither_document_matches_the_hub(spark):
    rng = Random(1)
    words = make_numbered_words("w", 0, 1000).split()
    distractors = [apply_random_edits(rng, " ".join(words), 24) for _ in range(150)]
    pair = [" ".join([*words, make_numbered_words(prefix, 0, 165)]) for prefix in "pq"]
    docs = list(map(Doc, range(152), distractors + pair))
    expected = reference_near_duplicates(docs)
    assert [row[2] for row in expected] == [*range(151), 150]
    assert (
        collect_sorted_rows(near_duplicate_groups(documents(spark, docs))) == expected
    )


def test_large_groups_need_few_candidate_edges_per_document(spark, monkeypatch):
    candidate_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(edges, shingle_sets, similarity):
        candidate_counts.append(edges.count())
        return original_confirmed(edges, shingle_sets, similarity)

    rng = Random(2)
    template = generate_text(rng, 150)
    passage = generate_text(rng, 100)
    template_variant = apply_random_edits(rng, template, 8)
    texts = [
        *[apply_random_edits(rng, template, i % 10) for i in range(600)],
        *[apply_random_edits(rng, template_variant, 1) for _ in range(300)],
        *[f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(500)],
    ]
    docs = list(map(Doc, range(len(texts)), texts))
    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    assert collect_sorted_rows(
        near_duplicate_groups(documents(spark, docs))
    ) == reference_near_duplicates(docs)
    assert sum(candidate_counts) < 10 * len(docs)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(3)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 50)
    expected_docs = [
        Doc(2, apply_random_edits(rng, text, 1)),
        Doc(7, other_text),
        Doc(8, None),
        Doc(9, None),
    ]
    docs_df = documents(
        spark, [Doc(5, text), Doc(None, text), Doc(7, other_text), *expected_docs]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, expected_docs)
    )


@pytest.mark.parametrize(("words", "most"), [(sieve.WORDS, 1010), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, scratch, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "WORDS", words)
    keys_df = spark.range(10_000).toDF("word")
    bloom_filter = sieve.BloomFilter(keys_df.filter("word % 10 = 0"), scratch)
    matched = collect_sorted_rows(bloom_filter.passing(keys_df, "word"))
    unmatched = collect_sorted_rows(bloom_filter.others(keys_df, "word"))
    assert sorted(matched + unmatched) == collect_sorted_rows(keys_df)
    assert all(key % 10 for (key,) in unmatched) and len(matched) <= most


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    lengths = 4 + size, 4 + size * 3 // 4
    texts = [
        make_numbered_words(f"t{pair}x", 0, length)
        for pair in range(8000 // size + 20)
        for length in lengths
    ]
    signatures = compute_signatures(*compute_shingle_sets(pa.array(texts), 5))
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.02)
