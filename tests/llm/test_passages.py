"""Tests that passage deduplication matches a brute-force count of all word n-grams."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from sparkledger.llm.dedup.passages import remove_repeated_passages
from tests.llm.corpora import (
    Doc,
    documents,
    make_edge_case_docs,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_duplicate_passages(docs: list[Doc], window: int) -> list[tuple]:
    def extract_ngrams(words: list[str]) -> list[str]:
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(
        passage for doc in docs for passage in extract_ngrams(words_of(doc.text))
    )
    rows = []
    for doc in docs:
        words = words_of(doc.text)
        starts = [
            i for i, passage in enumerate(extract_ngrams(words)) if counts[passage] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = [word for i, word in enumerate(words) if i not in removed_indices]
        rows.append(
            (doc.doc_id, len(words), len(removed_indices), " ".join(kept_words))
        )
    return rows


@pytest.mark.parametrize(("window", "long_words"), [(35, 200_000), (2, 3_000)])
def test_removal_matches_reference_for_duplicate_passages_and_edge_cases(
    spark, window, long_words
):
    rng = Random(0)
    edge_case_docs = make_edge_case_docs(long_words)
    boilerplate, at_threshold, below_threshold = (
        generate_text(rng, size) for size in (60, 35, 34)
    )
    longest_text = max((doc.text or "" for doc in edge_case_docs), key=len)
    texts = [
        *[
            f"{generate_text(rng, 20)} {boilerplate} {generate_text(rng, 9)}"
            for _ in range(40)
        ],
        at_threshold,
        at_threshold.replace(" ", "\t \n"),
        at_threshold.upper(),
        below_threshold,
        below_threshold,
        f"{generate_text(rng, 40)} " * 2,
        "again " * 36,
        longest_text[-900:],
    ]
    docs = [*map(Doc, range(len(texts)), texts), *edge_case_docs]
    cleaned_df = remove_repeated_passages(documents(spark, docs), window)
    actual = collect_sorted_rows(
        cleaned_df, "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert_same_rows(actual, reference_duplicate_passages(docs, window))


def test_merges_overlapping_and_adjacent_windows_within_document_boundaries(spark):
    texts = ["a b c d x y z u p q r", "a b c", "b c d", "x y z", "p q r", "z u", "p"]
    cleaned_df = remove_repeated_passages(
        documents(spark, map(Doc, range(7), texts), 1), window=3
    )
    rows = collect_sorted_rows(cleaned_df, "doc_id", "removed", "kept_text")
    assert rows[0] == (0, [{"start": 0, "end": 7}, {"start": 8, "end": 11}], "u")
    assert rows[5] == (5, [], "z u")


@pytest.mark.parametrize("docs", [[], [Doc(1, None), Doc(2, "")]])
def test_handles_corpus_without_words(spark, docs):
    cleaned_df = remove_repeated_passages(documents(spark, docs))
    assert collect_sorted_rows(cleaned_df) == [
        (doc.doc_id, 0, 0, [], "") for doc in docs
    ]
