"""Tests for text search by match mode and case sensitivity, with one term or a table of terms."""

from __future__ import annotations

import math
import operator
from itertools import product
from random import Random
from string import ascii_letters

import pytest

from sparkledger.operators.bloom import bloom_filter_by_keys
from sparkledger.operators.keyed import filter_by_example
from sparkledger.operators.lookups import lookup
from sparkledger.operators.text_search import find_candidate_pairs
from sparkledger.plans.customers.search import customer_search_job, search_customers
from sparkledger.sources.catalog import CUSTOMERS
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    collect_sorted_rows,
    write_table,
)

MODES = {
    "exact": operator.eq,
    "starts_with": str.startswith,
    "ends_with": str.endswith,
    "contains": operator.contains,
}
LONG_NAME = "a very long name that goes on and on"
NAMES = [
    "Ann",
    "ANNA",
    "Joann",
    " Ann ",
    "A%n",
    "Émile😀\nZola",
    "İz",
    "",
    LONG_NAME,
    f"x {LONG_NAME}!",
    None,
]


@pytest.mark.parametrize(
    ("mode", "ignore_case", "keys"),
    [
        ("exact", False, [0]),
        ("starts_with", True, [0, 1]),
        ("ends_with", True, [0, 2]),
        ("contains", False, [0, 3]),
    ],
)
def test_filter_by_example_respects_mode_and_case(spark, mode, ignore_case, keys):
    df = spark.createDataFrame(list(enumerate(NAMES)), "key int, name string")
    result_df = filter_by_example(df, {"name": "Ann", "key": None}, mode, ignore_case)
    assert collect_sorted_column(result_df, "key") == keys


def test_search_matches_brute_force_comparison(spark, tmp_path):
    customers = list(enumerate(NAMES + ["Ann"] * 300))
    terms = [
        "Ann",
        "n",
        "a%",
        "A_n",
        "éMILE😀\n",
        "😀",
        "i",
        LONG_NAME,
        LONG_NAME[:-1] + "x",
        "nobody",
    ]
    expected = []
    for term, mode, ignore_case in product(terms, MODES, (False, True)):
        normalize, predicate = str.lower if ignore_case else str, MODES[mode]
        keys = [
            key
            for key, name in customers
            if name and predicate(normalize(name), normalize(term))
        ]
        num_pages = math.ceil(len(keys) / 7)
        for page in range(max(num_pages, 1)):
            expected.append(
                (
                    term,
                    mode,
                    ignore_case,
                    page,
                    keys[7 * page :][:7],
                    len(keys),
                    num_pages,
                )
            )

    inputs = write_table(tmp_path, CUSTOMERS, customers)
    result_df = customer_search_job(
        spark, inputs, terms=[*terms, "Ann", ""], page_size=7
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("template", ["{long} {n:05}", "{long} {n:05} {long}"])
def test_long_common_substrings_produce_no_false_candidates(spark, scratch, template):
    names = [
        template.format(long="The State Cooperative Bank Branch", n=n)
        for n in range(2000)
    ]
    texts_df = spark.createDataFrame(list(enumerate(names)), "key bigint, text string")
    searches_df = texts_df.selectExpr(
        "text AS term", "explode(array(false, true)) AS ignore_case"
    )
    expected = [
        (name, ignore_case, key)
        for key, name in enumerate(names)
        for ignore_case in (False, True)
    ]
    assert (
        collect_sorted_rows(find_candidate_pairs(searches_df, texts_df, scratch))
        == expected
    )


def test_empty_term_returns_no_pages(spark, tmp_path):
    inputs = write_table(tmp_path, CUSTOMERS, enumerate(NAMES))
    assert customer_search_job(spark, inputs, terms=[""]).isEmpty()


def test_search_handles_case_variants_duplicates_and_lowercase_expansion(
    spark, tmp_path
):
    names = [
        "abab ABAB abab",
        "Abab",
        "İ" * 13,
        "x" * 24,
        "x" * 25,
        "a\ufffdb",
        "b",
    ] * 3
    terms = [
        "ab",
        "AB",
        "Ab",
        "abab",
        "b",
        "İ" * 13,
        "i̇" * 13,
        "x" * 24,
        "X" * 25,
        "\ufffd",
    ]
    expected = []
    for term, mode, ignore_case in product(terms, MODES, (False, True)):
        normalize, predicate = str.lower if ignore_case else str, MODES[mode]
        keys = [
            key
            for key, name in enumerate(names)
            if predicate(normalize(name), normalize(term))
        ]
        num_pages = math.ceil(len(keys) / 2)
        for page in range(max(num_pages, 1)):
            expected.append(
                (
                    term,
                    mode,
                    ignore_case,
                    page,
                    keys[2 * page :][:2],
                    len(keys),
                    num_pages,
                )
            )

    inputs = write_table(tmp_path, CUSTOMERS, enumerate(names))
    result_df = customer_search_job(spark, inputs, terms=terms, page_size=2)
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_unmatched_substrings_are_filtered_before_join(spark, scratch, monkeypatch):
    rng, row_counts = Random(0), []
    names = ["".join(rng.choices(ascii_letters, k=20)) for _ in range(1000)]
    customers_df = spark.createDataFrame(
        list(enumerate(names)), ["customer_id", "customer_name"]
    )
    terms_df = customers_df.selectExpr(
        "left(customer_name, 6 + int(customer_id) % 15) AS term"
    )

    def lookup_spy(requests, *args, **kwargs):
        row_counts.append(requests.count())
        return lookup(requests, *args, **kwargs)

    monkeypatch.setattr("sparkledger.operators.text_search.lookup", lookup_spy)
    pages_df = search_customers(
        terms_df, customers_df, scratch, modes=["starts_with"], case="match"
    )
    assert sorted(ids for (ids,) in pages_df.select("customer_ids").collect()) == [
        [key] for key in range(len(names))
    ]
    assert max(row_counts) < 2 * len(names)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_filter_by_keys(
        spark.range(400_000), spark.range(0, 400_000, 10), 40_000
    )
    assert filtered_df.filter("id % 10 = 0").count() == 40_000
    assert filtered_df.count() < 40_000 + 360_000 // 100
