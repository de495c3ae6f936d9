"""Tests for running aggregates, row numbering and per-group results on skewed data."""

from __future__ import annotations

from decimal import Decimal
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from sparkledger.operators.groups import collect_ordered_lists, top_per_group
from sparkledger.operators.ordering import number_rows
from sparkledger.operators.paging import sort_page
from sparkledger.operators.timeline import SLICE, Timeline, running_max, latest, total
from sparkledger.session import settings
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return (key, time, id, value) rows in timeline order. Most have the same time."""
    rng = Random(5)
    values = [
        None,
        None,
        Decimal("0.00000001"),
        Decimal(-7),
        Decimal("9999999999999999.99999999"),
    ]
    keys = ["hot"] * 10 + [None] * 5 + list("abcde")
    generated_rows = [
        (rng.choice(keys), rng.choice([0] * 8 + [-1, 1]), n, rng.choice(values))
        for n in range(4000)
    ]
    return sorted(generated_rows, key=lambda row: (str(row[0]), *row[1:3]))


@pytest.fixture(scope="module")
def table(spark, rows):
    shuffled_rows = Random(6).sample(rows, len(rows))
    return spark.createDataFrame(
        shuffled_rows, "key string, time int, id int, value decimal(24,8)"
    )


def group_by_key(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    return {key: list(group) for key, group in groupby(rows, key=lambda row: row[0])}


@pytest.mark.parametrize("sampled", ["true", "false", "id < 300 or key = 'a'"])
def test_running_aggregates_are_independent_of_sample(table, rows, sampled):
    value_col = F.col("value")
    result_df = Timeline(table.filter(sampled), ["key"], ["time", "id"]).running(
        table,
        total=total(value_col),
        total_before=total(value_col, before=True),
        highest=running_max(value_col),
        latest_before=latest(value_col, before=True),
    )

    expected = []
    for group in group_by_key(rows).values():
        running_total = 0
        max_value = None
        last_value = None
        for _, _, row_id, amount in group:
            previous_total = running_total
            previous_value = last_value
            if amount is not None:
                running_total = running_total + amount
                last_value = amount
                max_value = amount if max_value is None else max(max_value, amount)
            expected.append(
                (row_id, running_total, previous_total, max_value, previous_value)
            )
    assert_same_rows(
        collect_sorted_rows(result_df.drop("key", "time", "value", SLICE)), expected
    )


def test_window_partitions_stay_small_under_skew(table, rows):
    counts_df = Timeline(table, ["key"], ["time", "id"]).running(
        table, n=total(F.lit(1))
    )
    max_partition_rows = (
        counts_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < len(rows) / 12


def test_rows_are_numbered_consecutively_across_partitions(spark, table, rows, scratch):
    order_by = [F.desc("time"), F.col("id")]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = collect_sorted_rows(
            number_rows(table, order_by, "number", scratch), "number", "id"
        )
    expected_ids = [row[2] for row in sorted(rows, key=lambda row: (-row[1], row[2]))]
    assert numbered_rows == list(enumerate(expected_ids, start=1))
    page_df = sort_page(
        table, ["time:desc", "id"], page=3, size=7, scratch=scratch
    ).rows
    assert [row.id for row in page_df.collect()] == expected_ids[21:28]


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_rows_per_group(table, rows, limit):
    top_df = top_per_group(table, "key", [F.col("time"), F.col("id")], limit, "rank")
    groups = group_by_key(rows).values()
    expected = [
        (row[2], rank) for group in groups for rank, row in enumerate(group[:limit], 1)
    ]
    assert_same_rows(collect_sorted_rows(top_df, "id", "rank"), expected)


def test_collects_one_complete_ordered_list_per_key(table, rows):
    lists_df = collect_ordered_lists(table, "key", ["time", "id"], F.col("id"), "ids")
    expected = [
        (key, [row[2] for row in group]) for key, group in group_by_key(rows).items()
    ]
    assert_same_rows(collect_sorted_rows(lists_df), expected)
