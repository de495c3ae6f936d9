"""Tests that pagination returns the correct slice while sorting few rows outside the page."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkledger.operators import paging
from sparkledger.operators.paging import (
    SPARE_ROWS,
    SortKey,
    encode_cursor,
    filter_after_cursor,
    sort_page,
)
from sparkledger.plans.tables.listings import account_page_job
from sparkledger.session import settings
from sparkledger.sources.catalog import ACCOUNTS
from sparkledger.storage.outputs import Output
from sparkledger.storage.scratch import Scratch
from tests.support import (
    START,
    collect_sorted_column,
    get_data_folder,
    collect_sorted_rows,
    run_sql,
    write_table,
)

VALUES = {
    "name": [None, "", "a", "a ", "B", "é", "￿", "😀", 'two\n"lines"'],
    "amount": [
        None,
        *map(Decimal, ["-1.00000000", "0.00000001", "9999999999999999.99999999"]),
    ],
    "ratio": [None, math.nan, math.inf, -math.inf, 0.1, 1e-320],
    "time": [None, START, START + timedelta(microseconds=1)],
    "flag": [None, False, True],
}


def sorted_ids(rows: list[dict], sort_by: list[str]) -> list[int]:
    for name, descending, nulls_first in map(SortKey.parse, reversed(sort_by)):
        non_nulls = [row for row in rows if row[name] is not None]
        non_nulls.sort(
            key=lambda r: (1,) if r[name] != r[name] else (0, r[name]),
            reverse=descending,
        )
        nulls = [row for row in rows if row[name] is None]
        rows = nulls + non_nulls if nulls_first else non_nulls + nulls
    return [row["id"] for row in rows]


def collect_page_ids(page: paging.Page) -> list[int]:
    return page.rows.toArrow()["id"].to_pylist()


def test_pages_match_sorted_slices_across_sort_orders_and_types(spark, scratch):
    rng = Random(0)
    rows = [
        {"id": n, **{c: rng.choice(v) for c, v in VALUES.items()}} for n in range(5003)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(2)
    cases = [
        (["name", "amount:desc", "id"], 0, 20),
        (["name:desc:nulls_first", "id:desc"], 27, 20),
        (["amount:nulls_first", "flag:desc", "id"], 3, 400),
        (["ratio", "time:desc:nulls_first", "id"], 190, 20),
        (["ratio:desc", "name:asc:nulls_last", "id"], 250, 20),
        (["time", "time:desc", "id"], 5002, 1),
        (["id"], 251, 20),
        (["id"], 2**70, 20),
    ]
    with ThreadPoolExecutor(4) as pool:
        actual = list(
            pool.map(
                lambda case: collect_page_ids(sort_page(df, *case, scratch)), cases
            )
        )
    assert actual == [
        sorted_ids(rows, sort_by)[page * size :][:size] for sort_by, page, size in cases
    ]


@pytest.mark.parametrize("page", [0, 20_000, 49_999])
def test_sorts_only_ranges_overlapping_page(spark, scratch, rows_written, page):
    accounts = spark.range(1_000_000).withColumn(
        "balance", F.least("id", F.lit(500_000))
    )
    result = sort_page(accounts, ["balance:desc", "id:desc"], page, 20, scratch)
    assert collect_page_ids(result) == list(range(1_000_000))[::-1][page * 20 :][:20]
    assert result[1:] == (1_000_000, 50_000)
    assert max(rows_written) < 20_000
    assert rows_written[-1] <= 20 + SPARE_ROWS


def test_small_sample_still_returns_correct_page(spark, scratch, monkeypatch):
    monkeypatch.setattr(paging, "SAMPLE_ROWS", 3)
    result = sort_page(spark.range(20_000, numPartitions=2), ["id"], 100, 70, scratch)
    assert collect_page_ids(result) == list(range(7000, 7070))


def test_returns_full_page_when_all_sort_keys_tie(spark, scratch):
    tied_df = spark.range(3000).selectExpr("7 AS id")
    assert collect_page_ids(sort_page(tied_df, ["id"], 5, 3, scratch)) == [7] * 3


def test_supports_arbitrary_column_names_and_nested_sort_keys(spark, scratch):
    names = ["row", "number", "key0", "_row", "_range", "a.b"]
    struct_column = F.struct((-F.col("id")).alias("id")).alias("inner")
    extra_columns = [F.lit(name).alias(name) for name in names]
    df = spark.range(3000, numPartitions=2).select("id", struct_column, *extra_columns)
    page_df = sort_page(df, ["inner.id", "ID", "id"], 3, 2, scratch).rows
    assert page_df.columns == df.columns
    assert page_df.collect() == [(n, (-n,), *names) for n in (2993, 2992)]


def test_cursor_resumes_at_next_row_across_sort_orders_and_types(spark):
    rng = Random(1)
    rows = [
        {"id": n, **{c: rng.choice(v) for c, v in VALUES.items()}} for n in range(200)
    ]
    rows = [{**row, "instant": row["time"]} for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
    df = df.withColumn("instant", F.col("instant").cast("timestamp"))
    for name in [*VALUES, "instant"]:
        for options, offset in [
            ("", 90),
            (":desc", 10),
            (":desc:nulls_first", 3),
            (":asc", 199),
        ]:
            sort_by = [name + options, "id"]
            ids = sorted_ids(rows, sort_by)
            cursor = encode_cursor(df.filter(F.col("id").isin(ids[:offset])), sort_by)
            assert collect_sorted_column(
                filter_after_cursor(df, sort_by, cursor), "id"
            ) == sorted(ids[offset:])


def test_cursor_requires_non_empty_page_and_matching_sort_order(spark):
    assert encode_cursor(spark.range(0), ["id"]) is None
    for invalid_cursor in (encode_cursor(spark.range(3), ["id"]), "7"):
        with pytest.raises(ValueError, match="not a bookmark"):
            filter_after_cursor(spark.range(3), ["id:desc"], invalid_cursor)


def test_page_job_resumes_from_cursor_across_inserts_and_deletes(
    spark, tmp_path, output
):
    cursor, pages = None, []
    for run, ids in enumerate(
        [[9, 8, 7, 6, 5], [7, 6, 5], [12, 11, 10, 7, 6, 5], [5], [5, 1]]
    ):
        accounts = [{"account_id": n, "balance": Decimal(n)} for n in ids]
        inputs = write_table(tmp_path / str(run), ACCOUNTS, accounts)
        page = account_page_job(spark, inputs, output, page_size=2, bookmark=cursor)
        pages.append([row.account_id for row in page.collect()])
        [(cursor,)] = collect_sorted_rows(Output(spark, output).read("bookmark"))
    assert pages == [[9, 8], [7, 6], [5], [], [1]]


def test_empty_table_has_no_pages(spark, scratch):
    result = sort_page(spark.range(0), ["id"], 0, 20, scratch)
    assert (collect_page_ids(result), result.total_rows, result.total_pages) == (
        [],
        0,
        0,
    )


@pytest.mark.parametrize(
    "term", ["id:down", "id:nulls_first:desc", "id:", "id:asc:desc"]
)
def test_rejects_malformed_sort_key(term):
    with pytest.raises(ValueError, match="is not column"):
        SortKey.parse(term)


def test_page_job_publishes_totals_and_pushes_down_range_filter(
    spark, output, monkeypatch
):
    inputs = get_data_folder("sf0.1")
    plans = []
    original_keep = Scratch.keep

    def capture_plan(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", capture_plan)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        page = account_page_job(spark, inputs, output, page_size=30, page=333)
    sql = "FROM bank_accounts ORDER BY balance DESC NULLS LAST, account_id LIMIT 30 OFFSET 9990"
    assert list(map(tuple, page.collect())) == run_sql(sql, inputs)[1]
    assert collect_sorted_rows(Output(spark, output).read("totals")) == [
        (333, 20_000, 667)
    ]
    assert "Exchange" not in plans[0]
    assert "LessThan(balance" in plans[0] and "GreaterThan(balance" in plans[0]
