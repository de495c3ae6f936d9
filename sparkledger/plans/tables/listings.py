"""Account table listings: full scans, column projections, pagination and file exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.text import plain_number, render_template
from sparkledger.operators.ordering import number_rows
from sparkledger.operators.paging import (
    SortKey,
    encode_cursor,
    filter_after_cursor,
    sort_page,
)
from sparkledger.sources.catalog import ACCOUNTS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import Output
from sparkledger.storage.scratch import Scratch

LISTED_COLUMNS = ("account_id", "account_holder", "balance")
SORT_BY_BALANCE_DESC = ("balance:desc",)
PAGE_SIZE = 20
ACCOUNT_LINE = "Account ID {account_id}: {account_holder}, balance {balance}"


def all_accounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the full account table with its declared schema."""
    return ACCOUNTS.read(spark, inputs)


def account_columns(
    spark: SparkSession, inputs: Inputs, columns: Sequence[str] = LISTED_COLUMNS
) -> DataFrame:
    """Select `columns` from the account table. Other columns are pruned from the scan."""
    return ACCOUNTS.read(spark, inputs).select(*columns)


def account_page(
    spark: SparkSession,
    inputs: Inputs,
    sort_by: Sequence[str] = SORT_BY_BALANCE_DESC,
    page_size: int = PAGE_SIZE,
    page: int = 0,
) -> DataFrame:
    """Return one page of sorted accounts at any offset, sorting only the rows near that page."""
    accounts = ACCOUNTS.read(spark, inputs)
    return sort_page(
        accounts, _with_tiebreaker(sort_by), page, page_size, Scratch(spark)
    ).rows


def account_page_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    sort_by: Sequence[str] = SORT_BY_BALANCE_DESC,
    page_size: int = PAGE_SIZE,
    page: int = 0,
    bookmark: str | None = None,
) -> DataFrame:
    """Publish one `page` of sorted accounts and the listing's `totals`, without a full sort.

    Also publishes the page's `bookmark`, a keyset pagination cursor. When one is passed, the
    listing and its totals start after it, so accounts opened or closed between runs do not cause
    other accounts to be skipped or repeated.
    """
    sort_keys = _with_tiebreaker(sort_by)
    accounts = ACCOUNTS.read(spark, inputs)
    if bookmark is not None:
        accounts = filter_after_cursor(accounts, sort_keys, bookmark)
    with Scratch(spark) as scratch, Output(spark, output).publish() as release:
        page_df, *totals = sort_page(accounts, sort_keys, page, page_size, scratch)
        schema = "page_no bigint, total_rows bigint, total_pages bigint"
        release.json(
            "totals", spark.createDataFrame([(page, *totals)], schema).coalesce(1)
        )
        page_df = release.table("page", page_df)
        next_cursor = (
            F.lit(encode_cursor(page_df, sort_keys) or bookmark)
            .cast("string")
            .alias("bookmark")
        )
        release.json("bookmark", spark.range(1, numPartitions=1).select(next_cursor))
    return page_df


def sorted_account_pages(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    sort_by: Sequence[str] = SORT_BY_BALANCE_DESC,
    page_size: int = PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Publish all accounts in numbered pages with `totals`, and return every page or only `page`.

    Files are sorted by page, so a filter on `page_no` reads only the matching row group.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    sort_keys = list(map(SortKey.parse, _with_tiebreaker(sort_by)))
    required_cols = dict.fromkeys([*LISTED_COLUMNS, *[key.name for key in sort_keys]])
    accounts = account_columns(spark, inputs, list(required_cols))
    row_index = F.col("number") - 1
    with Scratch(spark) as scratch, Output(spark, output).publish() as release:
        paged = number_rows(
            accounts, [key.ordering() for key in sort_keys], "number", scratch
        ).select(
            "account_id",
            F.call_function("div", row_index, F.lit(page_size)).alias("page_no"),
            (row_index % page_size).cast("int").alias("slot"),
            "account_holder",
            "balance",
        )
        pages = release.table("pages", paged.sortWithinPartitions("page_no", "slot"))
        total_pages = F.coalesce(F.max("page_no") + 1, F.lit(0)).alias("total_pages")
        release.json("totals", pages.agg(F.count("*").alias("total_rows"), total_pages))
    return pages if page is None else pages.filter(F.col("page_no") == page)


def account_json_export(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish the accounts as JSON Lines, and read them back."""
    with Output(spark, output).publish() as release:
        return release.json("accounts", ACCOUNTS.read(spark, inputs))


def account_text_report(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish one line of text per account, and read the lines back."""
    line = render_template(
        ACCOUNT_LINE, null="unknown", balance=plain_number(F.col("balance"))
    )
    report = ACCOUNTS.read(spark, inputs).select(line.alias("line"))
    with Output(spark, output).publish() as release:
        return release.lines("report", report, "line").toDF("line")


def _with_tiebreaker(sort_by: Sequence[str]) -> list[str]:
    return [*sort_by, ACCOUNTS.key]
