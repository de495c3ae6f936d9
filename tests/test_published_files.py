"""Tests for job side outputs and for data that must be excluded from published files."""

from __future__ import annotations

import hashlib
import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sparkledger.plans.customers.changes import customer_delete, customer_upsert
from sparkledger.plans.customers.intake import customers_after_inserts
from sparkledger.plans.customers.reports import customer_json_export
from sparkledger.plans.feeds import json_feeds, squads
from sparkledger.plans.loans.book import instalment_calendar
from sparkledger.plans.loans.reminders import reminder_digest
from sparkledger.plans.services import details
from sparkledger.plans.tables.listings import sorted_account_pages
from sparkledger.sources import catalog
from sparkledger.storage.outputs import Output
from sparkledger.streaming.services import failed_login_stream
from tests.awkward_tables import JSON_EDGE_CASES
from tests.support import (
    START,
    assert_matches_sql,
    collect_sorted_column,
    collect_sorted_rows,
    read_published_text,
    write_table,
)


@pytest.fixture
def lines(spark, output):
    return lambda name: read_published_text(
        Output(spark, output).latest(), name
    ).splitlines()


@pytest.fixture
def documents(lines):
    return lambda name: [json.loads(line, parse_float=Decimal) for line in lines(name)]


def test_json_response_includes_null_fields(spark, tmp_path, output, documents):
    write_table(tmp_path, catalog.ACCOUNTS, [(1, "007", 1, "Asha", None, "0.00000001")])
    requests = [
        (n, START, START, "", f"/accounts/{account_number}")
        for n, account_number in enumerate(["007", "7"])
    ]
    details.account_detail_job(
        spark, write_table(tmp_path, catalog.REQUESTS, requests), output
    )
    assert sorted(
        documents("answers"), key=lambda response: response["request_id"]
    ) == [
        {
            "request_id": 0,
            "number": "007",
            "found": True,
            "type": None,
            "balance": Decimal("1e-8"),
        },
        {"request_id": 1, "number": "7", "found": False, "type": None, "balance": None},
    ]


def dump_folder_contents(folder: Path) -> str:
    files = [path for path in folder.rglob("*") if path.is_file()]
    tables = [
        pq.read_table(file).to_pylist() for file in files if file.suffix == ".parquet"
    ]
    return str([tables, [file.read_bytes() for file in files]])


def test_book_list_preserves_order_and_reports_unreadable_files(
    spark, tmp_path, output, lines
):
    payloads = [
        '[{"bname": "Zeta", "price": 450.50}, {"bname": "Alpha"}]',
        *JSON_EDGE_CASES,
    ]
    files = [
        (n, "books", f"{n}.json", START, payload) for n, payload in enumerate(payloads)
    ]
    json_feeds.book_list_job(
        spark, write_table(tmp_path, catalog.LANDED_FILES, files), output
    )
    assert lines("book_lines") == ["0\t1\tZeta\t450.5", "0\t2\tAlpha\t"]
    unreadable_ids = collect_sorted_column(
        Output(spark, output).read("unreadable_files"), "file_id"
    )
    assert [payloads[n] for n in unreadable_ids] == [
        payload for payload in JSON_EDGE_CASES if payload != "[]"
    ]


def test_squad_lists_preserve_order(spark, tmp_path, output, lines):
    players = [{"player_name": n, "score": s} for n, s in zip("ZYX", [70, 95, 40])]
    inputs = write_table(
        tmp_path, catalog.SQUADS, [(9, players, list("GFE"), list("DCBA"))]
    )
    squads.player_score_job(spark, inputs, output)
    assert lines("players") == ["9\t1\tMr. Z 70", "9\t2\tMr. Y 95", "9\t3\tMr. X 40"]
    assert lines("low_scorers") == ["9\t1\tMr. Z 70", "9\t2\tMr. X 40"]

    squads.squad_merge_job(spark, inputs, output)
    assert [line[-1] for line in lines("merged")] == list("GFEDCBA")
    assert lines("odd_picks") == ["9\t1\tFirst: G", "9\t3\tThird: E", "9\t5\tFifth: C"]
    assert lines("even_picks") == [
        "9\t2\tSecond: F",
        "9\t4\tFourth: D",
        "9\t6\tSixth: B",
    ]


def test_upserts_report_null_keys_and_deletes_report_unmatched_keys(
    spark, tmp_path, output, documents
):
    write_table(tmp_path, catalog.CUSTOMERS, [(1,), (2,)])
    changes = [
        ("delete", 1),
        ("delete", 1),
        ("delete", None),
        ("delete", 8),
        ("save", None),
    ]
    feed = [(n, START, START, *change) for n, change in enumerate(changes)]
    inputs = write_table(tmp_path, catalog.CUSTOMER_FEED, feed * 2)

    assert collect_sorted_column(
        customer_delete(spark, inputs, output), "customer_id"
    ) == [2]
    assert documents("report") == [{"n_deleted": 1, "n_unknown": 1}]
    customer_upsert(spark, inputs, output)
    assert collect_sorted_column(
        Output(spark, output).read("saves_without_key"), "change_id"
    ) == [4]


def test_customer_with_over_a_million_loans_produces_one_document(
    spark, tmp_path, output
):
    count = 1_000_001
    write_table(tmp_path, catalog.CUSTOMERS, [(1, "Asha")])
    inputs = write_table(tmp_path, catalog.ACCOUNTS, [(1, "007", 1, "Asha", None, 4)])
    columns = [
        "id loan_id",
        "1L customer_id",
        "2L emi",
        f"TIMESTAMP_NTZ'{START}' due_date",
    ]
    spark.range(count).selectExpr(*columns).write.parquet(catalog.LOANS.path(inputs))

    exported = customer_json_export(spark, inputs, output)
    assert collect_sorted_rows(
        exported.selectExpr("size(account_list)", "size(loan_list)")
    ) == [(1, count)]
    reminders = reminder_digest(spark, inputs).selectExpr(
        f"loan_ids[{count - 1}]", "shortfall"
    )
    assert collect_sorted_rows(reminders) == [(count - 1, 2 * count - 4)]


def test_inserts_violating_constraints_are_published_as_rejected(
    spark, tmp_path, output
):
    write_table(tmp_path, catalog.CUSTOMERS, [(1,)])
    feed = [(n, START, START, "save", key) for n, key in enumerate([1, 2, None])]
    inputs = write_table(tmp_path, catalog.CUSTOMER_FEED, feed)
    assert collect_sorted_column(
        customers_after_inserts(spark, inputs, output), "customer_id"
    ) == [1, 2]
    assert collect_sorted_column(
        Output(spark, output).read("rejected"), "customer_id"
    ) == [None, 1]


@pytest.mark.parametrize(("rows", "pages"), [(0, 0), (6, 2), (7, 3)])
def test_pagination_publishes_row_and_page_totals(
    spark, tmp_path, output, documents, rows, pages
):
    inputs = write_table(tmp_path, catalog.ACCOUNTS, [(key,) for key in range(rows)])
    sorted_account_pages(spark, inputs, output, page_size=3)
    assert documents("totals") == [{"total_rows": rows, "total_pages": pages}]


def test_unscheduled_loans_are_reported(spark, awkward, output):
    instalment_calendar(spark, awkward, output)
    is_schedulable = "due_date IS NOT NULL AND emi > 0 AND tenure BETWEEN 1 AND 600"
    sql = f"SELECT loan_id FROM loans WHERE ({is_schedulable}) IS NOT TRUE"
    assert_matches_sql(
        Output(spark, output).read("unscheduled").select("loan_id"), sql, awkward
    )


def test_single_page_with_custom_sort_order_matches_sql(spark, awkward):
    sort_by = ["account_type:desc", "balance"]
    page = sorted_account_pages(spark, awkward, sort_by=sort_by, page_size=7, page=2)
    sql = """SELECT account_id FROM bank_accounts
             ORDER BY account_type DESC NULLS LAST, balance NULLS LAST, account_id
             LIMIT 7 OFFSET 14"""
    assert_matches_sql(page.select("account_id"), sql, awkward)
