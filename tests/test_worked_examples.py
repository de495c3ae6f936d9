"""Tests against hand-computed results: typical inputs for bulk jobs and edge cases for reports."""

from __future__ import annotations

import base64
import hashlib
from datetime import timedelta
from decimal import Decimal

import pytest

from sparkledger.functions.clock import DEFAULT_RUN_TIME
from sparkledger.plans.customers import history, search
from sparkledger.plans.ledger import statements
from sparkledger.plans.ledger.transfers import transfer_funds_job
from sparkledger.plans.loans.reminders import loan_reminder_job
from sparkledger.plans.payments import activity
from sparkledger.plans.rules import jobs
from sparkledger.plans.rules.previews import payroll_bonus_cost
from sparkledger.plans.webapp.events import login_sessions
from sparkledger.sources import catalog
from tests.support import timestamp_at, collect_sorted_rows, write_table

ONE_MICROSECOND = timedelta(microseconds=1)
HOURLY_TIMESTAMPS = [timestamp_at(hours=hour) for hour in range(80)]


@pytest.fixture
def table(tmp_path):
    """Provide a helper that writes rows with the given columns and returns the input directory."""

    def write_rows(spec, columns: str, rows) -> str:
        return write_table(
            tmp_path, spec, [dict(zip(columns.split(), row)) for row in rows]
        )

    return write_rows


@pytest.fixture
def transfers(table):
    columns = "transfer_id requested_at from_account_id to_account_id amount"
    return lambda *rows: table(catalog.TRANSFERS, columns, rows)


def parse_decimals(text: str) -> list[Decimal]:
    return list(map(Decimal, text.split()))


def test_senior_discount_lowers_rate_by_one_point(spark, table):
    rows = zip(range(5), [65, 58, 70, 45, 62], [9.5, 10, 8.8, 9.2, 10.5])
    inputs = table(catalog.CUSTOMERS, "customer_id age interest_rate", rows)
    rates = collect_sorted_rows(
        jobs.senior_discount_job(spark, inputs), "customer_id", "interest_rate"
    )
    assert rates == list(enumerate(parse_decimals("8.5 10 7.8 9.2 9.5")))


def test_high_balance_customers_are_promoted_to_vip(spark, table):
    rows = zip(range(5), [8000, 15000, 25000, 7000, 12000], "NNNNN")
    inputs = table(catalog.CUSTOMERS, "customer_id balance is_vip", rows)
    vip_flags = collect_sorted_rows(
        jobs.vip_promotion_job(spark, inputs), "customer_id", "is_vip"
    )
    assert vip_flags == list(enumerate("NYYNY"))


def test_loans_due_within_thirty_days_get_a_reminder(spark, table):
    due_dates = [DEFAULT_RUN_TIME + timedelta(days=days) for days in (5, 15, 40, 25)]
    inputs = table(
        catalog.LOANS,
        "loan_id customer_name due_date",
        zip(range(4), "ABCD", due_dates),
    )
    assert collect_sorted_rows(loan_reminder_job(spark, inputs), "message") == [
        ("Reminder: Loan ID 0 for A is due on 06-JUL-2025",),
        ("Reminder: Loan ID 1 for B is due on 16-JUL-2025",),
        ("Reminder: Loan ID 3 for D is due on 26-JUL-2025",),
    ]


def test_savings_accounts_earn_one_percent_interest(spark, table):
    rows = zip(range(3), ["savings"] * 3, [10000, 15000, 20000])
    inputs = table(catalog.ACCOUNTS, "account_id account_type balance", rows)
    balances = collect_sorted_rows(
        jobs.monthly_interest_job(spark, inputs), "account_id", "balance"
    )
    assert balances == list(enumerate([10100, 15150, 20200]))


def test_ten_percent_bonus_applies_only_to_target_department(spark, table):
    rows = zip(
        range(5),
        ["IT", "HR", "IT", "Finance", "HR"],
        [50000, 45000, 60000, 55000, 48000],
    )
    inputs = table(catalog.EMPLOYEES, "emp_id department salary", rows)
    salaries = collect_sorted_rows(
        jobs.department_bonus_job(spark, inputs), "emp_id", "salary"
    )
    assert salaries == list(enumerate([50000, 49500, 60000, 55000, 52800]))


def test_transfer_with_sufficient_funds_updates_balances(spark, table):
    inputs = table(
        catalog.ACCOUNTS, "account_id balance", [(1, 15000), (2, 12000), (3, 8000)]
    )
    balances = collect_sorted_rows(
        transfer_funds_job(spark, inputs), "account_id", "balance"
    )
    assert balances == [(1, 10000), (2, 17000), (3, 8000)]


def test_liquidity_need_requires_negative_balance_and_breaks_ties_by_id(
    spark, table, transfers
):
    table(
        catalog.ACCOUNTS,
        "account_id balance",
        [(1, 10), (2, -5), (3, None), (4, 0), (5, 3)],
    )
    inputs = transfers(
        (1, HOURLY_TIMESTAMPS[0], 1, 2, 10),
        (3, HOURLY_TIMESTAMPS[1], 2, 1, 4),
        *[(2, HOURLY_TIMESTAMPS[1], 1, 99, 1)] * 2,
        (4, HOURLY_TIMESTAMPS[2], 1, 1, 100),
        (5, HOURLY_TIMESTAMPS[3], 5, 1, -7),
        (6, HOURLY_TIMESTAMPS[4], 3, 5, 2),
        (7, HOURLY_TIMESTAMPS[5], 5, None, 50),
    )
    assert collect_sorted_rows(activity.liquidity_need(spark, inputs)) == [
        (1, -1, 1, 2),
        (2, -5, 5, None),
        (4, 0, 0, None),
        (5, 3, 0, None),
    ]


def test_24_hour_velocity_window_excludes_start_and_includes_end(spark, transfers):
    inputs = transfers(
        (1, HOURLY_TIMESTAMPS[0], 1, 2, 1),
        (2, HOURLY_TIMESTAMPS[24] - ONE_MICROSECOND, 1, 3, 2),
        (3, HOURLY_TIMESTAMPS[24], 1, 2, 4),
        *[(4, HOURLY_TIMESTAMPS[24], 4, 2, 8)] * 2,
        (5, HOURLY_TIMESTAMPS[24], 1, 1, 16),
    )
    assert collect_sorted_rows(activity.transfer_velocity(spark, inputs)) == [
        (1, 1, 1, 1, 1),
        (2, 2, 3, 1, 2),
        (3, 2, 6, 2, 12),
        (4, 1, 8, 2, 12),
    ]


def test_double_submissions_include_one_minute_boundary_and_ignore_duplicate_rows(
    spark, transfers
):
    outside_window_ts = timestamp_at(seconds=120) + ONE_MICROSECOND
    inputs = transfers(
        *[(1, timestamp_at(), 1, 2, 5)] * 2,
        (2, timestamp_at(seconds=60), 1, 2, 5),
        (4, outside_window_ts, 1, 2, 5),
        (3, outside_window_ts, 1, 2, 5),
        (5, outside_window_ts, 1, 2, "5.00000001"),
        (6, outside_window_ts, 2, 1, 5),
    )
    double_submissions = collect_sorted_rows(activity.double_submissions(spark, inputs))
    assert double_submissions == [(2, 1, 60_000_000, 5), (4, 3, 0, 5)]


def test_corridor_totals_distinguish_unknown_countries_from_subtotals(
    spark, table, transfers
):
    table(catalog.COUNTRIES, "code", [("AAA",), ("BBB",)])
    table(
        catalog.CUSTOMERS,
        "customer_id country_code",
        [(1, "AAA"), (2, "BBB"), (3, "aaa")],
    )
    table(catalog.ACCOUNTS, "account_id customer_id", [(1, 1), (2, 2), (3, 3), (4, 1)])
    account_pairs = [(1, 2), (1, 2), (4, 2), (1, 3), (99, 1)]
    inputs = transfers(
        *[(n, timestamp_at(), *pair, 2**n) for n, pair in enumerate(account_pairs)]
    )
    assert collect_sorted_rows(activity.transfer_corridor_totals(spark, inputs)) == [
        ("all", None, None, 5, 31, 3),
        ("from", None, None, 1, 16, 1),
        ("from", "AAA", None, 4, 15, 2),
        ("pair", None, "AAA", 1, 16, 1),
        ("pair", "AAA", None, 1, 8, 1),
        ("pair", "AAA", "BBB", 3, 7, 2),
        ("to", None, None, 1, 8, 1),
        ("to", None, "AAA", 1, 16, 1),
        ("to", None, "BBB", 3, 7, 2),
    ]


def test_history_skips_noop_saves_keeps_zero_duration_versions_and_resumes_after_delete(
    spark, table
):
    table(catalog.CUSTOMERS, "customer_id customer_name", [(1, "A")])
    changes = [
        (1, HOURLY_TIMESTAMPS[1], "save", 1, "A"),
        (3, HOURLY_TIMESTAMPS[2], "save", 1, "C"),
        *[(2, HOURLY_TIMESTAMPS[2], "save", 1, "B")] * 2,
        (4, HOURLY_TIMESTAMPS[3], "delete", 1),
        (5, HOURLY_TIMESTAMPS[4], "delete", 1),
        (6, HOURLY_TIMESTAMPS[5], "save", 1, "C"),
        (7, HOURLY_TIMESTAMPS[6], "SAVE", 1, "D"),
        (8, HOURLY_TIMESTAMPS[1], "delete", 2),
        (9, HOURLY_TIMESTAMPS[2], "save", 2),
    ]
    columns = "change_id changed_at change_type customer_id customer_name"
    versions_df = history.customer_history(
        spark, table(catalog.CUSTOMER_FEED, columns, changes)
    )
    assert collect_sorted_rows(versions_df, *versions_df.columns[:5]) == [
        (1, 1, None, HOURLY_TIMESTAMPS[2], "A"),
        (1, 2, HOURLY_TIMESTAMPS[2], HOURLY_TIMESTAMPS[2], "B"),
        (1, 3, HOURLY_TIMESTAMPS[2], HOURLY_TIMESTAMPS[3], "C"),
        (1, 4, HOURLY_TIMESTAMPS[5], None, "C"),
        (2, 1, HOURLY_TIMESTAMPS[2], None, None),
    ]


def test_as_of_join_uses_latest_change_at_or_before_transfer_time(
    spark, table, transfers
):
    table(catalog.CUSTOMERS, "customer_id is_vip interest_rate", [(1, "N", 9)])
    table(catalog.ACCOUNTS, "account_id customer_id", [(1, 1), (2, 7)])
    changes = [
        (2, HOURLY_TIMESTAMPS[2], "save", 1, None, 7),
        (1, HOURLY_TIMESTAMPS[2], "save", 1, "Y", 8),
        (3, HOURLY_TIMESTAMPS[3], "delete", 1, "Y", 6),
        (4, HOURLY_TIMESTAMPS[1], "touch", 1, "Y", 5),
    ]
    columns = "change_id changed_at change_type customer_id is_vip interest_rate"
    table(catalog.CUSTOMER_FEED, columns, changes)
    inputs = transfers(
        (1, HOURLY_TIMESTAMPS[2] - ONE_MICROSECOND, 1),
        (2, HOURLY_TIMESTAMPS[2], 1),
        (3, HOURLY_TIMESTAMPS[3], 1),
        (4, HOURLY_TIMESTAMPS[3], 2),
        (5, HOURLY_TIMESTAMPS[3]),
    )
    assert collect_sorted_rows(history.transfer_sender_as_of(spark, inputs)) == [
        (1, 1, "stored", "N", 9),
        (2, 1, "saved", None, 7),
        (3, 1, "deleted", None, None),
        (4, 7, "unknown", None, None),
        (5, None, "unknown", None, None),
    ]


def test_sessions_open_and_close_only_on_state_transitions(spark, table):
    event_types = [
        "logout",
        "press",
        "login",
        None,
        "login",
        "Login",
        "logout",
        "press",
        "login",
    ]
    timestamps = [HOURLY_TIMESTAMPS[hour] for hour in (0, 1, 2, 2, 3, 3, 4, 4, 4)]
    events = [
        *zip(range(1, 10), timestamps, [1] * 9, event_types),
        (4, HOURLY_TIMESTAMPS[2], 1),
        (10, timestamp_at(), None, "login"),
    ]
    inputs = table(catalog.UI_EVENTS, "event_id ts user_id event_type", events)
    sessions = collect_sorted_rows(login_sessions(spark, inputs))
    assert sessions == [
        (3, 1, HOURLY_TIMESTAMPS[2], HOURLY_TIMESTAMPS[4], 2),
        (9, 1, HOURLY_TIMESTAMPS[4], None, 0),
    ]


def test_null_is_wildcard_in_example_but_not_in_customer(spark, table):
    columns = "customer_name age is_vip country_code"
    customers = [(1, "A", None, "N"), (2, "A", 30, "Y"), (3, "", 30)]
    table(catalog.CUSTOMERS, f"customer_id {columns}", customers)
    examples = [(), ("A",), ("A", 30), ("",), ("a",), (None, 30, None, "AAA")]
    changes = [
        *[(n, "save", *example) for n, example in enumerate(examples)],
        (0, "save"),
        (9, "SAVE"),
    ]
    inputs = table(catalog.CUSTOMER_FEED, f"change_id change_type {columns}", changes)
    matches = collect_sorted_rows(search.match_example(spark, inputs))
    assert matches == [
        (0, 3, 1),
        (1, 2, 1),
        (2, 1, 2),
        (3, 1, 3),
        (4, 0, None),
        (5, 0, None),
    ]


def test_statements_and_reconciliation_report_uncredited_amounts(
    spark, table, transfers
):
    table(catalog.ACCOUNTS, "account_id balance", [(1, 10), (2, 0), (3, None)])
    inputs = transfers(
        (2, HOURLY_TIMESTAMPS[0], 1, 2, "0.01"),
        *[(1, HOURLY_TIMESTAMPS[0], 1, 2, 10)] * 2,
        (3, HOURLY_TIMESTAMPS[24] - ONE_MICROSECOND, 2, 2, 10),
        (4, HOURLY_TIMESTAMPS[24], 2, 99, 3),
        (5, HOURLY_TIMESTAMPS[25], 2, 3, 2),
        (6, HOURLY_TIMESTAMPS[26], 3, 1, 1),
        (7, HOURLY_TIMESTAMPS[72], 1, 2, -4),
    )
    assert collect_sorted_rows(
        statements.account_statement(spark, inputs).drop("requested_at")
    ) == [
        (1, 1, 1, "debit", -10, 0),
        (1, 2, 7, "debit", 4, 4),
        (2, 1, 1, "credit", 10, 10),
        (2, 2, 3, "debit", -10, 0),
        (2, 3, 3, "credit", 10, 10),
        (2, 4, 4, "debit", -3, 7),
        (2, 5, 5, "debit", -2, 5),
        (2, 6, 7, "credit", -4, 1),
        (3, 1, 5, "credit", 2, None),
    ]
    assert collect_sorted_rows(statements.ledger_reconciliation(spark, inputs)) == [
        (HOURLY_TIMESTAMPS[0].date(), 2, 1, 20, 20, 0, 10),
        (HOURLY_TIMESTAMPS[24].date(), 2, 1, 5, 0, 5, 5),
        (HOURLY_TIMESTAMPS[72].date(), 1, 0, -4, -4, 0, 5),
    ]


def test_bonus_cost_rounds_per_employee_and_uses_lower_median(spark, table):
    tiny_salary, rounding_unit = parse_decimals("0.00000005 0.00000001")
    departments = ["HR"] * 5 + ["hr", None, ""]
    rows = zip(
        range(8),
        departments,
        [tiny_salary, tiny_salary, 10, 20, None, None, -tiny_salary, 70],
    )
    inputs = table(catalog.EMPLOYEES, "emp_id department salary", rows)
    assert collect_sorted_rows(payroll_bonus_cost(spark, inputs)) == [
        (None, 1, 1, -tiny_salary, -rounding_unit, -tiny_salary),
        ("", 1, 1, 70, 7, 70),
        ("HR", 5, 4, 30 + 2 * tiny_salary, 3 + 2 * rounding_unit, tiny_salary),
        ("hr", 1, 0, 0, 0, None),
    ]
