"""Tests for bulk update rules and the jobs that publish their results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkledger.operators.rules import Rule, apply_rule, change_log
from sparkledger.plans.loans.reminders import loan_reminder_job
from sparkledger.plans.rules import jobs
from sparkledger.sources.catalog import ACCOUNTS, CUSTOMERS, EMPLOYEES, LOANS
from sparkledger.storage.outputs import Output
from tests.support import (
    Stopped,
    collect_sorted_column,
    collect_sorted_rows,
    write_table,
)


@pytest.fixture
def customers(tmp_path) -> str:
    rows = [
        (1, "Asha", 65, "9.5", 8000, "N"),
        (2, "Bela", 60, "10", 15000, "N"),
        (3, "", 61, "0.5", 10000, "y"),
        (4, "Two\nLines", 70, None, 20000, "Y"),
        (5, "Dev", None, "8", 500, "Y"),
        (6, "é" * 26, 80, "8", 99000, "N"),
    ]
    return write_table(tmp_path, CUSTOMERS, rows)


def test_discount_publishes_table_log_and_rejects(spark, customers, output):
    result = jobs.senior_discount_job(spark, customers, output)

    expected_rates = [
        (1, Decimal("8.5")),
        (2, 10),
        (3, Decimal("-0.5")),
        (4, None),
        (5, 8),
    ]
    assert collect_sorted_rows(result, "customer_id", "interest_rate") == expected_rates
    published = Output(spark, output)
    assert published.read(CUSTOMERS.name).columns == [*CUSTOMERS.columns, "message"]
    assert collect_sorted_column(published.read("log")) == [
        "1% discount applied for:  (Customer ID: 3)",
        "1% discount applied for: Asha (Customer ID: 1)",
        "1% discount applied for: Two\\nLines (Customer ID: 4)",
    ]
    rejected = collect_sorted_rows(published.read("rejected"), "customer_id", "reason")
    assert rejected == [(6, "customer_name:too_long")]


def test_discount_accepts_custom_age_threshold_and_points(spark, customers):
    result = jobs.senior_discount_job(spark, customers, older_than=64, points="0.25")
    expected = (Decimal("9.25"), "0.25% discount applied for: Asha (Customer ID: 1)")
    assert collect_sorted_rows(
        result.filter("age = 65"), "interest_rate", "message"
    ) == [expected]
    assert collect_sorted_column(result.dropna(subset="message"), "customer_id") == [
        1,
        4,
    ]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_restart_does_not_duplicate_discounts_or_log_entries(
    spark, customers, output, stop_once, after_publishing
):
    stop_once(after_publishing)
    with pytest.raises(Stopped):
        jobs.senior_discount_job(spark, customers, output)
    assert Output(spark, output).latest().has("log") == after_publishing

    result = jobs.senior_discount_job(spark, customers, output)
    assert collect_sorted_column(result.filter("customer_id = 1"), "interest_rate") == [
        Decimal("8.5")
    ]
    assert Output(spark, output).read("log").count() == 3


def test_vip_promotion_is_idempotent_and_never_demotes(spark, customers, output):
    first_result = jobs.vip_promotion_job(spark, customers, output)
    expected_flags = [(1, "N"), (2, "Y"), (3, "y"), (4, "Y"), (5, "Y")]
    assert collect_sorted_rows(first_result, "customer_id", "is_vip") == expected_flags
    assert collect_sorted_column(
        first_result.dropna(subset="message"), "customer_id"
    ) == [2, 4]

    second_result = jobs.vip_promotion_job(
        spark, Output(spark, output).latest().as_inputs(), output
    )
    assert collect_sorted_rows(second_result) == collect_sorted_rows(first_result)


def test_interest_is_credited_once_per_month(spark, tmp_path, output):
    rows = [(1, "", 1, "A", "savings", 10000), (2, "", 1, "B", "savings", -100)]
    inputs = write_table(tmp_path, ACCOUNTS, [*rows, (3, "", 1, "C", "Savings", 5)])

    def credit_interest(month: str, source) -> list:
        return collect_sorted_column(
            jobs.monthly_interest_job(spark, source, output, month), "balance"
        )

    def get_latest_output() -> dict[str, str]:
        return Output(spark, output).latest().as_inputs()

    assert credit_interest("2025-07", inputs) == [-101, 10100]
    assert credit_interest("2025-7", get_latest_output()) == [-101, 10100]
    assert credit_interest("2025-08", get_latest_output()) == [
        Decimal("-102.01"),
        10201,
    ]
    assert credit_interest("2025-07", get_latest_output()) == [-101, 10100]
    assert Output(spark, output).latest().manifest.number == 2
    assert collect_sorted_column(ACCOUNTS.read(spark, get_latest_output()), "balance")[
        1:
    ] == [5, 10201]


def test_bonus_applies_to_exact_department_once_per_run_id(spark, tmp_path, output):
    rows = [(1, "A", "IT", 50000), (2, "B", "it", 45000), (3, "C", "IT", "0.00000020")]
    inputs = write_table(tmp_path, EMPLOYEES, rows)
    for _ in range(2):
        result = jobs.department_bonus_job(
            spark, inputs, output, "IT", "2.5", run_id="spring"
        )
        assert collect_sorted_column(result, "salary") == [
            Decimal("0.00000021"),
            45000,
            51250,
        ]
        inputs = Output(spark, output).latest().as_inputs()


def test_reminders_include_overdue_loans_and_are_overwritten_on_rerun(
    spark, tmp_path, output
):
    cutoff = datetime(2025, 7, 31, 12)
    due_dates = [datetime(2024, 12, 6), cutoff, cutoff.replace(second=1), None]
    rows = [
        {"loan_id": n, "customer_name": "Asha", "due_date": d}
        for n, d in enumerate(due_dates)
    ]
    inputs = write_table(tmp_path, LOANS, rows)
    for _ in range(2):
        loan_reminder_job(spark, inputs, output)
    assert Output(spark, output).read(LOANS.name).count() == 4
    assert collect_sorted_column(Output(spark, output).read("reminders")) == [
        "Reminder: Loan ID 0 for Asha is due on 06-DEC-2024",
        "Reminder: Loan ID 1 for Asha is due on 31-JUL-2025",
    ]


def test_rule_expressions_use_pre_update_values(spark):
    df = spark.createDataFrame(
        [(1, 1, 2), (2, 5, 5), (3, None, 1)], "id int, a int, b int"
    )
    swap_rule = Rule(
        "swap", F.col("a") <= F.col("b"), {"a": F.col("b"), "b": F.col("a")}, F.col("a")
    )

    updated = apply_rule(df, swap_rule, log_as="log")
    assert collect_sorted_rows(updated) == [
        (1, 2, 1, 1),
        (2, 5, 5, 5),
        (3, None, 1, None),
    ]
    assert collect_sorted_rows(
        change_log(df, swap_rule, "id").drop("rule_name", "message")
    ) == [
        (1, "a", "1", "2", True),
        (1, "b", "2", "1", True),
        (2, "a", "5", "5", False),
        (2, "b", "5", "5", False),
    ]
