"""Reminders for loans that are overdue or due soon."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.clock import DEFAULT_RUN_TIME, timestamp_literal
from sparkledger.functions.money import as_total, or_zero
from sparkledger.functions.text import format_date, render_template
from sparkledger.operators.groups import collect_ordered_lists
from sparkledger.operators.loading import load
from sparkledger.operators.lookups import lookup
from sparkledger.sources.catalog import ACCOUNTS, LOANS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import Output

# Look-ahead period and message template for reminders.
REMINDER_DAYS = 30
REMINDER_MESSAGE = "Reminder: Loan ID {loan_id} for {customer_name} is due on {day}"


def is_due(as_of: datetime, days: int = REMINDER_DAYS) -> Column:
    """Return a predicate for loans due no later than `days` days after `as_of`.

    The comparison includes the time of day and has no lower bound, so overdue loans also match.
    """
    return F.col("due_date") <= timestamp_literal(as_of + timedelta(days=days))


def due_reminders(
    loans: DataFrame, as_of: datetime, days: int = REMINDER_DAYS
) -> DataFrame:
    """Return one row per due loan with its reminder `message`."""
    message = render_template(REMINDER_MESSAGE, day=format_date(F.col("due_date")))
    return loans.filter(is_due(as_of, days)).select(
        "loan_id", "customer_id", "customer_name", "due_date", message.alias("message")
    )


def reminder_preview(
    spark: SparkSession,
    inputs: Inputs,
    as_of: datetime = DEFAULT_RUN_TIME,
    days: int = REMINDER_DAYS,
) -> DataFrame:
    """Return reminders for the stored loans, without validating or publishing them."""
    return due_reminders(LOANS.read(spark, inputs), as_of, days)


def loan_reminder_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    days: int = REMINDER_DAYS,
) -> DataFrame:
    """Load the loans and publish one reminder line per due loan. A rerun overwrites the output."""
    loaded = load(LOANS.read(spark, inputs), LOANS)
    with Output(spark, output).publish() as release:
        release.table("rejected", loaded.rejected)
        reminders = due_reminders(
            release.table(LOANS.name, loaded.accepted), as_of, days
        )
        release.lines("reminders", reminders, "message")
    return reminders.drop("customer_id")


def reminder_digest(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    days: int = REMINDER_DAYS,
) -> DataFrame:
    """Publish one JSON notice per customer with due loans, including any shortfall in funds."""
    due_loans = (
        LOANS.read(spark, inputs)
        .filter(is_due(as_of, days))
        .dropna(subset="customer_id")
    )
    sort_keys = ["due_date", "loan_id"]
    loan_ids = collect_ordered_lists(
        due_loans, "customer_id", sort_keys, F.col("loan_id"), "loan_ids"
    )
    amounts_due = due_loans.groupBy("customer_id").agg(
        F.min("due_date").alias("first_due"), or_zero(F.sum("emi")).alias("emi_due")
    )
    funds = (
        ACCOUNTS.read(spark, inputs)
        .groupBy("customer_id")
        .agg(F.sum("balance").alias("funds"))
    )
    shortfall = F.greatest(F.col("emi_due") - or_zero("funds"), F.lit(0))
    coverage = amounts_due.join(funds, "customer_id", "left").withColumns(
        {"funds": as_total("funds"), "shortfall": as_total(shortfall)}
    )
    with Output(spark, output).publish() as release:
        return release.json("notices", lookup(loan_ids, coverage, "customer_id"))
