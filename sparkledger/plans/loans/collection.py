"""Collect due instalments from borrowers' accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.errors import ControlTotalError
from sparkledger.functions.clock import DEFAULT_RUN_TIME, to_naive_utc
from sparkledger.functions.money import MONEY
from sparkledger.operators.allocation import allocate
from sparkledger.operators.lookups import lookup
from sparkledger.plans.loans.reminders import is_due
from sparkledger.sources.catalog import ACCOUNTS, LOANS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import DraftRelease, Output
from sparkledger.storage.scratch import Scratch

# Enough precision for any integer rupee amount, with the same scale as MONEY.
_AMOUNT_OWED_TYPE = "decimal(27,8)"


def instalment_collection_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Collect one instalment per due loan, and atomically publish debits, arrears and new balances.

    Each customer's funds are allocated to their loans in due date order, drawing on their accounts
    in id order without overdrawing any. An `as_of` time already published to the output is skipped.
    """
    accounts = ACCOUNTS.read(spark, inputs)
    due_instalments = (
        LOANS.read(spark, inputs)
        .filter(is_due(as_of, days=0) & (F.col("emi") > 0))
        .select(
            "customer_id",
            "due_date",
            "loan_id",
            F.col("emi").cast(_AMOUNT_OWED_TYPE).alias("amount"),
        )
    )
    borrowers = due_instalments.select("customer_id").distinct()
    funds = lookup(
        accounts.filter(F.col("balance") > 0), borrowers, "customer_id", how="left_semi"
    )
    funds = funds.select("customer_id", "account_id", F.col("balance").alias("amount"))

    def write_release(release: DraftRelease) -> None:
        with Scratch(spark) as scratch:
            instalments, total_due = scratch.keep_measured(
                due_instalments, F.sum("amount")
            )
            sort_keys = ["due_date", "loan_id"], ["account_id"]
            allocations = allocate(
                instalments, scratch.keep(funds), "customer_id", *sort_keys, scratch
            )
            balance_after = F.col("left").cast(MONEY).alias("balance_after")
            entries = allocations.select(
                "loan_id", "account_id", "customer_id", "amount", balance_after
            )
            entries, entries_total = scratch.keep_measured(entries, F.sum("amount"))
            if entries_total != total_due:
                raise ControlTotalError(
                    f"{total_due} is due, but debits and arrears add up to {entries_total}"
                )
            release.table("arrears", entries.filter(F.col("account_id").isNull()))
            debits = release.table(
                "debits", entries.filter(F.col("account_id").isNotNull())
            )
        closing_balances = debits.groupBy("account_id").agg(
            F.min("balance_after").alias("closing")
        )
        joined = lookup(accounts, closing_balances, "account_id")
        new_balance = F.coalesce("closing", "balance")
        release.table(
            ACCOUNTS.name, joined.withColumn("balance", new_balance).drop("closing")
        )

    run_id = f"collection/{to_naive_utc(as_of).isoformat()}"
    published = Output(spark, output).publish_once(run_id, write_release)
    return published.read("debits").union(published.read("arrears"))
