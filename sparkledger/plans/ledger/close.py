"""Month-end close: apply all banking rules in one run and publish the results atomically."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.clock import DEFAULT_RUN_TIME
from sparkledger.functions.money import as_total, or_zero
from sparkledger.functions.text import render_template
from sparkledger.operators.rules import Rule, apply_rule, change_log
from sparkledger.plans.ledger.transfers import settled_ledger
from sparkledger.plans.loans.reminders import due_reminders
from sparkledger.plans.rules import policies
from sparkledger.sources.catalog import ACCOUNTS, CUSTOMERS, LOANS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import DraftRelease, Output
from sparkledger.storage.scratch import Scratch


def month_end_close(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    closing_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Settle transfers, credit interest, promote VIPs, apply senior discounts and issue reminders.

    VIP promotion uses each customer's total balance after interest. The job is idempotent: a
    closing time already published to the output is skipped, and an interrupted run restarts from
    its unchanged inputs, so no rule is applied twice.
    """
    interest_rule = policies.interest_rule()
    promotion_rule = policies.promotion_rule(balance="total_balance")
    discount_rule = policies.discount_rule()

    def write_release(release: DraftRelease) -> None:
        with Scratch(spark) as scratch:
            settled_accounts = scratch.keep(
                settled_ledger(spark, inputs, scratch).closing_accounts()
            )
            accounts = release.table(
                ACCOUNTS.name, apply_rule(settled_accounts, interest_rule)
            )
            pending_reminders = due_reminders(LOANS.read(spark, inputs), closing_time)
            reminders = release.table("reminders", pending_reminders)

            customer_summary = scratch.keep(
                _build_customer_summary(
                    CUSTOMERS.read(spark, inputs), accounts, reminders
                )
            )
            with_vip_status = apply_rule(customer_summary, promotion_rule)
            release.table(CUSTOMERS.name, apply_rule(with_vip_status, discount_rule))
            change_logs = [
                _settlement_log(settled_accounts),
                change_log(settled_accounts, interest_rule, ACCOUNTS.key),
                change_log(customer_summary, promotion_rule, CUSTOMERS.key),
                change_log(with_vip_status, discount_rule, CUSTOMERS.key),
            ]
            release.table("change_log", reduce(DataFrame.unionByName, change_logs))

    published = Output(spark, output).publish_once(
        f"close/{closing_time.isoformat()}", write_release
    )
    return published.read(CUSTOMERS.name).select(
        "customer_id", "total_balance", "is_vip", "interest_rate", "n_reminders"
    )


def _settlement_log(accounts: DataFrame) -> DataFrame:
    """Return each account's net balance change from settlement, in the rule change log format."""
    opening_accounts = accounts.withColumns(
        {"closing": F.col("balance"), "balance": F.col("opening_balance")}
    )
    settlement_rule = Rule(
        "settlement",
        F.col("closing") != F.col("balance"),
        {"balance": F.col("closing")},
        render_template("Transfers settled for Account ID: {account_id}"),
    )
    return change_log(opening_accounts, settlement_rule, ACCOUNTS.key)


def _build_customer_summary(
    customers: DataFrame, accounts: DataFrame, reminders: DataFrame
) -> DataFrame:
    """Add `total_balance` and `n_reminders` to each customer."""
    balances = accounts.groupBy("customer_id").agg(
        F.sum("balance").alias("total_balance")
    )
    counts = reminders.groupBy("customer_id").agg(F.count("*").alias("n_reminders"))
    joined = customers.join(balances, "customer_id", "left").join(
        counts, "customer_id", "left"
    )
    return joined.withColumns(
        {
            "total_balance": as_total("total_balance"),
            "n_reminders": or_zero("n_reminders"),
        }
    )
