"""Account statements and daily reconciliation of the settled ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.functions.clock import day_of
from sparkledger.functions.money import MONEY, SUBTOTAL, as_total, or_zero
from sparkledger.plans.ledger.transfers import settled_ledger
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import publish_table
from sparkledger.storage.scratch import Scratch


def account_statement(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish every account's settled debits and credits with a running balance."""
    with Scratch(spark) as scratch:
        journal = settled_ledger(spark, inputs, scratch).journal(accepted_only=True)
        statements = journal.select(
            "account_id",
            "line_no",
            "transfer_id",
            F.when(F.col("is_debit"), "debit").otherwise("credit").alias("leg"),
            "requested_at",
            "delta",
            F.col("balance_after").cast(MONEY),
        )
        return publish_table(statements, output, "statements")


def ledger_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile daily debits and credits, reporting amounts debited but not credited as `lost`."""
    ledger = settled_ledger(spark, inputs, Scratch(spark))
    accepted = F.col("accepted")
    amount = F.col("amount")
    daily_totals = ledger.outcomes.groupBy(
        day_of("requested_at").alias("booking_date")
    ).agg(
        F.count_if(accepted).alias("n_accepted"),
        F.count_if(~accepted).alias("n_rejected"),
        or_zero(F.sum(F.when(accepted, amount))).alias("debited"),
        or_zero(F.sum(F.when(accepted & F.col("payee").isNotNull(), amount))).alias(
            "credited"
        ),
    )
    daily_loss = F.col("debited") - F.col("credited")
    opening_total = ledger.accounts.select(or_zero(F.sum("balance"))).scalar()
    # The unpartitioned window is safe because there is only one row per calendar day.
    cumulative_loss = (
        F.sum(daily_loss).over(Window.orderBy("booking_date")).cast(SUBTOTAL)
    )
    return daily_totals.select(
        "booking_date",
        "n_accepted",
        "n_rejected",
        as_total("debited").alias("debited"),
        as_total("credited").alias("credited"),
        as_total(daily_loss).alias("lost"),
        as_total(opening_total - cumulative_loss).alias("closing_total"),
    )
