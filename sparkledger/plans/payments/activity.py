"""Payment activity reports covering counterparties, frequency and volume.

A payment is a transfer request with a positive amount between two different account ids,
regardless of whether the accounts exist or have sufficient funds.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.clock import (
    DEFAULT_RUN_TIME,
    micros_between,
    timestamp_literal,
    month_of,
)
from sparkledger.functions.money import as_total
from sparkledger.operators.groups import top_per_group, trailing_totals
from sparkledger.operators.ledger import (
    REQUEST_ORDER,
    TRANSFER_FIELDS,
    running_balances,
)
from sparkledger.operators.lookups import lookup
from sparkledger.operators.timeline import Timeline, latest
from sparkledger.sources.catalog import ACCOUNTS, COUNTRIES, CUSTOMERS, TRANSFERS
from sparkledger.sources.tables import Inputs


def is_payment() -> Column:
    return (F.col("amount") > 0) & (F.col("from_account_id") != F.col("to_account_id"))


def read_raw_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read payments without deduplication. This is a plain scan, so it is cheap to sample."""
    return TRANSFERS.read(spark, inputs).filter(is_payment()).drop("received_at")


def read_payments(spark: SparkSession, inputs: Inputs, timed: bool = True) -> DataFrame:
    """Read deduplicated payments, including `requested_at` if `timed` is set."""
    columns = ["requested_at", *TRANSFER_FIELDS] if timed else TRANSFER_FIELDS
    return TRANSFERS.read_once(spark, inputs, *columns).filter(is_payment())


def transfer_netting(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Net payments by month and account pair. `net` is what the lower id owes the higher id."""
    source, destination, amount = map(F.col, TRANSFER_FIELDS)
    signed_amount = F.when(source < destination, amount).otherwise(-amount)
    return (
        read_payments(spark, inputs)
        .groupBy(
            month_of("requested_at").alias("month_start"),
            F.least(source, destination).alias("low_account_id"),
            F.greatest(source, destination).alias("high_account_id"),
        )
        .agg(
            F.count("*").alias("n_payments"),
            as_total(F.sum(amount)).alias("gross"),
            as_total(F.sum(signed_amount)).alias("net"),
        )
    )


def double_submissions(
    spark: SparkSession, inputs: Inputs, seconds: int = 60
) -> DataFrame:
    """Find payments resubmitted within `seconds` with the same accounts and amount but a new id."""
    timeline = Timeline(
        read_raw_payments(spark, inputs), TRANSFER_FIELDS, REQUEST_ORDER
    )
    payments = timeline.running(
        read_payments(spark, inputs),
        previous=latest(F.struct(*REQUEST_ORDER), before=True),
    )
    gap_micros = micros_between(F.col("previous.requested_at"), F.col("requested_at"))
    return payments.filter(gap_micros <= seconds * 1_000_000).select(
        "transfer_id",
        F.col("previous.transfer_id").alias("previous_transfer_id"),
        gap_micros.alias("gap_micros"),
        "amount",
    )


def transfer_velocity(
    spark: SparkSession, inputs: Inputs, hours: int = 24
) -> DataFrame:
    """Compute sender outflow and receiver inflow over the trailing `hours` for each payment."""
    totals = trailing_totals(
        read_payments(spark, inputs),
        like=read_raw_payments(spark, inputs),
        row_id="transfer_id",
        sides={"sent": "from_account_id", "received": "to_account_id"},
        time="requested_at",
        value="amount",
        length=timedelta(hours=hours),
    )
    return totals.withColumns(
        {name: as_total(name) for name in ("sent_amount", "received_amount")}
    )


def top_payees(spark: SparkSession, inputs: Inputs, limit: int = 3) -> DataFrame:
    """Return each account's top payees by amount, with their share of its total outflow."""
    payee_totals = (
        read_payments(spark, inputs, timed=False)
        .groupBy("from_account_id", "to_account_id")
        .agg(F.count("*").alias("n_payments"), F.sum("amount").alias("paid"))
    )
    outflows = payee_totals.groupBy("from_account_id").agg(
        F.sum("paid").alias("outflow")
    )
    sort_keys = [-F.col("paid"), F.col("to_account_id")]
    ranked_payees = top_per_group(
        payee_totals, "from_account_id", sort_keys, limit, "payee_rank"
    )
    return ranked_payees.join(outflows, "from_account_id").select(
        "from_account_id",
        "payee_rank",
        "to_account_id",
        "n_payments",
        as_total("paid").alias("total_amount"),
        (F.col("paid").cast("double") / F.col("outflow")).alias("share"),
    )


def dormant_accounts(
    spark: SparkSession,
    inputs: Inputs,
    as_of: datetime = DEFAULT_RUN_TIME,
    days: int = 60,
) -> DataFrame:
    """Return accounts with no transfer requests of any kind in the `days` days up to `as_of`."""
    account_id = F.explode(F.array("from_account_id", "to_account_id")).alias(
        "account_id"
    )
    activity = (
        TRANSFERS.read(spark, inputs)
        .filter(F.col("requested_at") <= timestamp_literal(as_of))
        .select(account_id, "requested_at")
        .groupBy("account_id")
        .agg(F.max("requested_at").alias("last_activity"))
    )
    last_activity = F.col("last_activity")
    return (
        ACCOUNTS.read(spark, inputs)
        .select("account_id", "customer_id", "balance")
        .join(activity, "account_id", "left")
        .filter(
            last_activity.isNull()
            | (last_activity < timestamp_literal(as_of - timedelta(days=days)))
        )
    )


def liquidity_need(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the top-up each account needs to make all its payments without an overdraft."""
    source, destination, amount = map(F.col, TRANSFER_FIELDS)
    legs = F.array(
        F.struct(source.alias("account_id"), (-amount).alias("delta")),
        F.struct(destination.alias("account_id"), amount.alias("delta")),
    )
    journal = running_balances(
        ACCOUNTS.read(spark, inputs),
        read_payments(spark, inputs).select(*REQUEST_ORDER, F.inline(legs)),
        REQUEST_ORDER,
        like=read_raw_payments(spark, inputs).select(*REQUEST_ORDER, F.inline(legs)),
    )
    balance = F.col("balance_after")
    overdraft_line_no = F.when((F.col("delta") < 0) & (balance < 0), F.col("line_no"))
    return (
        journal.filter(balance.isNotNull())
        .groupBy("account_id")
        .agg(
            as_total(F.min(balance)).alias("lowest_balance"),
            as_total(F.greatest(-F.min(balance), F.lit(0))).alias("top_up"),
            F.min_by("transfer_id", overdraft_line_no).alias("first_short_transfer_id"),
        )
    )


def transfer_corridor_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate payments by sender and receiver country, with subtotals.

    Payments are pre-aggregated per sender, with and without the receiver's country, so a plain row
    count gives the number of distinct senders at every grain.
    """
    account_countries = _account_countries(spark, inputs)
    payments = lookup(
        read_payments(spark, inputs, timed=False),
        account_countries,
        "account_id",
        by="to_account_id",
    ).withColumnRenamed("country_code", "to_country")
    sender_keys = ["from_account_id", "to_country"]
    sender_totals = payments.groupingSets(
        [sender_keys, sender_keys[:1]], *sender_keys
    ).agg(
        (F.grouping("to_country") == 1).alias("any_receiver"),
        F.count("*").alias("n_payments"),
        F.sum("amount").alias("amount"),
    )
    sender_totals = lookup(
        sender_totals, account_countries, "account_id", by="from_account_id"
    )

    any_sender = F.grouping("country_code") == 1
    any_receiver = F.col("any_receiver")
    grain = (
        F.when(any_sender & any_receiver, "all")
        .when(any_sender, "to")
        .when(any_receiver, "from")
        .otherwise("pair")
    )
    country_keys = ["any_receiver", "to_country", "country_code"]
    totals = sender_totals.groupingSets(
        [country_keys, country_keys[:2]], *country_keys
    ).agg(
        grain.alias("grain"),
        F.sum("n_payments").alias("n_payments"),
        as_total(F.sum("amount")).alias("total_amount"),
        F.count("*").alias("n_senders"),
    )
    return totals.withColumnRenamed("country_code", "from_country").select(
        "grain", "from_country", "to_country", "n_payments", "total_amount", "n_senders"
    )


def _account_countries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Map accounts to their customer's `country_code`, dropping those with no known country."""
    customers = CUSTOMERS.read(spark, inputs).select("customer_id", "country_code")
    country_codes = COUNTRIES.read(spark, inputs).select("code")
    customer_countries = lookup(
        customers, country_codes, "code", by="country_code", how="inner"
    )
    accounts = ACCOUNTS.read(spark, inputs).select("account_id", "customer_id")
    return lookup(accounts, customer_countries, "customer_id", how="inner").drop(
        "customer_id"
    )
