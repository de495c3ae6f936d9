"""Approximate quantiles and sampling for the transfer log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.clock import day_of, month_of
from sparkledger.functions.money import or_zero
from sparkledger.operators.groups import top_per_group
from sparkledger.operators.lookups import lookup
from sparkledger.sources.catalog import ACCOUNTS, TRANSFERS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.scratch import Scratch

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Broadcast the estimates up to this size. Above it, the join has to shuffle the amounts.
BROADCAST_BYTES = 32 << 20
_BYTES_PER_ESTIMATE = 128


def approx_amount_quantiles(
    spark: SparkSession, inputs: Inputs, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the p50, p90 and p99 transfer amounts per month and source account type.

    The sketch uses doubles, which lose precision on large amounts, so each estimate is mapped
    back to an exact amount present in the data.
    """
    transfers = TRANSFERS.read_once(
        spark, inputs, "requested_at", "from_account_id", "amount"
    )
    account_types = ACCOUNTS.read(spark, inputs).select("account_id", "account_type")
    group_key = F.struct(month_of("requested_at").alias("month_start"), "account_type")
    amounts = lookup(
        transfers.filter(F.col("amount") > 0),
        account_types,
        "account_id",
        "from_account_id",
        "inner",
    )
    scratch = Scratch(spark)
    amounts = scratch.keep(amounts.select(group_key.alias("group"), "amount"))

    amount_double = F.col("amount").cast("double")
    percentiles = F.percentile_approx(
        amount_double, list(QUANTILES.values()), round(1 / rank_error)
    )
    estimates = amounts.groupBy("group").agg(percentiles.alias("estimates"))
    size_bytes = F.sum(
        _BYTES_PER_ESTIMATE + or_zero(F.octet_length("group.account_type"))
    )
    estimates, size_bytes = scratch.keep_measured(estimates, or_zero(size_bytes))
    if size_bytes <= BROADCAST_BYTES:
        estimates = F.broadcast(estimates)
    quantile_aggs = [
        F.min(
            F.when(amount_double == F.col("estimates")[index], F.col("amount"))
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        lookup(amounts, estimates, "group")
        .groupBy("group")
        .agg(F.count("*").alias("n_transfers"), *quantile_aggs)
        .select("group.*", "n_transfers", *QUANTILES)
    )


def transfer_audit_sample(
    spark: SparkSession, inputs: Inputs, per_day: int = 10, seed: int = 0
) -> DataFrame:
    """Return a random sample of transfers, stratified by day, with sampling weights.

    Transfers are ranked by a seeded hash of their ID, so the sample is deterministic.
    """
    transfers = TRANSFERS.read_once(spark, inputs, "requested_at", "amount").select(
        "transfer_id", day_of("requested_at").alias("booking_date"), "amount"
    )
    order_by = [F.xxhash64(F.lit(seed), "transfer_id"), F.col("transfer_id")]
    sampled = top_per_group(transfers, "booking_date", order_by, per_day, "draw")
    weight = F.col("count") / F.least("count", F.lit(per_day))
    return sampled.join(
        transfers.groupBy("booking_date").count(), "booking_date"
    ).select(*transfers.columns, weight.alias("weight"))
