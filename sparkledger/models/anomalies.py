"""Anomaly scores for transfers, relative to each sender's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import or_zero
from sparkledger.operators.ledger import TRANSFER_FIELDS
from sparkledger.operators.lookups import lookup, flag_existing_keys
from sparkledger.sources.catalog import ACCOUNTS, TRANSFERS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.scratch import Scratch

# Width of each time-of-day band, in hours.
BAND_HOURS = 3

# Sender profiles are smoothed towards a bank-wide prior, weighted as this many transfers.
PRIOR_WEIGHT = 4.0

# Variance floor for log amounts, so that a sender with constant amounts may still vary slightly.
MIN_VARIANCE = 0.05

# Score for a request with an unknown account or a non-positive amount.
INVALID_SCORE = 10.0


def transfer_anomaly_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score every transfer by how unusual its amount, hour and payee are for its sender.

    Each component is a surprisal in nats: 0 for expected values and higher for less likely ones.
    `score` is their sum and `main_reason` names the largest. A transfer is compared only with its
    sender's other transfers (leave-one-out), so that it cannot bias its own baseline.
    """
    transfers = TRANSFERS.read_once(
        spark, inputs, "requested_at", *TRANSFER_FIELDS
    ).withColumns(
        {
            "size": F.ln("amount"),
            "band": F.floor(F.hour("requested_at") / BAND_HOURS).cast("int"),
        }
    )
    sender_stats = Scratch(spark).keep(
        transfers.groupBy("from_account_id").agg(*_profile_aggregates())
    )
    stat_columns = sender_stats.drop("from_account_id").columns
    global_stats = sender_stats.agg(
        F.struct(*[F.sum(name).alias(name) for name in stat_columns])
    ).scalar()
    sender_profiles = sender_stats.select(
        "from_account_id", F.struct(*stat_columns).alias("own")
    )
    route = F.struct("from_account_id", "to_account_id")
    route_counts = transfers.groupBy(route.alias("route")).agg(
        F.count("*").alias("on_route")
    )

    accounts = ACCOUNTS.read(spark, inputs)
    enriched = lookup(
        lookup(transfers, route_counts, "route", route),
        sender_profiles,
        "from_account_id",
    )
    enriched = flag_existing_keys(
        enriched, accounts, "account_id", "has_source", by="from_account_id"
    )
    enriched = flag_existing_keys(
        enriched, accounts, "account_id", "has_destination", by="to_account_id"
    )

    is_valid = (
        F.col("has_source") & F.col("has_destination") & F.col("size").isNotNull()
    )
    components = {
        "amount": _amount_anomaly_score(),
        "hour": _hour_anomaly_score(),
        "payee": _payee_anomaly_score(),
        "validity": F.when(is_valid, 0.0).otherwise(INVALID_SCORE),
    }
    scored = enriched.withColumn("bank", global_stats).select(
        "transfer_id",
        *TRANSFER_FIELDS,
        *[or_zero(score).alias(f"{name}_score") for name, score in components.items()],
    )
    named_scores = [
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("name"))
        for name in components
    ]
    return scored.withColumns(
        {
            "score": sum(F.col(f"{name}_score") for name in components),
            "main_reason": F.greatest(*named_scores)["name"],
        }
    )


def _profile_aggregates() -> list[Column]:
    log_amount = F.col("size")
    return [
        F.count("*").alias("n"),
        F.count(log_amount).alias("n_sized"),
        F.sum(log_amount).alias("size_sum"),
        F.sum(log_amount * log_amount).alias("size_squares"),
        *[
            F.count_if(F.col("band") == band).alias(f"band_{band}")
            for band in _hour_bands()
        ],
    ]


def _hour_bands() -> range:
    return range(24 // BAND_HOURS)


def _smoothed_mean(
    sender_total: Column,
    current_value: Column | int,
    global_total: Column,
    count_field: str,
) -> Column:
    """Return the sender's leave-one-out mean, smoothed towards the bank-wide mean."""
    global_mean = F.try_divide(global_total, F.col(f"bank.{count_field}"))
    other_count = F.col(f"own.{count_field}") - 1
    return (sender_total - current_value + PRIOR_WEIGHT * global_mean) / (
        other_count + PRIOR_WEIGHT
    )


def _amount_anomaly_score() -> Column:
    log_amount = F.col("size")
    mean = _smoothed_mean(
        F.col("own.size_sum"), log_amount, F.col("bank.size_sum"), "n_sized"
    )
    mean_square = _smoothed_mean(
        F.col("own.size_squares"),
        log_amount * log_amount,
        F.col("bank.size_squares"),
        "n_sized",
    )
    variance = F.greatest(mean_square - mean * mean, F.lit(MIN_VARIANCE))
    return F.pow(log_amount - mean, 2) / (2 * variance)


def _hour_anomaly_score() -> Column:
    def get_band_count(profile_col: str) -> Column:
        return F.get(
            F.array(*[f"{profile_col}.band_{band}" for band in _hour_bands()]),
            F.col("band"),
        )

    return F.abs(
        F.ln(_smoothed_mean(get_band_count("own"), 1, get_band_count("bank"), "n"))
    )


def _payee_anomaly_score() -> Column:
    return F.ln(F.col("own.n") / F.col("on_route"))
