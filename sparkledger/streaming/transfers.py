"""Streaming ingestion and settlement of transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.clock import day_of
from sparkledger.functions.money import MONEY, or_zero
from sparkledger.operators import ledger
from sparkledger.operators.keyed import filter_by_keys
from sparkledger.operators.lookups import flag_existing_keys
from sparkledger.sources.catalog import ACCOUNTS, TRANSFERS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import DraftRelease, Output
from sparkledger.storage.scratch import Scratch
from sparkledger.streaming.runner import (
    get_earliest_date,
    deduplicate_stream,
    publish_batches,
)

ARRIVAL_ORDER = ("received_at", "transfer_id")
_COUNTS = ("n_accepted", "n_rejected")
_COUNTS_BEFORE = {name: f"{name}_before" for name in _COUNTS}


def transfer_intake_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    remember: str | None = None,
) -> DataFrame:
    """Deduplicate transfers, append valid ones partitioned by booking date, and quarantine the rest."""
    accounts = ACCOUNTS.read(spark, inputs)
    validation_status = (
        F.when(~F.col("has_source"), ledger.SOURCE_MISSING)
        .when(~F.col("has_destination"), ledger.DESTINATION_MISSING)
        .when(F.col("amount") >= 0, "ok")
        .otherwise(ledger.INVALID_AMOUNT)
    )

    def write_batch(batch: DataFrame, release: DraftRelease) -> None:
        flagged = flag_existing_keys(
            batch, accounts, "account_id", "has_source", by="from_account_id"
        )
        flagged = flag_existing_keys(
            flagged, accounts, "account_id", "has_destination", by="to_account_id"
        )
        derived_cols = validation_status.alias("verdict"), day_of("requested_at").alias(
            "booking_date"
        )
        is_valid = F.col("verdict") == "ok"
        with Scratch(spark) as scratch:
            validated = scratch.keep(flagged.select(*batch.columns, *derived_cols))
            release.append(
                "transfers", validated.filter(is_valid), folders_by=["booking_date"]
            )
            release.append("quarantine", validated.filter(~is_valid))

    target = Output(spark, output)
    raw_transfers = TRANSFERS.stream(spark, inputs, files_per_batch)
    publish_batches(
        deduplicate_stream(raw_transfers, "transfer_id", remember),
        target,
        write_batch,
        every,
    )
    latest_release = target.latest()
    all_transfers = latest_release.read("transfers").unionByName(
        latest_release.read("quarantine")
    )
    return all_transfers.select("transfer_id", "booking_date", "amount", "verdict")


def transfer_settlement_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    remember: str | None = None,
) -> DataFrame:
    """Settle transfers in order of arrival, publishing balances and outcomes after each batch.

    Each batch starts from the previously published balances. If it contains an out-of-order
    transfer, settled transfers that sort after it are rolled back and replayed with the batch, and
    their outcomes are replaced. Results are therefore independent of batch boundaries, and the
    cost of a batch depends on its size plus the amount of history it replays.
    """
    target = Output(spark, output)
    initial_balances = ACCOUNTS.read(spark, inputs).select(
        "account_id",
        "balance",
        *[F.lit(0).cast("bigint").alias(name) for name in _COUNTS],
    )
    target.publish_once(
        "opening", lambda release: release.table("balances", initial_balances)
    )

    def write_batch(batch: DataFrame, release: DraftRelease) -> None:
        with Scratch(spark) as scratch:
            transfers = scratch.keep(
                batch.select(*ARRIVAL_ORDER, *ledger.TRANSFER_FIELDS)
            )
            outcomes_to_replay = _find_outcomes_to_replay(release, transfers, scratch)
            if outcomes_to_replay is not None:
                transfers = transfers.union(
                    outcomes_to_replay.select(*transfers.columns)
                )
            account_ids = F.explode(F.array("from_account_id", "to_account_id")).alias(
                "account_id"
            )
            balances = release.read("balances")
            affected_balances = filter_by_keys(
                balances, transfers.select(account_ids), "account_id"
            )
            if outcomes_to_replay is not None:
                affected_balances = _roll_back_balances(
                    affected_balances, outcomes_to_replay
                )
            opening_balances = scratch.keep(
                affected_balances.withColumnsRenamed(_COUNTS_BEFORE)
            )

            settled = ledger.settle(opening_balances, transfers, scratch, ARRIVAL_ORDER)
            counts = [
                (F.col(c) + F.col(before_col)).alias(c)
                for c, before_col in _COUNTS_BEFORE.items()
            ]
            closing_balances = settled.closing_accounts().select(
                "account_id", "balance", *counts
            )
            release.merge("balances", closing_balances, ["account_id"])
            outcomes = settled.outcomes.drop("payee")
            release.merge_by_date("outcomes", outcomes, ARRIVAL_ORDER, "received_at")

    raw_transfers = TRANSFERS.stream(spark, inputs, files_per_batch)
    publish_batches(
        deduplicate_stream(raw_transfers, "transfer_id", remember),
        target,
        write_batch,
        every,
    )
    return target.read("balances")


def _find_outcomes_to_replay(
    release: DraftRelease, transfers: DataFrame, scratch: Scratch
) -> DataFrame | None:
    """Return published outcomes that sort after the earliest new transfer, or None if none do."""
    if not release.has("outcomes"):
        return None
    sort_key = F.struct(*ARRIVAL_ORDER)
    recent_outcomes = release.read_since(
        "outcomes", get_earliest_date(transfers, "received_at")
    )
    later_outcomes = recent_outcomes.filter(
        sort_key > transfers.agg(F.min(sort_key)).scalar()
    )
    later_outcomes, count = scratch.keep_measured(later_outcomes, F.count("*"))
    return later_outcomes if count else None


def _roll_back_balances(balances: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the balances and counts as they were before `outcomes` were applied."""
    movements = ledger.Ledger(balances, outcomes, ARRIVAL_ORDER).movements()
    return (
        balances.withColumnsRenamed(_COUNTS_BEFORE)
        .join(movements, "account_id", "left")
        .select(
            "account_id",
            (F.col("balance") - or_zero("moved")).cast(MONEY).alias("balance"),
            *[
                (F.col(before_col) - or_zero(c)).alias(c)
                for c, before_col in _COUNTS_BEFORE.items()
            ],
        )
    )
