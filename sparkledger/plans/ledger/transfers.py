"""Fund transfer jobs. Balances and outcomes are published atomically after settlement.

Inputs are never modified, so an interrupted job can be rerun without applying a transfer twice. A
`run_id` already published to the output is skipped. A job that reads its own previous output
requires a `run_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.errors import ControlTotalError
from sparkledger.functions.money import MONEY, Number, or_zero
from sparkledger.operators.ledger import Ledger, outcome_message, settle, transfer_funds
from sparkledger.operators.loading import load
from sparkledger.operators.lookups import lookup_strict
from sparkledger.sources.catalog import ACCOUNTS, TRANSFERS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import DraftRelease, Output
from sparkledger.storage.scratch import Scratch


def settled_ledger(
    spark: SparkSession, inputs: Inputs, scratch: Scratch, strict: bool = False
) -> Ledger:
    """Deduplicate the full transfer log and settle it in request order."""
    accounts = ACCOUNTS.read(spark, inputs)
    transfers = TRANSFERS.read(spark, inputs)
    return settle(accounts, transfers, scratch, strict=strict)


def transfer_preview(
    spark: SparkSession,
    inputs: Inputs,
    source: int = 1,
    destination: int = 2,
    amount: Number = 5000,
    strict: bool = False,
) -> DataFrame:
    """Return the accounts table after a single transfer, without publishing it."""
    return transfer_funds(
        ACCOUNTS.read(spark, inputs), source, destination, amount, strict
    )[0]


def source_balances(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Look up the opening balance of each transfer's source account, flagging failed lookups."""
    transfers = TRANSFERS.read_once(spark, inputs, "from_account_id")
    balances = ACCOUNTS.read(spark, inputs).select("account_id", "balance")
    return lookup_strict(transfers, balances, "account_id", by="from_account_id")


def transfer_funds_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    source: int = 1,
    destination: int = 2,
    amount: Number = 5000,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Load the accounts and transfer `amount` to `destination` if `source` has sufficient funds."""
    opening_accounts = ACCOUNTS.read(spark, inputs)

    def write_release(release: DraftRelease) -> None:
        loaded = load(opening_accounts, ACCOUNTS)
        accounts, outcome = transfer_funds(
            loaded.accepted, source, destination, amount, strict
        )
        release.table("rejected", loaded.rejected)
        release.table(ACCOUNTS.name, accounts)
        release.lines("log", release.table("outcome", outcome), "message")

    published = Output(spark, output).publish_once(
        run_id, write_release, opening_accounts
    )
    outcome = published.read("outcome").select(F.struct("status", "message")).scalar()
    return (
        published.read(ACCOUNTS.name)
        .withColumn("outcome", outcome)
        .select("account_id", "account_holder", "balance", "outcome.*")
    )


def transfer_replay(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Settle the transfer log in order, and publish each outcome and the closing balances."""

    def write_release(release: DraftRelease) -> None:
        with Scratch(spark) as scratch:
            ledger = settled_ledger(spark, inputs, scratch)
            release.table(ACCOUNTS.name, ledger.closing_accounts())
            balance_before = (F.col("balance_after") - F.col("delta")).cast(MONEY)
            debits = ledger.journal().filter("is_debit")
            outcomes = debits.select(
                "transfer_id",
                "status",
                balance_before.alias("balance_before"),
                outcome_message().alias("message"),
            )
            release.table("outcomes", outcomes)

    published = Output(spark, output).publish_once(
        run_id, write_release, ACCOUNTS.read(spark, inputs)
    )
    return published.read("outcomes")


def transfer_replay_strict(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Settle the transfer log in strict mode, and publish balances and rejected transfers.

    Strict mode preserves the total balance across all accounts.
    """

    def write_release(release: DraftRelease) -> None:
        with Scratch(spark) as scratch:
            ledger = settled_ledger(spark, inputs, scratch, strict=True)
            rejected = ledger.outcomes.filter(~F.col("accepted")).drop(
                "accepted", "payee"
            )
            release.table("rejected", rejected.withColumnRenamed("status", "reason"))
            check_balance_conserved(
                release.table(ACCOUNTS.name, ledger.closing_accounts())
            )

    published = Output(spark, output).publish_once(
        run_id, write_release, ACCOUNTS.read(spark, inputs)
    )
    return published.read(ACCOUNTS.name).select(
        "account_id",
        "opening_balance",
        F.col("balance").alias("closing_balance"),
        "n_accepted",
        "n_rejected",
    )


def check_balance_conserved(accounts: DataFrame) -> None:
    """Raise `ControlTotalError` if the total closing and opening balances differ."""
    net_change = accounts.select(
        or_zero(F.sum("balance")) - or_zero(F.sum("opening_balance"))
    )
    if difference := net_change.first()[0]:
        raise ControlTotalError(
            f"settlement changed the total of all balances by {difference}"
        )
