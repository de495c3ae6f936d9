"""Settlement of transfers between accounts, either individually or as an ordered log.

The default mode has one balance check: the source must hold at least the amount. Negative amounts
and self-transfers get no further validation, and a transfer to a missing account still debits its
source. Strict mode also rejects transfers that would lose money or have a negative amount. A null
balance always stays null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.money import MONEY, Number, decimal_literal, or_zero
from sparkledger.functions.text import plain_number, render_template
from sparkledger.operators.lookups import lookup
from sparkledger.operators.settlement import BLOCK_ROWS, resolve_requests
from sparkledger.operators.timeline import Timeline, running_max, total
from sparkledger.storage.scratch import Scratch

# Transfer outcome statuses. The last two occur only in strict mode.
TRANSFERRED = "transferred"
INSUFFICIENT = "insufficient"
SOURCE_MISSING = "source_missing"
DESTINATION_MISSING = "destination_missing"
DESTINATION_WITHOUT_BALANCE = "destination_without_balance"
INVALID_AMOUNT = "invalid_amount"

# Log templates for a transfer that debited its source and for one that failed the balance check.
PAID_MESSAGE = "Transferred ₹{amount} from Account ID {from_account_id} to Account ID {to_account_id}"
INSUFFICIENT_MESSAGE = "Insufficient balance in Account ID {from_account_id}"

REQUEST_ORDER = ("requested_at", "transfer_id")
TRANSFER_FIELDS = ("from_account_id", "to_account_id", "amount")


@dataclass(frozen=True)
class Ledger:
    """Accounts with their opening balances, and the outcome of each transfer between them.

    `outcomes` has the transfer's columns, `status`, `accepted` (the source was debited) and `payee`
    (the destination, if it exists and has a non-null balance).
    """

    accounts: DataFrame
    outcomes: DataFrame
    order: Sequence[str]

    def legs(self) -> DataFrame:
        """Return a debit leg per transfer (`delta` 0 if rejected) and a credit leg if completed."""
        is_debit = F.col("is_debit")
        account = F.when(is_debit, F.col("from_account_id")).otherwise(
            F.col("to_account_id")
        )
        paid = F.when(F.col("accepted"), F.col("amount")).otherwise(0)
        return (
            self.outcomes.withColumn("is_debit", F.explode(F.lit([True, False])))
            .filter(is_debit | (F.col("status") == TRANSFERRED))
            .withColumns(
                {
                    "account_id": account,
                    "delta": F.when(is_debit, -paid).otherwise(paid),
                }
            )
        )

    def movements(self) -> DataFrame:
        """Return each active account's net change (`moved`) and accepted and rejected counts."""
        is_debit = F.col("is_debit")
        is_accepted = F.col("accepted")
        return (
            self.legs()
            .groupBy("account_id")
            .agg(
                F.sum("delta").alias("moved"),
                F.count_if(is_debit & is_accepted).alias("n_accepted"),
                F.count_if(is_debit & ~is_accepted).alias("n_rejected"),
            )
        )

    def closing_accounts(self) -> DataFrame:
        """Return all accounts with their closing `balance`, `opening_balance` and transfer counts."""
        closing_balance = (F.col("balance") + or_zero("moved")).cast(MONEY)
        return (
            self.accounts.join(self.movements(), "account_id", "left")
            .withColumns(
                {"balance": closing_balance, "opening_balance": F.col("balance")}
            )
            .fillna({"n_accepted": 0, "n_rejected": 0})
            .drop("moved")
        )

    def journal(self, accepted_only: bool = False) -> DataFrame:
        """Return legs with per-account `line_no` and `balance_after`, a debit before its credit."""
        legs = self.legs().filter("accepted") if accepted_only else self.legs()
        legs = legs.withColumn("is_credit", ~F.col("is_debit"))
        postings = running_balances(
            self.accounts, legs, [*self.order, "is_credit"], like=legs
        )
        return postings.filter(F.col("line_no") > 0)


def settle(
    accounts: DataFrame,
    transfers: DataFrame,
    scratch: Scratch,
    order: Sequence[str] = REQUEST_ORDER,
    strict: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> Ledger:
    """Deduplicate transfers and settle them by `order`, which must have no ties.

    Each outcome reflects all earlier ones. If an account's balance covers its total exposure, order
    does not matter and its valid transfers are accepted immediately. Only transfers from at-risk
    accounts are left to `resolve_requests`.
    """
    requests = transfers.select(*order, *TRANSFER_FIELDS)
    flagged_accounts = scratch.keep(_flag_at_risk_accounts(accounts, requests))
    enriched = requests.distinct()
    for side, column in (
        ("source", "from_account_id"),
        ("destination", "to_account_id"),
    ):
        enriched = lookup(enriched, flagged_accounts, "account_id", by=column)
        enriched = enriched.withColumnRenamed("account", side)

    source = F.col("source")
    destination = F.col("destination")
    rejection = _rejection_reason(source, destination, strict)
    validated = enriched.select(
        *requests.columns,
        F.coalesce(rejection, _status_if_paid(destination)).alias("status"),
        F.when(destination["balance"].isNotNull(), F.col("to_account_id")).alias(
            "payee"
        ),
        destination["at_risk"].alias("payee_at_risk"),
        F.when(rejection.isNotNull(), False)
        .when(~source["at_risk"], True)
        .alias("accepted"),
        source["balance"].alias("opening"),
        rejection.isNull().alias("eligible"),
    )
    outcomes = resolve_requests(scratch.keep(validated), order, scratch, block_rows)
    status = F.when(F.col("eligible") & ~F.col("accepted"), INSUFFICIENT).otherwise(
        F.col("status")
    )
    return Ledger(
        accounts, outcomes.withColumn("status", status).drop("eligible"), order
    )


def transfer_funds(
    accounts: DataFrame,
    source_id: int,
    destination_id: int,
    amount: Number,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply a single transfer and return the updated accounts and a one-row outcome.

    The outcome reads only the two accounts involved. Both legs are then applied in one projection.
    """
    account_id = F.col("account_id")
    requested_amount = decimal_literal(amount).cast(MONEY)
    request = accounts.filter(account_id.isin(source_id, destination_id)).agg(
        F.lit(source_id).cast("bigint").alias("from_account_id"),
        F.lit(destination_id).cast("bigint").alias("to_account_id"),
        requested_amount.alias("amount"),
        F.max(F.when(account_id == source_id, F.struct("balance"))).alias("source"),
        F.max(F.when(account_id == destination_id, F.struct("balance"))).alias(
            "destination"
        ),
    )
    source = F.col("source")
    destination = F.col("destination")
    insufficient_funds = F.when(source["balance"] < requested_amount, INSUFFICIENT)
    rejection = F.coalesce(
        _rejection_reason(source, destination, strict), insufficient_funds
    )
    outcome = request.select(
        *TRANSFER_FIELDS,
        F.coalesce(rejection, _status_if_paid(destination)).alias("status"),
        rejection.isNull().alias("accepted"),
    ).withColumn("message", outcome_message())

    paid = F.when(outcome.select("accepted").scalar(), requested_amount)
    debit = or_zero(F.when(account_id == source_id, paid))
    credit = or_zero(F.when(account_id == destination_id, paid))
    return (
        accounts.withColumn("balance", (F.col("balance") - debit + credit).cast(MONEY)),
        outcome,
    )


def outcome_message() -> Column:
    """Build the log message for an accepted or insufficient-balance outcome; null otherwise."""
    paid_message = render_template(PAID_MESSAGE, amount=plain_number(F.col("amount")))
    return F.when(F.col("accepted"), paid_message).when(
        F.col("status") == INSUFFICIENT, render_template(INSUFFICIENT_MESSAGE)
    )


def running_balances(
    accounts: DataFrame, legs: DataFrame, order: Sequence[str], like: DataFrame
) -> DataFrame:
    """Post legs with `account_id` and `delta` in order, adding `line_no` and `balance_after`.

    Each account's opening balance is included as line 0, which avoids joining it to every leg.
    `balance_after` is null for an account that is unknown or has a null balance. `like` is a cheap
    proxy for the legs; see `Timeline`.
    """
    opening_balances = accounts.select("account_id", F.col("balance").alias("opening"))
    postings = Timeline(like, ["account_id"], order).running(
        legs.unionByName(opening_balances, allowMissingColumns=True),
        line_no=total(F.col("delta").isNotNull().cast("int")),
        start=running_max(F.col("opening")),
        moved=total(F.col("delta")),
    )
    balance = F.col("start") + F.col("moved")
    return postings.select(*legs.columns, "line_no", balance.alias("balance_after"))


def _flag_at_risk_accounts(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Build an `account` struct of `balance` and `at_risk` (balance is below total exposure).

    A negative amount debits the destination. Duplicates only make the flag more conservative.
    """
    source, destination, amount = map(F.col, TRANSFER_FIELDS)
    debited_account = (
        F.when(amount < 0, destination).otherwise(source).alias("account_id")
    )
    exposures = transfers.groupBy(debited_account).agg(
        F.sum(F.abs(amount)).alias("exposure")
    )
    at_risk = (F.col("balance") < or_zero("exposure")).alias("at_risk")
    with_exposure = accounts.join(exposures, "account_id", "left")
    return with_exposure.select(
        "account_id", F.struct("balance", at_risk).alias("account")
    )


def _rejection_reason(source: Column, destination: Column, strict: bool) -> Column:
    """Return why a transfer fails regardless of the running balance, or null if it is eligible."""
    amount = F.col("amount")
    reason = F.when(source.isNull(), SOURCE_MISSING)
    if strict:
        reason = (
            reason.when(destination.isNull(), DESTINATION_MISSING)
            .when(destination["balance"].isNull(), DESTINATION_WITHOUT_BALANCE)
            .when(amount.isNull() | (amount < 0), INVALID_AMOUNT)
        )
    return reason.when(amount.isNull() | source["balance"].isNull(), INSUFFICIENT)


def _status_if_paid(destination: Column) -> Column:
    return F.when(destination.isNull(), DESTINATION_MISSING).otherwise(TRANSFERRED)
