"""Build customer history from the stored table (the initial snapshot) and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators.ledger import REQUEST_ORDER
from sparkledger.operators.lookups import lookup
from sparkledger.operators.timeline import Timeline, as_of_join, latest, total
from sparkledger.plans.customers.changes import CHANGE_ORDER, filter_valid_changes
from sparkledger.sources.catalog import ACCOUNTS, CUSTOMER_FEED, CUSTOMERS, TRANSFERS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import publish_table
from sparkledger.storage.scratch import Scratch


def customer_history(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish every version of each customer with its validity period (SCD Type 2).

    No-op changes, such as a repeated delete, do not create a version.
    """
    changes_df = _read_customer_versions(spark, inputs)
    timeline = Timeline(changes_df, ["customer_id"], CHANGE_ORDER)
    new, old = F.col("saved"), F.col("previous.saved")
    lagged_df = timeline.running(
        changes_df.distinct(), previous=latest(F.struct(new), before=True)
    )
    numbered_df = timeline.running(
        lagged_df.filter(~new.eqNullSafe(old)),
        opened=total(new.isNotNull().cast("int")),
    )

    # Each remaining change opens a version, closes one, or both.
    opened_version = F.when(new.isNotNull(), F.col("opened"))
    closed_version = F.when(
        old.isNotNull(), F.col("opened") - new.isNotNull().cast("int")
    )
    bounds_df = numbered_df.select(
        "*",
        F.posexplode(F.array(opened_version, closed_version)).alias(
            "end", "version_no"
        ),
    )
    is_start = F.col("end") == 0
    versions_df = (
        bounds_df.filter(F.col("version_no").isNotNull())
        .groupBy("customer_id", "version_no")
        .agg(
            F.max(F.when(is_start, F.col("changed_at"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("changed_at"))).alias("valid_to"),
            F.first(F.when(is_start, new), ignorenulls=True).alias("saved"),
        )
        .select("customer_id", "version_no", "valid_from", "valid_to", "saved.*")
    )
    return publish_table(versions_df, output, "customer_history")


def transfer_sender_as_of(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each transfer with its sender's VIP flag and interest rate as of the request time."""
    owners_df = ACCOUNTS.read(spark, inputs).select("account_id", "customer_id")
    transfers_df = TRANSFERS.read_once(spark, inputs, "requested_at", "from_account_id")
    with_sender_df = lookup(
        transfers_df, owners_df, "account_id", by="from_account_id"
    ).drop("from_account_id")
    basis = (
        F.when(F.col("change_id").isNull(), "stored")
        .when(F.col("saved").isNull(), "deleted")
        .otherwise("saved")
    )
    versions_df = _read_customer_versions(spark, inputs).select(
        "customer_id",
        *CHANGE_ORDER,
        basis.alias("basis"),
        "saved.is_vip",
        "saved.interest_rate",
    )
    joined_df = as_of_join(
        with_sender_df,
        versions_df.distinct(),
        "customer_id",
        REQUEST_ORDER,
        CHANGE_ORDER,
        "terms",
        Scratch(spark),
    )
    return joined_df.select(
        "transfer_id",
        "customer_id",
        F.coalesce("terms.basis", F.lit("unknown")).alias("basis"),
        "terms.is_vip",
        "terms.interest_rate",
    )


def _read_customer_versions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Union the valid changes (not deduplicated) with the snapshot rows as null-timestamp saves."""
    snapshot_df = CUSTOMERS.read(spark, inputs).select(
        "customer_id", F.struct(*CUSTOMERS.values).alias("saved")
    )
    changes_df = filter_valid_changes(CUSTOMER_FEED.read(spark, inputs))
    return changes_df.unionByName(snapshot_df, allowMissingColumns=True)
