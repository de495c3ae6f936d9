"""Apply the change data capture (CDC) feed to the customer table.

A save contains a full row and a delete only the id. The latest change per customer by
(changed_at, change_id) takes precedence, so duplicates and arrival order do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import Number, decimal_literal
from sparkledger.operators.keyed import delete_by_key, update_by_keys, upsert_by_key
from sparkledger.operators.lookups import last_per_key, flag_existing_keys
from sparkledger.plans.rules import policies
from sparkledger.sources.catalog import ACCOUNTS, CUSTOMER_FEED, CUSTOMERS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import DraftRelease, Output

CHANGE_ORDER = ("changed_at", "change_id")


def is_save() -> Column:
    return F.col("change_type") == "save"


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def filter_valid_changes(feed_df: DataFrame) -> DataFrame:
    """Return saves and deletes with a customer id. `saved` holds the values, or null for deletes."""
    return feed_df.filter(
        F.col("customer_id").isNotNull() & (is_save() | is_delete())
    ).select(
        "customer_id",
        *CHANGE_ORDER,
        F.when(is_save(), F.struct(*CUSTOMERS.values)).alias("saved"),
    )


def customers_after_saves(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the customer table with each customer's latest save upserted."""
    saves_df = CUSTOMER_FEED.read(spark, inputs).filter(is_save())
    return upsert_by_key(
        CUSTOMERS.read(spark, inputs), saves_df, "customer_id", CHANGE_ORDER
    )


def customer_upsert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert the feed's saves, and publish the customer table and any saves with a null key."""
    null_key_df = CUSTOMER_FEED.read(spark, inputs).filter(
        is_save() & F.col("customer_id").isNull()
    )
    with Output(spark, output).publish() as release:
        release.table("saves_without_key", null_key_df.distinct())
        return release.table(CUSTOMERS.name, customers_after_saves(spark, inputs))


def customers_after_deletes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the customer table, excluding customers with a delete anywhere in the feed."""
    deletes_df = CUSTOMER_FEED.read(spark, inputs).filter(is_delete())
    return delete_by_key(CUSTOMERS.read(spark, inputs), deletes_df, "customer_id")


def customer_delete(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Apply the feed's deletes, and publish the customer table and matched/unmatched key counts."""
    keys_df = (
        CUSTOMER_FEED.read(spark, inputs)
        .filter(is_delete())
        .select("customer_id")
        .dropna()
    )
    report_df = flag_existing_keys(
        keys_df.distinct(), CUSTOMERS.read(spark, inputs), "customer_id", "known"
    ).agg(
        F.count_if("known").alias("n_deleted"),
        F.count_if(~F.col("known")).alias("n_unknown"),
    )
    with Output(spark, output).publish() as release:
        release.json("report", report_df)
        return release.table(CUSTOMERS.name, customers_after_deletes(spark, inputs))


def customers_after_rate_cut(
    spark: SparkSession,
    inputs: Inputs,
    above: Number = policies.VIP_BALANCE,
    points: Number = policies.DISCOUNT_POINTS,
) -> DataFrame:
    """Return all customers, cutting the rate once for those with an account balance over `above`."""
    eligible_df = ACCOUNTS.read(spark, inputs).filter(
        F.col("balance") > decimal_literal(above)
    )
    updates = {"interest_rate": F.col("interest_rate") - decimal_literal(points)}
    return update_by_keys(
        CUSTOMERS.read(spark, inputs), eligible_df, "customer_id", updates
    )


def keyed_rate_update(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    above: Number = policies.VIP_BALANCE,
    points: Number = policies.DISCOUNT_POINTS,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the rate cut for high-balance account owners, at most once per `run_id` and output."""

    def write_customers(release: DraftRelease) -> None:
        release.table(
            CUSTOMERS.name, customers_after_rate_cut(spark, inputs, above, points)
        )

    published = Output(spark, output).publish_once(
        run_id, write_customers, CUSTOMERS.read(spark, inputs)
    )
    return published.read(CUSTOMERS.name)


def customer_snapshot_diff(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the feed's net inserts, deletes and updates, with the columns each update changes."""
    changes_df = filter_valid_changes(CUSTOMER_FEED.read(spark, inputs))
    snapshot_df = CUSTOMERS.read(spark, inputs).select(
        "customer_id", F.struct(*CUSTOMERS.values).alias("stored")
    )
    old, new = F.col("stored"), F.col("saved")
    diff_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_cols = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in CUSTOMERS.values
    ]
    return (
        last_per_key(changes_df, "customer_id", CHANGE_ORDER)
        .join(snapshot_df, "customer_id", "left")
        .filter(~old.eqNullSafe(new))
        .select(
            "customer_id",
            diff_type.alias("difference"),
            F.when(diff_type == "updated", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )
