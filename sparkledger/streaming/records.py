"""Streaming upserts of change records into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators.lookups import last_per_key
from sparkledger.plans.customers.changes import (
    CHANGE_ORDER,
    is_delete,
    is_save,
    filter_valid_changes,
)
from sparkledger.plans.feeds.json_feeds import FEEDS
from sparkledger.sources.catalog import CUSTOMER_FEED, CUSTOMERS
from sparkledger.sources.json_arrays import parse_json_arrays
from sparkledger.sources.landed import explode_records, stream_feed, unreadable_files
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import TOMBSTONE_COLUMN, Output
from sparkledger.streaming.runner import ChangeStream, merge_streams


def customer_merge_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge the change feed into the customer table and quarantine invalid changes.

    Streaming state holds each customer's latest change, including deletes, so a late-arriving
    older save cannot overwrite newer data or restore a deleted customer.
    """
    target = Output(spark, output)
    customers = CUSTOMERS.read(spark, inputs)
    target.publish_once(
        "opening", lambda release: release.table(CUSTOMERS.name, customers)
    )

    feed = CUSTOMER_FEED.stream(spark, inputs, files_per_batch)
    latest_changes = last_per_key(
        filter_valid_changes(feed), "customer_id", CHANGE_ORDER
    ).select("customer_id", "saved.*", F.col("saved").isNull().alias(TOMBSTONE_COLUMN))
    reason = (
        F.when(F.col("customer_id").isNull(), "null_key")
        .when(is_save() | is_delete(), None)
        .otherwise("unknown_type")
    )
    invalid_changes = feed.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
    merge_streams(
        target,
        every,
        bank_customers=ChangeStream(latest_changes, ["customer_id"]),
        quarantine=ChangeStream(invalid_changes.dropDuplicates(["change_id"])),
    )
    return target.read(CUSTOMERS.name)


def posts_upsert_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each post as files land, and record unreadable files."""
    files = parse_json_arrays(
        stream_feed(spark, inputs, "posts", files_per_batch), FEEDS["posts"]
    )
    latest = F.max_by(
        F.struct("title", "body", "file_id"), F.struct("landed_at", "file_id", "pos")
    )
    posts = (
        explode_records(files, "landed_at")
        .filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(latest.alias("newest"), F.count("*").alias("n_seen"))
        .select("post_id", "newest.*", "n_seen")
    )
    target = Output(spark, output)
    merge_streams(
        target,
        every,
        posts=ChangeStream(posts, ["post_id"]),
        unreadable_files=ChangeStream(unreadable_files(files)),
    )
    return target.read("posts")
