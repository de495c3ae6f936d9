"""Detect schema drift by comparing the fields in the JSON feeds with their declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators.lookups import lookup
from sparkledger.plans.feeds.json_feeds import FEEDS
from sparkledger.sources.json_fields import count_fields
from sparkledger.sources.landed import read_feeds
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import Output
from sparkledger.storage.scratch import Scratch

logger = logging.getLogger(__name__)


def feed_schema_audit_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    feeds: Sequence[str] = tuple(FEEDS),
) -> DataFrame:
    """Publish counts and first/last arrival times for every field and value type in the feeds.

    The inventory is written to `fields` and its schema drift findings to `not_loaded`. Unreadable
    files are listed in `unreadable_files` and excluded from all counts. Records and files are not
    deduplicated.
    """
    file_stats = count_fields(read_feeds(spark, inputs, feeds))
    with Scratch(spark) as scratch, Output(spark, output).publish() as release:
        file_stats, n_unreadable = scratch.keep_measured(file_stats, F.count("problem"))
        if n_unreadable:
            logger.warning(
                "%d unreadable files are left out of the audit", n_unreadable
            )
        unreadable_files = file_stats.filter(F.col("problem").isNotNull()).drop(
            "n_records", "fields"
        )
        release.table("unreadable_files", unreadable_files)
        inventory = release.table("fields", build_field_inventory(file_stats))
        release.table("not_loaded", not_loaded(inventory))
    return inventory


def build_field_inventory(file_stats: DataFrame) -> DataFrame:
    """Aggregate the per-file output of `count_fields` by feed, field path and value type."""
    field_counts = file_stats.select("feed", "landed_at", F.inline("fields"))
    fields = field_counts.groupBy("feed", "field_path", "value_kind").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_records").alias("n_records"),
        F.count("*").alias("n_files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    totals = file_stats.groupBy("feed").agg(F.sum("n_records").alias("feed_records"))
    share = (F.col("n_records") / F.col("feed_records")).alias("record_share")
    return lookup(fields, totals, "feed").select(
        *fields.columns[:-2], share, *fields.columns[-2:]
    )


def not_loaded(inventory: DataFrame) -> DataFrame:
    """Return the inventory rows that do not match the declared schemas, each with a `finding`.

    An `extra_field` is ignored during ingestion. An `unexpected_kind` is a type mismatch in a
    declared field: it loads as null in a numeric column and verbatim in a string column.
    """
    declared_kinds = {
        (feed, field.name): "string" if field.kind == "string" else "number"
        for feed, columns in FEEDS.items()
        for field in columns.values()
    }
    expected_kind = F.coalesce(
        *[
            F.when((F.col("feed") == feed) & (F.col("field_path") == name), kind)
            for (feed, name), kind in declared_kinds.items()
        ]
    )
    is_mismatch = ~F.col("value_kind").isin(expected_kind, "null")
    finding = F.when(expected_kind.isNull(), "extra_field").when(
        is_mismatch, "unexpected_kind"
    )
    return inventory.withColumn("finding", finding).dropna(subset="finding")
