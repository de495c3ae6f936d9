"""Merge duplicate customer records and remap the foreign keys that reference them."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.errors import ControlTotalError
from sparkledger.functions.money import MONEY, TOTAL, as_total
from sparkledger.operators.lookups import lookup
from sparkledger.operators.similarity import groups_within_one_edit
from sparkledger.plans.customers.search import (
    IDENTITY_FIELDS,
    prepare_customers_for_matching,
)
from sparkledger.plans.rules.policies import VIP
from sparkledger.sources.catalog import ACCOUNTS, CUSTOMERS, LOANS, USERS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import Output, Release
from sparkledger.storage.scratch import Scratch

logger = logging.getLogger(__name__)

# Tables with a foreign key to customers, keyed by their per-customer row count column.
DEPENDENT_TABLES = {"n_accounts": ACCOUNTS, "n_loans": LOANS, "n_users": USERS}

# Merged balances can overflow the declared type. This spec reads the table at either precision.
_WIDE_CUSTOMERS = replace(CUSTOMERS, columns={**CUSTOMERS.columns, "balance": TOTAL})


def customer_consolidation_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Merge duplicate customers and reassign their accounts, loans and users to the surviving id.

    Duplicates are the connected components of the `similar_customers` pairs. The lowest id survives
    with its name, age and country. It gets the first non-null rate, the summed balance, and the VIP
    flag if any record has it. Returns one row per survivor with account, loan and user counts.

    All four tables and `retired_ids` are published together, and only if row counts and balances
    reconcile. Surviving records never match each other, so rerunning on the output merges nothing.
    """
    customers_df = _WIDE_CUSTOMERS.read(spark, inputs)
    with Scratch(spark) as scratch, Output(spark, output).publish() as release:
        id_map_df = release.table("retired_ids", retired_ids(customers_df, scratch))
        overflow_metric = F.count("balance") - F.count(F.col("balance").try_cast(MONEY))
        merged_df, overflow_count = scratch.keep_measured(
            merge_customers(customers_df, id_map_df), overflow_metric
        )
        if overflow_count:
            logger.warning(
                "%d balances exceed %s; they are written as %s",
                overflow_count,
                MONEY,
                TOTAL,
            )
        output_df = merged_df.withColumn(
            "balance", F.col("balance").cast(TOTAL if overflow_count else MONEY)
        )
        release.table(CUSTOMERS.name, output_df.drop("n_records"))
        for spec in DEPENDENT_TABLES.values():
            release.table(spec.name, repoint(spec.read(spark, inputs), id_map_df))

        counts_df = scratch.keep(_summarize_by_customer(release))
        _check_control_totals(inputs, release, counts_df)
        summary_df = lookup(merged_df, counts_df, "customer_id").fillna(
            0, list(DEPENDENT_TABLES)
        )
        return release.table("people", summary_df)


def retired_ids(customers_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each duplicate customer's `retired_id` to its `surviving_id`."""
    candidates_df = prepare_customers_for_matching(customers_df)
    groups_df = groups_within_one_edit(
        candidates_df, "customer_id", "name", IDENTITY_FIELDS, scratch
    )
    return groups_df.toDF("retired_id", "surviving_id").filter(
        "retired_id != surviving_id"
    )


def repoint(table: DataFrame, retired: DataFrame) -> DataFrame:
    """Replace retired customer ids with surviving ids. Null and unknown ids are left unchanged."""
    joined_df = lookup(table, retired, "retired_id", by="customer_id")
    remapped_df = joined_df.withColumn(
        "customer_id", F.coalesce("surviving_id", "customer_id")
    )
    return remapped_df.drop("surviving_id")


def merge_customers(customers_df: DataFrame, retired: DataFrame) -> DataFrame:
    """Return one row per surviving id, with `n_records`. All aggregates combine map-side."""
    member_id = F.col("member_id")
    members_df = repoint(
        customers_df.withColumn("member_id", F.col("customer_id")), retired
    )
    aggregates = {name: F.min_by(name, member_id) for name in CUSTOMERS.values}
    aggregates |= {
        "interest_rate": F.min_by(
            "interest_rate", F.when(F.isnotnull("interest_rate"), member_id)
        ),
        "balance": F.sum("balance"),
        "is_vip": F.when(F.bool_or(F.col("is_vip") == VIP), VIP).otherwise(
            aggregates["is_vip"]
        ),
        "n_records": F.count("*"),
    }
    return members_df.groupBy("customer_id").agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )


def _summarize_by_customer(release: Release) -> DataFrame:
    """Count rows per `customer_id` in each written dependent table, including orphaned ids."""
    reference_dfs = [
        release.read(spec.name).select("customer_id", F.lit(name).alias("counts_in"))
        for name, spec in DEPENDENT_TABLES.items()
    ]
    counts = [
        F.count_if(F.col("counts_in") == name).alias(name) for name in DEPENDENT_TABLES
    ]
    return reduce(DataFrame.union, reference_dfs).groupBy("customer_id").agg(*counts)


def _check_control_totals(
    inputs: Inputs, release: Release, counts_df: DataFrame
) -> None:
    spark = release.spark
    joined_df = lookup(
        counts_df, release.read("retired_ids"), "retired_id", by="customer_id"
    )
    stale_count, *output_counts = joined_df.select(
        F.count("surviving_id"), *map(F.sum, DEPENDENT_TABLES)
    ).first()
    if stale_count:
        raise ControlTotalError(f"{stale_count} retired ids are still pointed to")
    for spec, output_count in zip(DEPENDENT_TABLES.values(), output_counts):
        if (input_count := spec.read(spark, inputs).count()) != (output_count or 0):
            raise ControlTotalError(
                f"read {input_count} rows of {spec.name}, but wrote {output_count or 0}"
            )

    customer_dfs = _WIDE_CUSTOMERS.read(spark, inputs), release.read(CUSTOMERS.name)
    input_total, output_total = (
        df.select(as_total(F.sum("balance"))).first()[0] for df in customer_dfs
    )
    if input_total != output_total:
        raise ControlTotalError(
            f"the balances came to {input_total}, and now to {output_total}"
        )
