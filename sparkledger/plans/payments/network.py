"""Graph analytics with accounts as vertices and transfers as edges."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import Number, decimal_literal
from sparkledger.operators.components import connected_components
from sparkledger.operators.graph import page_rank, temporal_reach
from sparkledger.operators.lookups import lookup
from sparkledger.operators.rings import find_temporal_triangles
from sparkledger.plans.payments.activity import read_payments
from sparkledger.sources.catalog import ACCOUNTS, LOANS, TRANSFERS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.scratch import Scratch

_EDGE_COLUMN_MAPPING = {
    "from_account_id": "src",
    "to_account_id": "dst",
    "requested_at": "time",
}


def settlement_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group accounts into connected components, each identified by its lowest account ID."""
    vertices = _account_ids(ACCOUNTS.read(spark, inputs))
    edges = (
        TRANSFERS.read(spark, inputs)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .select("src", "dst")
    )
    members = connected_components(
        vertices, _filter_valid_edges(vertices, edges.distinct()), Scratch(spark)
    )
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, "component").select(
        F.col("id").alias("account_id"), "group_id", "group_size"
    )


def account_rank(
    spark: SparkSession, inputs: Inputs, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank in the payment graph, weighting edges by total amount."""
    vertices = _account_ids(ACCOUNTS.read(spark, inputs))
    edges = (
        read_payments(spark, inputs, timed=False)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy("src", "dst")
        .agg(F.sum("amount").cast("double").alias("weight"))
    )
    scores = page_rank(
        vertices,
        _filter_valid_edges(vertices, edges),
        Scratch(spark),
        iterations,
        damping,
    )
    return scores.withColumnRenamed("id", "account_id")


def funds_trace(
    spark: SparkSession, inputs: Inputs, at_least: Number = 1000
) -> DataFrame:
    """Find the accounts that funds from defaulted borrowers could have reached, and how soon."""
    accounts = ACCOUNTS.read(spark, inputs)
    defaulters = (
        LOANS.read(spark, inputs).filter("defaulted").select("customer_id").distinct()
    )
    sources = _account_ids(lookup(accounts, defaulters, "customer_id", how="inner"))
    edges = (
        TRANSFERS.read(spark, inputs)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .filter(
            (F.col("amount") >= decimal_literal(at_least))
            & (F.col("src") != F.col("dst"))
        )
        .select("src", "dst", "time")
    )
    reachable = temporal_reach(
        sources, _filter_valid_edges(_account_ids(accounts), edges), Scratch(spark)
    )
    return reachable.withColumnRenamed("id", "account_id")


def transfer_rings(spark: SparkSession, inputs: Inputs, hours: int = 24) -> DataFrame:
    """Find cycles of three successive payments that return to the first sender within `hours`."""
    payments = read_payments(spark, inputs).withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    return find_temporal_triangles(
        payments, timedelta(hours=hours), Scratch(spark)
    ).select(
        F.col("first.transfer_id").alias("first_transfer_id"),
        F.col("second.transfer_id").alias("second_transfer_id"),
        F.col("third.transfer_id").alias("third_transfer_id"),
        F.col("first.src").alias("account_id"),
        F.least("first.amount", "second.amount", "third.amount").alias("ring_amount"),
    )


def _account_ids(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("account_id").alias("id"))


def _filter_valid_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges whose source and destination both exist in `vertices`."""
    for endpoint in ("src", "dst"):
        edges = lookup(edges, vertices, "id", by=endpoint, how="left_semi")
    return edges
