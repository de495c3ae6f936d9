"""Approximate traffic metrics, using sketches whose size is independent of the log size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.clock import day_of
from sparkledger.sources.catalog import REQUESTS
from sparkledger.sources.tables import Inputs

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_REGISTER_BITS = 15

# Number of groups in which path sketches are pre-aggregated before the final merge.
_MERGE_GROUPS = 256


def approx_active_clients(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return daily request counts with approximate daily and rolling 7-day distinct clients."""
    # Hash the IP addresses first because the HLL sketch ignores empty strings.
    client_hash = F.when(F.col("client_ip").isNotNull(), F.xxhash64("client_ip"))
    daily_sketches = (
        REQUESTS.read(spark, inputs)
        .select("request_id", day_of("ts").alias("day"), client_hash.alias("client"))
        .distinct()
        .groupBy("day")
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg("client", _REGISTER_BITS).alias("sketch"),
        )
    )
    windowed = daily_sketches.withColumn(
        "request_date", F.explode(F.sequence("day", F.date_add("day", 6)))
    )
    is_same_day = F.col("day") == F.col("request_date")
    return (
        windowed.groupBy("request_date")
        .agg(
            F.max(F.when(is_same_day, F.col("requests"))).alias("n_requests"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "clients_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("clients_week"),
        )
        .filter(F.col("n_requests").isNotNull())
    )


def approx_hot_paths(
    spark: SparkSession, inputs: Inputs, share: float = 0.002
) -> DataFrame:
    """Return every path with at least `share` of all requests, and none below `share / 2`.

    The frequent-items sketch bounds the error at a quarter of `share`, so the threshold is set
    midway between the two bounds. This avoids exact counts for the long tail of rare paths.
    """
    max_tracked = F.lit(math.ceil(20 / share))
    top_k = F.lit(math.ceil(2 / share))
    sketches = (
        REQUESTS.read_once(spark, inputs, "request_path")
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("request_path"), max_tracked
            ).alias("top"),
            F.count("*").alias("requests"),
        )
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("top"), max_tracked)
    # Group by a constant so that tasks without a sketch emit nothing; an empty merge would fail.
    top_paths = sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        F.sum("requests").alias("requests"),
    )
    return (
        top_paths.select(F.inline("top"), "requests")
        .filter(F.col("count") >= 0.75 * share * F.col("requests"))
        .select(
            F.col("item").alias("request_path"),
            F.col("count").alias("estimated_requests"),
        )
    )
