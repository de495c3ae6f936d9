"""Scale shuffle partition counts with data size, so tasks stay bounded as the corpus grows.

Adaptive query execution can coalesce an aggregation's partitions, but never exceeds the configured
count. Operators that know their shuffle size use these helpers to request enough partitions.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, GroupedData, SparkSession

from sparkledger.session import fixed_partitions, settings

# Target shuffle read size per task, in bytes.
TASK_BYTES = 64 << 20


def estimate_num_partitions(spark: SparkSession, size: int) -> int:
    """Return the partition count for `size` bytes, with the session's default as the minimum."""
    return max(math.ceil(size / TASK_BYTES), fixed_partitions(spark))


def scaled_shuffle_partitions(
    spark: SparkSession, size: int
) -> AbstractContextManager[None]:
    """Temporarily scale the initial partition count of joins and aggregations for `size` bytes."""
    names = "shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"
    return settings(
        spark,
        {
            f"spark.sql.{name}": str(estimate_num_partitions(spark, size))
            for name in names
        },
    )


def group_round_robin(
    rows: DataFrame, number: str, groups: int, size: int
) -> GroupedData:
    """Group about `size` bytes of rows by the integer column `number`, with values below `groups`.

    Groups are assigned to partitions round-robin to avoid skew. Hash partitioning would leave some
    partitions empty and make others several times larger than average.
    """
    num_partitions = min(estimate_num_partitions(rows.sparkSession, size), groups)
    return rows.repartitionById(num_partitions, number).groupBy(number)
