"""SparkSession setup, and context managers for temporary configuration and caching."""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that let adaptive query execution (AQE) split skewed join partitions. Rows with a hot key
# compress well, so partition sizes understate the skew. Above 2,000 partitions, Spark reports only
# average block sizes, which hides skew entirely unless it is configured to report outliers too.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "2",
}
_MAX_PARTITIONS_FOR_EXACT_BLOCK_SIZES = 2000

# These settings only improve performance and log readability; they do not affect results.
SESSION_DEFAULTS = {
    **SKEW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "sparkledger", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. spark-submit sets the master and resources."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def warn_if_skew_unhandled(spark: SparkSession) -> None:
    """Warn if the session configuration prevents AQE from splitting skewed join partitions."""
    conf = spark.conf
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    uses_avg_block_sizes = (
        shuffle_partitions(spark) > _MAX_PARTITIONS_FOR_EXACT_BLOCK_SIZES
        and float(conf.get("spark.shuffle.accurateBlockSkewedFactor", None) or 0) <= 0
    )
    if uses_avg_block_sizes or any(
        conf.get(key).lower() != "true" for key in required_flags
    ):
        warnings.warn(
            "hot join keys will not be split without SKEW_SETTINGS", stacklevel=2
        )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles Spark will not coalesce, such as streaming state.

    A cluster may scale out, so it uses the full configured count. Local mode is capped at the
    default parallelism, since it gains nothing from more partitions than cores.
    """
    configured = shuffle_partitions(spark)
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else configured
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` and unpersist it on exit. Cached blocks are recomputed after executor loss."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
