"""Exact per-group aggregations that stay distributed under heavy key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.functions.clock import span
from sparkledger.operators.lookups import lookup
from sparkledger.operators.timeline import Timeline, total

# Spark applies a window's rank limit before the shuffle for limits up to this setting.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame, key: str, order: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return each group's first `limit` rows, ranked from 1. `order` is ascending with no ties."""
    if limit <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order))
        )
    else:
        sort_columns = {f"_order_{index}": column for index, column in enumerate(order)}
        with_sort_keys = df.withColumns(sort_columns)
        timeline = Timeline(with_sort_keys, [key], list(sort_columns))
        ranked = timeline.running(with_sort_keys, **{rank_col: total(F.lit(1))})
    return ranked.filter(F.col(rank_col) <= limit).select(
        *df.columns, F.col(rank_col).cast("int")
    )


def collect_ordered_lists(
    df: DataFrame, key: str, order: Sequence[str], element: Column, output_col: str
) -> DataFrame:
    """Collect each key's elements into an array sorted by `order`, which must have no ties.

    Each array is a single row built in one task. An array too large for a row fails the job.
    """
    elements = F.sort_array(F.collect_list(F.struct(*order, element.alias("_entry"))))
    return df.groupBy(key).agg(elements["_entry"].alias(output_col))


def lower_median(df: DataFrame, key: str, value: str, output_col: str) -> DataFrame:
    """Return each group's lower median, at position ceil(n / 2) of its n sorted non-null values.

    Groups with only nulls are omitted. Uses cumulative counts, because Spark's exact percentile
    collects all of a group's values in one task.
    """
    values = df.filter(F.col(value).isNotNull()).select(
        F.struct(key).alias("_group"), value
    )
    counts = values.groupBy("_group", value).count()
    timeline = Timeline(values, ["_group"], [value])
    running_counts = timeline.running(counts, _reached=total(F.col("count")))
    group_sizes = counts.groupBy("_group").agg(F.sum("count").alias("_size"))
    running_count = F.col("_reached")
    size = F.col("_size")
    is_median = (2 * running_count >= size) & (
        2 * (running_count - F.col("count")) < size
    )
    medians = lookup(running_counts, group_sizes, "_group").filter(is_median)
    return medians.select("_group.*", F.col(value).alias(output_col))


def trailing_totals(
    df: DataFrame,
    like: DataFrame,
    row_id: str,
    sides: Mapping[str, str],
    time: str,
    value: str,
    length: timedelta,
) -> DataFrame:
    """Compute each row's rolling count and sum per key over the window `(time - length, time]`.

    `sides` maps prefixes to key columns of the same type, and produces `<prefix>_count` and
    `<prefix>_<value>`. `like` is a cheap proxy for `df`; see `Timeline`.

    A sliding window frame would re-aggregate the whole period for every row. Instead, each row is
    added to a running total at its timestamp and subtracted `length` later. It reads the total
    after all changes at its own timestamp have been applied.
    """

    def to_events(table: DataFrame) -> DataFrame:
        keyed = table.select(
            row_id,
            time,
            value,
            F.posexplode(F.array(*sides.values())).alias("_side", "_key"),
        )
        sign, event_time = F.col("_step"), F.col(time)
        return keyed.withColumn("_step", F.explode(F.lit([1, -1, 0]))).withColumns(
            {
                time: F.when(sign < 0, event_time + span(length)).otherwise(event_time),
                "_reads": sign == 0,
            }
        )

    delta = F.when(F.col("_step") > 0, F.col(value)).when(
        F.col("_step") < 0, -F.col(value)
    )
    timeline = Timeline(to_events(like), ["_side", "_key"], [time, "_reads", row_id])
    totals = timeline.running(
        to_events(df), _count=total(F.col("_step")), _sum=total(delta)
    )
    aggregates = [
        F.max(F.when(F.col("_side") == side, F.col(source))).alias(f"{prefix}_{suffix}")
        for side, prefix in enumerate(sides)
        for source, suffix in (("_count", "count"), ("_sum", value))
    ]
    return totals.filter("_reads").groupBy(row_id).agg(*aggregates)
