"""Positions in arrays and sorted tables. DataFrames are unordered, so positions are columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.storage.scratch import Scratch

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_MASK = (1 << 33) - 1


def explode_with_position(
    df: DataFrame, keep_cols: Sequence[str], array_col: Column | str, output_col: str
) -> DataFrame:
    """Explode an array into one row per element, including nulls, with a 1-based `pos`."""
    # An inner explode makes Spark infer a filter on the array, which would parse each file again.
    exploded = df.select(
        *keep_cols, F.posexplode_outer(array_col).alias("_index", output_col)
    )
    return exploded.filter(F.col("_index").isNotNull()).select(
        *keep_cols, (F.col("_index") + 1).alias("pos"), output_col
    )


def pick_positions(
    df: DataFrame,
    keep_cols: Sequence[str],
    array_col: Column | str,
    output_col: str,
    positions: Sequence[int],
) -> DataFrame:
    """Return each array's elements at the given 1-based positions. Short arrays are not padded."""
    exploded = explode_with_position(
        df, keep_cols, F.slice(array_col, 1, max(positions)), output_col
    )
    return exploded.filter(F.col("pos").isin(*positions))


def rank_matches(array_col: Column, predicate: Callable[[Column], Column]) -> Column:
    """Convert an array to structs of `entry` and `rank`, numbering the matching elements from 1.

    Sorting the matches to the front and then restoring the order is O(n log n); counting the
    matches before each element would be O(n^2).
    """

    def flag_element(element: Column, index: Column) -> Column:
        is_unmatched = ~F.coalesce(predicate(element), F.lit(False))
        return F.struct(
            is_unmatched.alias("missed"), index.alias("index"), element.alias("entry")
        )

    def assign_rank(flagged: Column, sorted_index: Column) -> Column:
        rank = F.when(~flagged["missed"], sorted_index + 1)
        return F.struct(
            flagged["index"], flagged["entry"].alias("entry"), rank.alias("rank")
        )

    return F.sort_array(
        F.transform(F.sort_array(F.transform(array_col, flag_element)), assign_rank)
    )


def union_ordered(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames, keeping duplicates. `source_index` identifies each row's input."""
    tagged = [
        df.withColumn("source_index", F.lit(index)) for index, df in enumerate(dfs)
    ]
    return reduce(DataFrame.unionByName, tagged)


def partition_by_range(
    df: DataFrame, order: Sequence[str], rows_per_range: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Range-partition by `order`. Returns the rows with an ascending `range` and the range count.

    Each range has about `rows_per_range` rows. They are materialised to pin the sampled bounds.
    """
    num_ranges = max(math.ceil(df.count() / rows_per_range), 1)
    partitioned = df.repartitionByRange(num_ranges, *order).withColumn(
        "range", F.spark_partition_id()
    )
    return scratch.keep(partitioned), num_ranges


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, scratch: Scratch
) -> DataFrame:
    """Assign global row numbers starting at 1, sorted by `order`, which must have no ties.

    An unpartitioned window would sort everything in one task. Instead, rows are range-partitioned,
    numbered within each partition, and offset by the size of the preceding partitions. The sorted
    rows are materialised once, which pins the sampled range bounds for both uses.
    """
    sorted_df = scratch.keep(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id().bitwiseAND(_ROW_MASK),
            }
        )
    )
    # One row per shuffle partition, regardless of table size.
    sizes = sorted_df.groupBy("_range").count()
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = sizes.select("_range", offset.alias("_before"))
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_before") + F.col("_row") + 1).alias(output_col)
    )
