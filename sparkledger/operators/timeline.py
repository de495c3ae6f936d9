"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by account sorts all of that account's rows in a single task. `Timeline`
samples the rows first to detect hot keys and splits them into slices of consecutive rows. Windows
then run per key and slice, and each result is combined with the aggregate of the preceding slices.
Slices are based on row counts, not time intervals, so even a burst within one second is split.

Sampling only affects load balancing. The result is the same for any choice of split points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType

from sparkledger.session import shuffle_partitions
from sparkledger.storage.formats import JSON_OPTIONS
from sparkledger.storage.scratch import Scratch

SLICE = "_slice"

# Slices are smaller than shuffle partitions so that hashing distributes them evenly. The slice count
# bounds all collected or broadcast data: the sample, the split points and the slice aggregates.
SLICES_PER_PARTITION = 4
MAX_SLICES = 1 << 14
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a key's rows. Excludes the current row if `before` is set."""

    value: Column
    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    before: bool


def total(value: Column, before: bool = False) -> RunningAggregate:
    """Define a running sum that starts at 0."""
    return RunningAggregate(
        value,
        F.sum,
        lambda values, _position: F.sum(values),
        lambda preceding, current: F.coalesce(preceding, F.lit(0))
        + F.coalesce(current, F.lit(0)),
        before,
    )


def running_max(value: Column, before: bool = False) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(
        value, F.max, lambda values, _position: F.max(values), F.greatest, before
    )


def latest(value: Column, before: bool = False) -> RunningAggregate:
    """Define a forward fill of the last non-null value."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda values, position: F.max_by(values, F.when(values.isNotNull(), position)),
        lambda preceding, current: F.coalesce(current, preceding),
        before,
    )


@dataclass(frozen=True)
class _SplitPoints:
    """A constant, sorted array of (key hash, order) split points, and the hot key hashes in it."""

    points: Column
    count: int
    busy_hashes: list[int]


class Timeline:
    """A skew-resistant window partitioned by `key` and sorted by `order` (ascending, nulls first).

    A null key is treated like any other key. `like` is counted and sampled on construction. It only
    needs to approximate the distribution of the rows later passed to `running`, so use the cheapest
    such DataFrame, e.g. a log before deduplication.
    """

    def __init__(
        self, like: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> None:
        self.key, self.order = list(key), list(order)
        self._hash = F.xxhash64(*self.key)
        self._point = F.struct(self._hash.alias("_hash"), *self.order)
        self._cuts = _find_split_points(like.select(self._point.alias("point")))

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column per aggregate. Retains `SLICE` so a second call avoids another shuffle."""
        rows = rows if SLICE in rows.columns else rows.withColumn(SLICE, self._slice())
        window = Window.partitionBy(*self.key, SLICE).orderBy(*self.order)

        def aggregate_slice(agg: RunningAggregate) -> Column:
            frame = window.rowsBetween(
                Window.unboundedPreceding, -1 if agg.before else 0
            )
            return agg.accumulate(agg.value).over(frame)

        partial_df = rows.withColumns(
            {name: aggregate_slice(agg) for name, agg in aggregates.items()}
        )
        types = {name: partial_df.schema[name].dataType for name in aggregates}
        joined_df = self._with_earlier_slices(partial_df, rows, aggregates)

        def merge_partials(name: str) -> Column:
            safe_type = _addition_safe_type(types[name])
            preceding = F.col(f"_earlier_{name}").cast(safe_type)
            current = F.col(name).cast(safe_type)
            return (
                aggregates[name]
                .combine(preceding, current)
                .cast(types[name])
                .alias(name)
            )

        return joined_df.select(
            *[
                merge_partials(name) if name in types else name
                for name in partial_df.columns
            ]
        )

    def _slice(self) -> Column:
        """Return the slice id: the number of split points at or before a hot key's row, else 0."""
        if self._cuts is None:
            return F.lit(0)
        steps = F.lit(
            [1 << bit for bit in reversed(range(self._cuts.count.bit_length()))]
        )

        def binary_search_step(index: Column, step: Column) -> Column:
            is_at_or_after = self._point >= F.get(self._cuts.points, index + step - 1)
            return F.when(is_at_or_after, index + step).otherwise(index)

        is_hot_key = self._hash.isin(self._cuts.busy_hashes)
        return F.when(
            is_hot_key, F.aggregate(steps, F.lit(0), binary_search_step)
        ).otherwise(0)

    def _with_earlier_slices(
        self,
        partial_df: DataFrame,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        if self._cuts is None:
            return partial_df.withColumns(
                {f"_earlier_{name}": F.lit(None) for name in aggregates}
            )
        group_cols = [*self.key, SLICE]
        position = F.struct(*self.order)
        slice_aggregates_df = (
            rows.filter(self._hash.isin(self._cuts.busy_hashes))
            .groupBy(*group_cols)
            .agg(
                *[
                    agg.summarise(agg.value, position).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        window = Window.partitionBy(*self.key).orderBy(SLICE)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_df = slice_aggregates_df.select(
            *[F.col(name).alias(f"_of_{name}") for name in group_cols],
            *[
                agg.accumulate(F.col(name))
                .over(preceding_frame)
                .alias(f"_earlier_{name}")
                for name, agg in aggregates.items()
            ],
        )
        join_condition = reduce(
            and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group_cols]
        )
        # Safe to broadcast: one row per split point plus one per hot key, at most 2 * MAX_SLICES.
        return partial_df.join(F.broadcast(preceding_df), join_condition, "left")


def as_of_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    fact_order: tuple[str, str],
    version_order: tuple[str, str],
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Join each fact to its key's latest version at or before its time, as the struct `output_col`.

    Each order is a (timestamp, unique tiebreaker) pair. A version with a null timestamp is valid
    from the start. Facts and versions are unioned into one timeline to avoid a per-key cross join.
    """

    def to_events(
        rows: DataFrame, order: tuple[str, str], is_fact: bool, alias: str
    ) -> DataFrame:
        time_col, tiebreaker_col = order
        return rows.select(
            key,
            F.col(time_col).alias("_time"),
            F.lit(is_fact).alias("_is_fact"),
            F.col(tiebreaker_col).alias("_tie"),
            F.struct(*rows.drop(key).columns).alias(alias),
        )

    valid_versions_df = versions_df.filter(F.col(key).isNotNull())
    events_df = scratch.keep(
        to_events(facts_df, fact_order, True, "_fact").unionByName(
            to_events(valid_versions_df, version_order, False, "_version"),
            allowMissingColumns=True,
        )
    )
    timeline = Timeline(events_df, [key], ["_time", "_is_fact", "_tie"])
    filled_df = timeline.running(events_df, **{output_col: latest(F.col("_version"))})
    return filled_df.filter("_is_fact").select(key, "_fact.*", output_col)


def _find_split_points(points_df: DataFrame) -> _SplitPoints | None:
    """Return split points where one key fills a slice of the sorted sample, or None if none does."""
    num_slices = min(
        SLICES_PER_PARTITION * shuffle_partitions(points_df.sparkSession), MAX_SLICES
    )
    row_count = points_df.count()
    if row_count < SAMPLES_PER_SLICE:
        return None
    sample_df = points_df.sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
    )

    def is_split_point(point: Column, index: Column) -> Column:
        slice_start = F.get("sample", index - (SAMPLES_PER_SLICE - 1))
        return ((index + 1) % SAMPLES_PER_SLICE == 0) & (
            slice_start["_hash"] == point["_hash"]
        )

    # Collect the split points as JSON to avoid converting their values to Python types.
    points_json, hashes = (
        sample_df.agg(F.sort_array(F.collect_list("point")).alias("sample"))
        .select(F.filter("sample", is_split_point).alias("cuts"))
        .select(F.to_json("cuts", JSON_OPTIONS), "cuts._hash")
        .first()
    )
    split_points = F.from_json(
        F.lit(points_json), ArrayType(points_df.schema[0].dataType), JSON_OPTIONS
    )
    return (
        _SplitPoints(split_points, len(hashes), sorted(set(hashes))) if hashes else None
    )


def _addition_safe_type(data_type: DataType) -> DataType:
    """Reserve one digit of decimal precision for the carry, so Spark does not reduce the scale."""
    if isinstance(data_type, DecimalType):
        return DecimalType(min(data_type.precision, 37), data_type.scale)
    return data_type
