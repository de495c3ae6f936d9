"""Pagination of an ordered table without a global sort.

Uses range-based selection (after Floyd and Rivest, 1975). A sorted sample provides candidate range
bounds around the page. One scan counts the exact number of rows before each bound, and only the
rows between the two closest bounds are retained. Each pass keeps about 1/200 of its input and needs
no shuffle. Only the remaining rows, the page and a few neighbours, are sorted.

The sample only affects how fast the range converges. Any bounds produce the same page.

Page numbers shift when rows are inserted or deleted. To paginate a changing table, use keyset
pagination: call `encode_cursor` on a page, then request the first page of `filter_after_cursor`.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.operators.ordering import number_rows
from sparkledger.storage.formats import JSON_OPTIONS
from sparkledger.storage.scratch import Scratch

# Target number of keys sampled per pass. At most twice as many are collected to the driver.
SAMPLE_ROWS = 4096

# Stop narrowing the range once at most this many rows remain outside the page.
SPARE_ROWS = 1000

# Positions of candidate bounds, in standard deviations of the sample around each end of the page.
_DEVIATIONS = [half_steps / 2 for half_steps in range(-7, 8)]

# Keys are serialized as JSON to avoid converting them to Python types.
_KEY_OPTIONS = JSON_OPTIONS | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


class SortKey(NamedTuple):
    """A column to sort by. By default, nulls come last in either direction."""

    name: str
    descending: bool = False
    nulls_first: bool = False

    @classmethod
    def parse(cls, spec: str) -> SortKey:
        """From a term like `account_holder`, `balance:desc` or `balance:asc:nulls_first`."""
        name, *options = spec.split(":")
        direction = options.pop(0) if options[:1] in (["asc"], ["desc"]) else "asc"
        if options not in ([], ["nulls_first"], ["nulls_last"]):
            raise ValueError(
                f"{spec!r} is not column[:asc|:desc][:nulls_first|:nulls_last]"
            )
        return cls(name, direction == "desc", options == ["nulls_first"])

    def reversed(self) -> SortKey:
        return SortKey(self.name, not self.descending, not self.nulls_first)

    def ordering(self) -> Column:
        column = F.col(self.name)
        if self.descending:
            return (
                column.desc_nulls_first()
                if self.nulls_first
                else column.desc_nulls_last()
            )
        return column.asc_nulls_first() if self.nulls_first else column.asc_nulls_last()


class Page(NamedTuple):
    """The sorted `rows` of one page, with row and page counts for the full result."""

    rows: DataFrame
    total_rows: int
    total_pages: int


def sort_page(
    df: DataFrame, sort_by: Sequence[str], page: int, size: int, scratch: Scratch
) -> Page:
    """Return the given zero-based page. Pages past the end are empty.

    `sort_by` holds specs for `SortKey.parse`. End it with a unique column, or tied rows may land on
    either side of a page boundary. `df` is scanned several times and must be deterministic.
    """
    if page < 0 or size < 1 or not sort_by:
        raise ValueError("pages count from 0, have at least one row, and need an order")
    keys = list(map(SortKey.parse, sort_by))
    total = df.count()
    offsets = range(total)[page * size : (page + 1) * size]
    rows = (
        _select_rows_at_offsets(df, keys, offsets, total, scratch)
        if offsets
        else df.limit(0)
    )
    return Page(rows, total, -(-total // size))


def encode_cursor(rows: DataFrame, sort_by: Sequence[str]) -> str | None:
    """Return a JSON cursor for the last row in sort order, or None if there are no rows."""
    columns, keys = _alias_sort_keys(list(map(SortKey.parse, sort_by)))
    last_row = (
        rows.select(columns)
        .orderBy(*[key.reversed().ordering() for key in keys])
        .limit(1)
    )
    cursor_df = last_row.withColumn("sort_by", F.lit(list(sort_by)))
    return next(iter(_collect_as_json(cursor_df)), None)


def filter_after_cursor(
    df: DataFrame, sort_by: Sequence[str], bookmark: str
) -> DataFrame:
    """Return the rows after the `bookmark` cursor, even if the cursor's row has been deleted.

    The filter is pushed down to the scan. Rows that tie with the cursor are skipped, so end
    `sort_by` with a unique column.
    """
    cursor = json.loads(bookmark)
    if not isinstance(cursor, dict) or cursor.get("sort_by") != list(sort_by):
        raise ValueError(
            f"{bookmark!r} is not a bookmark for the order {list(sort_by)}"
        )
    keys = [SortKey.parse(spec).reversed() for spec in sort_by]
    columns, _ = _alias_sort_keys(keys)
    last_key = F.from_json(F.lit(bookmark), df.select(columns).schema, _KEY_OPTIONS)
    return df.filter(_precedes(keys, last_key))


def _select_rows_at_offsets(
    rows: DataFrame,
    keys: Sequence[SortKey],
    offsets: range,
    count: int,
    scratch: Scratch,
) -> DataFrame:
    """Select the rows at zero-based `offsets` in sort order. `count` is the input row count."""
    while count > len(offsets) + SPARE_ROWS:
        bounds = _sample_range_bounds(rows, keys, offsets, count)
        in_range, range_offsets = _find_narrowest_range(
            rows, keys, bounds, offsets, count
        )
        if len(range_offsets) == count:
            break
        rows = scratch.keep(rows.filter(in_range))
        count = len(range_offsets)
        offsets = range(
            offsets.start - range_offsets.start, offsets.stop - range_offsets.start
        )

    columns, keys = _alias_sort_keys(keys)
    wrapped = rows.select(F.struct("*").alias("row"), *columns)
    numbered = number_rows(wrapped, [key.ordering() for key in keys], "number", scratch)
    page_rows = numbered.filter(
        F.col("number").between(offsets.start + 1, offsets.stop)
    )
    return page_rows.orderBy("number").select("row.*")


def _alias_sort_keys(keys: Sequence[SortKey]) -> tuple[list[Column], list[SortKey]]:
    """Return the key columns under collision-free aliases, and sort keys that use those aliases."""
    renamed = [key._replace(name=f"key{index}") for index, key in enumerate(keys)]
    return [F.col(key.name).alias(new.name) for key, new in zip(keys, renamed)], renamed


def _collect_as_json(small_df: DataFrame) -> list[str]:
    return [
        text
        for (text,) in small_df.select(F.to_json(F.struct("*"), _KEY_OPTIONS)).collect()
    ]


def _sample_range_bounds(
    rows: DataFrame, keys: Sequence[SortKey], offsets: range, count: int
) -> list[Column]:
    """Sample keys near both ends of `offsets` and return them as constant structs."""
    columns, keys = _alias_sort_keys(keys)
    keys_df = rows.select(columns)
    sample = keys_df.sample(min(SAMPLE_ROWS / count, 1.0), seed=0)
    json_keys = _collect_as_json(
        sample.orderBy(*[key.ordering() for key in keys]).limit(2 * SAMPLE_ROWS)
    )

    indices = set()
    for quantile in (offsets.start / count, offsets.stop / count):
        stddev = max(math.sqrt(len(json_keys) * quantile * (1 - quantile)), 2)
        indices |= {
            round(quantile * len(json_keys) + z_score * stddev)
            for z_score in _DEVIATIONS
        }
    return [
        F.from_json(F.lit(json_keys[index]), keys_df.schema, _KEY_OPTIONS)
        for index in sorted(indices)
        if 0 <= index < len(json_keys)
    ]


def _find_narrowest_range(
    rows: DataFrame,
    keys: Sequence[SortKey],
    bounds: Sequence[Column],
    offsets: range,
    count: int,
) -> tuple[Column, range]:
    """Return the predicate and row offsets of the narrowest key range that covers `offsets`."""
    counts_before = [F.count_if(_precedes(keys, bound)) for bound in bounds]
    predicates = [F.lit(True), F.lit(True)]
    low = 0
    high = count
    for bound, offset in zip(bounds, rows.select(*counts_before).first()):
        if low < offset <= offsets.start:
            low, predicates[0] = offset, _precedes(
                [key.reversed() for key in keys], bound, True
            )
        if offsets.stop <= offset < high:
            high, predicates[1] = offset, _precedes(keys, bound)
    return predicates[0] & predicates[1], range(low, high)


def _precedes(
    keys: Sequence[SortKey], bound: Column, inclusive: bool = False
) -> Column:
    """Match rows that sort before a constant `bound`. Folds to simple comparisons for pushdown."""
    predicate = F.lit(inclusive)
    for column, key in zip(*map(reversed, _alias_sort_keys(keys))):
        value = bound[key.name]
        by_value = column > value if key.descending else column < value
        null, non_null = (column, value) if key.nulls_first else (value, column)
        predicate = (
            by_value
            | (null.isNull() & non_null.isNotNull())
            | (column.eqNullSafe(value) & predicate)
        )
    return predicate
