"""Assign a global integer address to every byte of a corpus, and map addresses back to texts.

A position in a text can then be shuffled as a single integer, regardless of the document ID type.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.arrays import (
    sizes_to_bounds,
    list_array,
    merge_intervals,
    delta_encode,
    run_bounds,
    struct_array,
    delta_decode,
)
from sparkledger.llm.common.frames import Workspace, to_utf8_bytes
from sparkledger.llm.common.sizing import estimate_num_partitions

# Matches are grouped by 1 MiB address page. A block holds the texts that start on the same page.
PAGE_BITS = 20
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_PARTITION_BITS = 40
# Address padding after each text, which separates texts and limits the row count per block.
_ADDRESS_GAP = 16


class TextBlock:
    """Consecutive texts within a task, with their `ids`, `texts` and start `addresses`."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("address")
        self.ids = rows["id"].combine_chunks()
        self.texts = rows["text"].combine_chunks()
        self.addresses = rows["address"].to_numpy()
        self._end = self.addresses[-1] + rows["size"][-1].as_py()

    def own(self, packed: pa.ChunkedArray) -> np.ndarray:
        """Decode a page's packed addresses and keep those in this block's range, end inclusive."""
        addresses = delta_decode(packed)
        return addresses[(addresses >= self.addresses[0]) & (addresses <= self._end)]

    def locate(self, addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index of each address and its byte offset within that row's text."""
        rows = np.searchsorted(self.addresses, addresses, side="right") - 1
        return rows, addresses - self.addresses[rows]


class Spans:
    """Merged address intervals, as a block's `rows` with text-relative `starts` and `ends`."""

    def __init__(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> None:
        starts, ends = merge_intervals(starts, ends)
        self.rows, self.starts = block.locate(starts)
        self.ends = self.starts + (ends - starts)
        self._bounds = np.searchsorted(self.rows, np.arange(len(block.addresses) + 1))

    def per_text(self) -> pa.Array:
        return list_array(struct_array(start=self.starts, end=self.ends), self._bounds)

    def total_per_text(self) -> np.ndarray:
        return np.diff(sizes_to_bounds(self.ends - self.starts)[self._bounds])


class AddressedCorpus:
    """A corpus as `rows` of `id`, binary `text`, `size` and `address`, plus its `total_bytes`.

    The rows are materialised once so that addresses are stable across task retries.
    """

    def __init__(
        self, docs: DataFrame, id_col: str, text_col: str, workspace: Workspace
    ) -> None:
        texts_df = docs.select(
            F.col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
        )
        sized_df = texts_df.withColumn("size", F.length("text").cast("bigint"))
        self.id_type = texts_df.schema["id"].dataType.simpleString()
        schema = f"id {self.id_type}, text binary, size bigint, address bigint"
        addressed_df = sized_df.mapInArrow(_with_addresses, schema)
        self.rows, total_bytes = workspace.keep_measured(addressed_df, F.sum("size"))
        self.total_bytes = total_bytes or 0

    def revisit(
        self,
        matches_df: DataFrame,
        func: Callable[[TextBlock, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and the matches from every `page` that the block overlaps."""

        def process_block(rows: pa.Table, matches: pa.Table) -> pa.Table:
            return func(TextBlock(rows), matches)

        def repartition_by(rows: DataFrame, key: str) -> DataFrame:
            return rows.repartition(
                estimate_num_partitions(rows.sparkSession, self.total_bytes), key
            )

        block = F.shiftright("address", PAGE_BITS).alias("block")
        last_page = F.shiftright(F.max(F.col("address") + F.col("size")), PAGE_BITS)
        extents_df = self.rows.groupBy(block).agg(last_page.alias("last"))
        pages_df = extents_df.select(
            "block", F.explode(F.sequence("block", "last")).alias("page")
        )
        joined_df = repartition_by(matches_df, "page").join(
            pages_df.hint("shuffle_hash"), "page"
        )
        blocks_df = self.rows.select(
            *[F.col(name).alias(name) for name in self.rows.columns], block
        )
        text_groups, match_groups = (
            repartition_by(df, "block").groupBy("block")
            for df in (blocks_df, joined_df)
        )
        return text_groups.cogroup(match_groups).applyInArrow(process_block, schema)


def pack_by_page(**addresses: np.ndarray) -> pa.Table:
    """Delta-encode address columns for `revisit`, grouped by the page of the first column.

    The first column must be sorted in ascending order.
    """
    pages = next(iter(addresses.values())) >> PAGE_BITS
    bounds = run_bounds(pages)
    packed = {name: delta_encode(values, bounds) for name, values in addresses.items()}
    return pa.table({"page": pages[bounds[:-1]], **packed})


def _with_addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_address = TaskContext.get().partitionId() << _PARTITION_BITS
    for batch in batches:
        addresses = next_address + sizes_to_bounds(
            batch["size"].to_numpy() + _ADDRESS_GAP
        )
        next_address = addresses[-1]
        yield batch.append_column("address", pa.array(addresses[:-1]))
