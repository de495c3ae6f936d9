"""Exact substring deduplication using a sparse suffix array, keeping the first occurrence.

Sorting one suffix per byte would shuffle a hundred times the corpus size, so two lossless
reductions are applied first:

- A window's *anchor* (minimizer) is its lowest-hash substring of one third the window length.
  Identical windows have their anchor at the same offset, so only suffixes starting at an anchor
  need sorting (Grabowski and Raniszewski, 2015). Each suffix represents all windows with that
  anchor and carries the bytes that precede the anchor in those windows.
- Suffixes whose anchor is unique in the corpus cannot be part of a match and are dropped.

The remaining suffixes are sorted by `string_sort`. Hashes are only used to select candidates: every
match is verified on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.arrays import (
    binary_array,
    sizes_to_bounds,
    byte_rows,
    flatten_bytes,
    interval_mask,
    merge_intervals,
    run_bounds,
    duplicate_mask,
    substrings,
)
from sparkledger.llm.common.frames import Workspace
from sparkledger.llm.common.hashing import RollingHash
from sparkledger.llm.common.sizing import scaled_shuffle_partitions
from sparkledger.llm.dedup.addresses import (
    SPANS_SCHEMA,
    AddressedCorpus,
    TextBlock,
    Spans,
    pack_by_page,
)
from sparkledger.llm.dedup.fingerprints import find_duplicate_positions
from sparkledger.llm.dedup.string_sort import (
    RUN_ROWS,
    common_prefix_lengths,
    map_sorted_partitions,
)
from sparkledger.operators.lookups import lookup

# Sort key that decides which occurrence is first. `tie` orders different texts with the same id.
_ORDER_COLUMNS = ("id", "tie", "address")
_WINDOW_RUNS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*_ORDER_COLUMNS, "size", "lead", "anchor")]
    + [("bytes", pa.binary())]
)
_WINDOW_RUNS_DDL = (
    ", ".join(f"{name} bigint" for name in _WINDOW_RUNS_SCHEMA.names[:-1])
    + ", bytes binary"
)
_INTERVALS_DDL = "page bigint, starts binary, ends binary"
_WINDOW_BATCH_SIZE = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs earlier in the corpus.

    An occurrence is earlier if its document has a smaller integer id, or if it starts at a lower
    offset in the same document. Matches never span documents, may overlap, and are evaluated
    against the original input.

    Returns one row per input row with the id, `n_bytes`, `n_removed`, `removed` (maximal half-open
    byte intervals) and `kept`, which is binary because a removal may split a multi-byte character.

    Null texts are treated as empty, and long texts are not truncated. Null ids sort last. Rows with
    the same id are ordered by text hash, and among identical rows one is treated as the first. Only
    the id and text columns are read, and empty input returns no rows.

    A skewed anchor with more than `run_rows` suffixes would overload one sort partition. Its windows
    are compared individually instead, which is still exact and spreads the work across all tasks.
    """
    if length < 2:
        raise ValueError("a repeated string needs at least two bytes")
    spark = docs.sparkSession
    workspace = Workspace(spark)
    processor = _WindowProcessor(length)
    corpus = AddressedCorpus(docs, id_col, text_col, workspace)
    with Workspace(spark) as scratch, scaled_shuffle_partitions(
        spark, corpus.total_bytes
    ):
        anchors = scratch.keep(
            find_duplicate_positions(corpus, processor.fingerprints, processor.gram)
        )
        window_runs = scratch.keep(
            corpus.revisit(anchors, processor.stretches, _WINDOW_RUNS_DDL)
        )
        candidates = window_runs.filter(F.col("bytes").isNotNull())
        anchor_counts = candidates.groupBy("anchor").count()
        skewed_anchors = scratch.keep(
            anchor_counts.filter(F.col("count") > run_rows).select("anchor")
        )

        suffixes = lookup(candidates, skewed_anchors, "anchor", how="left_anti").select(
            F.substring("bytes", F.col("lead") + 1, length).alias("key"),
            F.substring("bytes", 1, F.col("lead")).alias("before"),
            *_ORDER_COLUMNS,
        )
        suffix_intervals = map_sorted_partitions(
            suffixes, processor.gram, processor.repeats, _INTERVALS_DDL, run_rows
        )
        skewed_matches = _find_duplicate_windows(
            lookup(candidates, skewed_anchors, "anchor", how="left_semi"), length
        )
        local_matches = window_runs.filter(F.col("bytes").isNull()).select(
            "address", "size"
        )
        direct_intervals = local_matches.union(skewed_matches).mapInArrow(
            _as_intervals, _INTERVALS_DDL
        )
        intervals = workspace.keep(suffix_intervals.union(direct_intervals))
    counts_ddl = f"id {corpus.id_type}, n_bytes bigint, n_removed bigint"
    result = corpus.revisit(
        intervals,
        _remove_intervals,
        f"{counts_ddl}, removed {SPANS_SCHEMA}, kept binary",
    )
    return result.withColumnRenamed("id", id_col)


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows in a text that share an anchor, as offsets into the flat buffer."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    anchor_hash: np.ndarray

    def select(self, indexer: np.ndarray) -> _WindowRuns:
        return self._make(column[indexer] for column in self)


class _WindowProcessor:
    """Executor-side operations on windows of `length` bytes with anchors of `gram` bytes."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.gram = max(length // 3, 1)
        self._hash = RollingHash()

    def fingerprints(
        self, texts: pa.Array, addresses: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        data, bounds = flatten_bytes(texts)
        for runs in self._anchored(data, bounds):
            anchor_addresses = addresses[runs.row] + runs.anchor - bounds[runs.row]
            hashes = runs.anchor_hash
            yield pa.record_batch(
                {"route": hashes, "mark": hashes, "address": anchor_addresses}
            )

    def stretches(self, block: TextBlock, anchors: pa.Table) -> pa.Table:
        """Return the window runs of duplicate anchors, with `lead` as the anchor's offset in the run.

        A run identical to an earlier one in the same batch is already known to be a duplicate, so
        it is emitted with null `bytes`.
        """
        data, bounds = flatten_bytes(block.texts)
        rows, offsets = block.locate(block.own(anchors["places"]))
        anchor_mask = np.zeros(len(data), bool)
        anchor_mask[bounds[rows] + offsets] = True
        ids, tiebreakers = _get_precedence_keys(block)

        tables = [_WINDOW_RUNS_SCHEMA.empty_table()]
        for runs in self._anchored(data, bounds):
            runs = runs.select(anchor_mask[runs.anchor])
            runs = runs.select(np.lexsort((tiebreakers[runs.row], ids[runs.row])))
            content = substrings(data, runs.start, runs.end)
            sizes = runs.end - runs.start
            addresses = block.addresses[runs.row] + runs.start - bounds[runs.row]
            is_duplicate = duplicate_mask(content)
            order_columns = ids[runs.row], tiebreakers[runs.row], addresses
            anchor_columns = runs.anchor - runs.start, runs.anchor_hash.view(np.int64)
            run_table = pa.table(
                [*order_columns, sizes, *anchor_columns, content],
                _WINDOW_RUNS_SCHEMA.names,
            )
            tables.append(run_table.filter(~is_duplicate))
            starts, ends = merge_intervals(
                addresses[is_duplicate], (addresses + sizes)[is_duplicate]
            )
            tables.append(pa.table({"address": starts, "size": ends - starts}))
        return pa.concat_tables(tables, promote_options="default").combine_chunks()

    def repeats(self, suffixes: pa.Table) -> pa.Table:
        """Return the intervals covered by duplicate windows in one partition of the suffix array.

        Two windows starting `lead` bytes before their anchors are equal if those bytes match and
        their suffixes have a longest common prefix (LCP) of at least `length - lead` bytes.
        """
        data, bounds = flatten_bytes(suffixes["before"])
        context_len = self.length - self.gram
        reversed_context = np.ascontiguousarray(
            byte_rows(data, bounds[1:] - context_len, context_len)[:, ::-1]
        )
        left_order = np.argsort(reversed_context.view(f"S{context_len}").ravel())
        left_lcps = common_prefix_lengths(reversed_context[left_order])
        right_lcps = suffixes["shared"].to_numpy()

        corpus_order = np.lexsort(
            [suffixes[name].to_numpy() for name in reversed(_ORDER_COLUMNS)]
        )
        left_rank = np.argsort(left_order)[corpus_order]
        max_lead = np.diff(bounds)[corpus_order]
        min_lead = self.length - suffixes["size"].to_numpy()[corpus_order]
        max_dup_lead = np.full(len(max_lead), -1)
        min_dup_lead = np.full(len(max_lead), context_len)
        for lead in range(context_len + 1):
            candidates = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
            right_group = np.cumsum(right_lcps < self.length - lead)[
                corpus_order[candidates]
            ]
            left_group = np.cumsum(left_lcps < lead)[left_rank[candidates]]
            duplicates = candidates[
                duplicate_mask(right_group * (len(max_lead) + 1) + left_group)
            ]
            max_dup_lead[duplicates], min_dup_lead[duplicates] = lead, np.minimum(
                min_dup_lead[duplicates], lead
            )

        # Every window of a suffix contains its anchor, so their union is a single interval.
        anchors = suffixes["address"].to_numpy()[corpus_order] + max_lead
        matched = max_dup_lead >= 0
        return _pack_intervals(
            (anchors - max_dup_lead)[matched],
            (anchors - min_dup_lead)[matched] + self.length,
        )

    def _anchored(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[_WindowRuns]:
        """Yield batches of runs that cover every window of every text exactly once."""
        text_limits = np.union1d(bounds, bounds - self.length + 1)
        for offset in range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE):
            chunk = data[offset : offset + _WINDOW_BATCH_SIZE + self.length - 1]
            hashes = self._hash.sliding(chunk, self.gram)
            anchors = _sliding_argmin(hashes, self.length - self.gram + 1)
            in_chunk = slice(
                *np.searchsorted(text_limits, [offset, offset + len(anchors)])
            )
            splits = np.sort(
                np.concatenate([run_bounds(anchors), text_limits[in_chunk] - offset])
            )
            splits = splits[run_bounds(splits)[:-1]]
            start = offset + splits[:-1]
            end = offset + splits[1:] + self.length - 1
            row = np.searchsorted(bounds, start, side="right") - 1
            anchor = anchors[splits[:-1]]
            runs = _WindowRuns(row, start, end, offset + anchor, hashes[anchor])
            yield runs.select(end <= bounds[row + 1])


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, by upper 32 bits."""
    minima = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _get_precedence_keys(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's `id` and `tie` sort keys. Null ids sort after even the maximum int64 id."""
    ids = block.ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(text.as_buffer()) >> 2 for text in block.texts]
    )
    return ids, hashes + (
        block.ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64) << 62
    )


def _find_duplicate_windows(window_runs: DataFrame, length: int) -> DataFrame:
    """Return the `address` and `size` of each duplicate window, excluding first occurrences."""
    offsets = F.explode(F.sequence(F.lit(0), F.col("size") - length))
    offset = F.col("skip")
    windows = window_runs.withColumn("skip", offsets).select(
        F.substring("bytes", offset + 1, length).alias("window"),
        F.struct("id", "tie", (F.col("address") + offset).alias("address")).alias(
            "place"
        ),
    )
    window_stats = windows.groupBy("window").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    joined = lookup(
        windows,
        window_stats.filter(F.col("n") > 1).hint("merge"),
        "window",
        how="inner",
    )
    duplicates = joined.filter(F.col("place") > F.col("first"))
    return duplicates.select(
        "place.address", F.lit(length).cast("bigint").alias("size")
    )


def _pack_intervals(starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    starts, ends = merge_intervals(starts, ends)
    return pack_by_page(starts=starts, ends=ends)


def _as_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = batch["address"].to_numpy()
        yield from _pack_intervals(
            starts, starts + batch["size"].to_numpy()
        ).to_batches()


def _remove_intervals(block: TextBlock, intervals: pa.Table) -> pa.Table:
    data, bounds = flatten_bytes(block.texts)
    spans = Spans(block, block.own(intervals["starts"]), block.own(intervals["ends"]))
    text_offsets = bounds[spans.rows]
    removed_counts = spans.total_per_text()
    removed_mask = interval_mask(
        text_offsets + spans.starts, text_offsets + spans.ends, len(data)
    )
    return pa.table(
        {
            "id": block.ids,
            "n_bytes": np.diff(bounds),
            "n_removed": removed_counts,
            "removed": spans.per_text(),
            "kept": binary_array(
                data[~removed_mask], bounds - sizes_to_bounds(removed_counts)
            ),
        }
    )
