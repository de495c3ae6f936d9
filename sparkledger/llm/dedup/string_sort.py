"""Distributed merge sort for byte strings that tracks longest common prefix (LCP) lengths.

Each task sorts its strings into runs, splits the runs at sampled range boundaries and front-codes
the segments. Spark shuffles the segments by key range, and an LCP-aware loser tree merges them
without comparing prefixes already known to be equal (Bingmann, Sanders and Schimek, 2020).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.arrays import (
    sizes_to_bounds,
    byte_rows,
    flatten_bytes,
    rebatch,
    list_array,
    run_bounds,
    struct_array,
    substrings,
)
from sparkledger.llm.common.sizing import group_round_robin
from sparkledger.session import fixed_partitions

# Number of strings a task sorts or merges at a time.
RUN_ROWS = 100_000

# Approximate shuffle size of a short string, including its payload columns.
_ENTRY_BYTES = 128

# Range boundaries are chosen from a sample of 32 strings per range and broadcast. If more than
# MAX_RANGES partitions are needed, each range is subdivided into hash buckets.
MAX_RANGES = 4096
_SAMPLES_PER_RANGE = 32


def map_sorted_partitions(
    df: DataFrame,
    prefix_len: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    run_rows: int = RUN_ROWS,
    max_ranges: int = MAX_RANGES,
) -> DataFrame:
    """Sort rows by their short binary `key` and apply `func` to each sorted partition.

    Keys must have at least `prefix_len` bytes, and keys sharing that prefix go to the same
    partition. Instead of `key`, `func` receives `size` (the key's length) and `shared` (its LCP
    length with the previous key).
    """
    spark, row_count = df.sparkSession, df.count()
    num_partitions = max(math.ceil(row_count / run_rows), fixed_partitions(spark))
    num_ranges = min(num_partitions, max_ranges)
    num_buckets = math.ceil(num_partitions / num_ranges)
    boundaries = spark.sparkContext.broadcast(
        _sample_range_boundaries(df, prefix_len, row_count, num_ranges)
    )

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, run_rows):
            range_ids = np.searchsorted(
                boundaries.value, _extract_prefixes(table["key"], prefix_len)
            )
            partition_ids = (range_ids * num_buckets + table["lane"].to_numpy()).astype(
                np.int32
            )
            yield _front_encode(
                table.drop_columns("lane").append_column("part", [partition_ids])
            )

    def merge_partition(segments: pa.Table) -> pa.Table:
        entries = pa.Table.from_struct_array(pc.list_flatten(segments["run"]))
        bounds = sizes_to_bounds(pc.list_value_length(segments["run"]).to_numpy())
        run_lcps = entries["shared"].to_numpy()
        tails = entries["tail"]
        order, merged_lcps = merge_runs(
            run_lcps.tolist(), tails.to_numpy().tolist(), bounds.tolist()
        )
        with_sizes = entries.append_column(
            "size", [run_lcps + pc.binary_length(tails).to_numpy()]
        )
        merged = with_sizes.drop_columns(["shared", "tail"]).take(np.array(order))
        return func(merged.append_column("shared", [np.array(merged_lcps)]))

    payload_ddl = "".join(f", {name}: {dtype}" for name, dtype in df.drop("key").dtypes)
    bucketed = df.withColumn(
        "lane",
        F.pmod(F.xxhash64(F.substring("key", 1, prefix_len)), F.lit(num_buckets)),
    )
    run_ddl = f"array<struct<shared: int, tail: binary{payload_ddl}>>"
    runs = bucketed.mapInArrow(build_runs, f"part int, run {run_ddl}")
    by_partition = group_round_robin(
        runs, "part", num_ranges * num_buckets, row_count * _ENTRY_BYTES
    )
    return by_partition.applyInArrow(merge_partition, schema)


def merge_runs(
    run_lcps: Sequence[int], tails: Sequence[bytes], bounds: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge non-empty, sorted, front-coded runs and return the sort order and its LCP lengths.

    String i is the first `run_lcps[i]` bytes of the previous string in its run, plus `tails[i]`.

    Each node of the loser tree stores the run that lost there, and `head_lcps` stores the LCP
    length of that run's head and the string it lost to. Along the path of the last emitted string,
    all of these are relative to that string. The head with the longer LCP is therefore the smaller,
    and bytes are only compared on a tie, starting after the common prefix.
    """
    num_runs = len(bounds) - 1
    cursors = list(bounds[:-1])
    heads = [tails[cursor] for cursor in cursors]
    head_lcps = [0] * num_runs

    def break_tie(left: int, right: int) -> tuple[int, int]:
        offset = head_lcps[left]
        left_rest = heads[left][offset:]
        right_rest = heads[right][offset:]
        rest_lcp = min(len(left_rest), len(right_rest))
        if left_rest != right_rest:
            diff_bits = int.from_bytes(left_rest[:rest_lcp]) ^ int.from_bytes(
                right_rest[:rest_lcp]
            )
            rest_lcp -= (diff_bits.bit_length() + 7) >> 3
            if right_rest[rest_lcp : rest_lcp + 1] < left_rest[rest_lcp : rest_lcp + 1]:
                left, right = right, left
        head_lcps[right] = offset + rest_lcp
        return left, right

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = break_tie(
            winners[2 * node], winners[2 * node + 1]
        )

    winner, order, merged_lcps = winners[1], [], []
    for _ in tails:
        order.append(cursors[winner])
        merged_lcps.append(head_lcps[winner])
        cursors[winner] = cursor = cursors[winner] + 1
        if cursor < bounds[winner + 1]:
            head_lcps[winner] = lcp = run_lcps[cursor]
            heads[winner] = heads[winner][:lcp] + tails[cursor]
        else:
            head_lcps[winner] = lcp = -1
        node = (winner + num_runs) >> 1
        while node:
            loser = losers[node]
            if head_lcps[loser] > lcp:
                winner, losers[node], lcp = loser, winner, head_lcps[loser]
            elif head_lcps[loser] == lcp >= 0:
                winner, losers[node] = break_tie(winner, loser)
            node >>= 1
    return order, merged_lcps


def common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row of a byte matrix with the previous row."""
    mismatches = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _sample_range_boundaries(
    df: DataFrame, prefix_len: int, row_count: int, num_ranges: int
) -> np.ndarray:
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(row_count, 1))
    sampled = df.select(F.substring("key", 1, prefix_len).alias("key")).sample(
        fraction, seed=0
    )
    sample = np.sort(
        np.array([bytes(row.key) for row in sampled.collect()], f"S{prefix_len}")
    )
    return (
        sample[np.arange(1, num_ranges) * len(sample) // num_ranges]
        if len(sample)
        else sample
    )


def _extract_prefixes(keys: pa.ChunkedArray, prefix_len: int) -> np.ndarray:
    data, bounds = flatten_bytes(keys)
    return byte_rows(data, bounds[:-1], prefix_len).view(f"S{prefix_len}").ravel()


def _front_encode(table: pa.Table) -> pa.RecordBatch:
    """Return one row per `part`, containing its strings as a sorted, front-coded run."""
    table = table.sort_by([("part", "ascending"), ("key", "ascending")])
    partition_ids = table["part"].to_numpy()
    partition_bounds, (data, bounds) = run_bounds(partition_ids), flatten_bytes(
        table["key"]
    )
    sizes = np.diff(bounds)
    lcps = common_prefix_lengths(byte_rows(data, bounds[:-1], int(sizes.max())))
    lcps = np.minimum(lcps, np.minimum(sizes, np.roll(sizes, 1)))
    lcps[partition_bounds[:-1]] = 0
    payload = table.drop_columns(["part", "key"])
    entries = struct_array(
        shared=lcps.astype(np.int32),
        tail=substrings(data, bounds[:-1] + lcps, bounds[1:]),
        **{name: payload[name].combine_chunks() for name in payload.column_names},
    )
    return pa.record_batch(
        {
            "part": partition_ids[partition_bounds[:-1]],
            "run": list_array(entries, partition_bounds),
        }
    )
