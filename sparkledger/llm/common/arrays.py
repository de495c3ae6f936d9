"""NumPy and Arrow helpers for work inside a task.

Many lists are held as one flat array and `bounds`: list i is `flat[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# Texts are worked on in slices of about this size, so that temporary arrays stay in the CPU cache.
SLICE_BYTES = 1 << 18

_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def duplicate_mask(values: np.ndarray | pa.Array) -> np.ndarray:
    """Which values equal one further left. Dictionary codes rise exactly at the new ones."""
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`arange(start, start + size)` for each pair, one after another."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals, as ascending intervals that do not touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in one of the ascending, disjoint intervals."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) & 1 == 1, np.diff(edges))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of strings or binaries. Nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of each list as one binary value."""
    offsets = (bounds * flat.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def byte_rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A matrix of the `width` bytes from each start, with zeros beyond either end of `data`."""
    return sliding_window_view(np.pad(data, width), width)[starts + width]


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Short, possibly overlapping pieces of `data` as binary values."""
    sizes = ends - starts
    width = int(sizes.max(initial=1))
    wanted = np.arange(width, dtype=np.int32) < sizes.astype(np.int32)[:, None]
    return binary_array(byte_rows(data, starts, width)[wanted], sizes_to_bounds(sizes))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Stretches of rows with about `size` bytes. No text is ever cut."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    for low, high in pairwise(
        run_bounds(sizes_to_bounds(lengths)[:-1] // size).tolist()
    ):
        yield slice(low, high)


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches put together into tables of at least `rows` rows, but for the last."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting = []
            count = 0
            yield table
    if count:
        yield pa.Table.from_batches(waiting).combine_chunks()


def delta_encode(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Non-empty lists of mostly ascending integers as binaries: their gaps, seven bits a byte."""
    gaps = np.diff(flat, prepend=0)
    gaps[bounds[:-1]] = flat[bounds[:-1]]
    gaps = gaps.view(np.uint64)
    places = sizes_to_bounds(np.searchsorted(_VARINT_LIMITS, gaps, side="right") + 1)
    packed = np.empty(places[-1], np.uint8)
    at = places[:-1]
    while len(gaps):
        more = gaps > 127
        packed[at] = gaps.astype(np.uint8) & 127 | more.view(np.uint8) << 7
        longer = np.flatnonzero(more)
        gaps, at = gaps[longer] >> 7, at[longer] + 1
    return binary_array(packed, places[bounds])


def delta_decode(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """All integers of the lists that `pack_gaps` made, in order."""
    packed, byte_bounds = flatten_bytes(lists)
    places = np.concatenate([[0], np.flatnonzero(packed < 128) + 1])
    gaps = (packed[places[:-1]] & 127).astype(np.int64)
    longer = np.flatnonzero(np.diff(places) > 1)
    step = 1
    while len(longer):
        following = packed[places[longer] + step]
        gaps[longer] |= (following & 127).astype(np.int64) << 7 * step
        longer, step = longer[following > 127], step + 1
    sums = sizes_to_bounds(gaps)
    bounds = np.searchsorted(places, byte_bounds)
    return sums[1:] - np.repeat(sums[bounds[:-1]], np.diff(bounds))
