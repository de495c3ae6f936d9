"""Shingling and MinHash signatures, using one-permutation hashing with optimal densification."""

from __future__ import annotations

import itertools
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sparkledger.llm.common.arrays import sizes_to_bounds, parent_indices, concat_ranges
from sparkledger.llm.common.hashing import BASE, RollingHash, mix64
from sparkledger.llm.common.words import WordOffsets

_BIN_BITS = 8
BINS = 1 << _BIN_BITS

# A sketch stores two bits per bin, as two bit planes of this many 64-bit words.
PLANE_WORDS = BINS // 64

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 16


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, and their offsets.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and a
    text with no words yields none.
    """
    words = WordOffsets(texts, lower_ascii=True)
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    bounds = sizes_to_bounds(counts)
    ends = starts + np.repeat(widths, counts)
    hashes = mix64(RollingHash().between(words.hashes(), starts, ends))
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return hashes[is_first[:-1]], sizes_to_bounds(is_first[:-1])[bounds]


def compute_signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of `BINS` values for each sorted set.

    Two sets match in a bin with probability equal to their Jaccard similarity. The hash itself is
    the permutation: its top bits select a bin, which keeps its minimum hash. Each empty bin follows
    its own random probe sequence, shared by all sets, and copies the first non-empty bin it finds
    (Shrivastava, 2017).
    """
    flat_indices = parent_indices(bounds) * BINS + (hashes >> 64 - _BIN_BITS).view(
        np.int64
    )
    is_bin_min = np.diff(flat_indices, prepend=-1) != 0
    min_hashes = np.full((len(bounds) - 1) * BINS, _EMPTY_BIN)
    min_hashes[flat_indices[is_bin_min]] = hashes[is_bin_min]

    signatures = min_hashes.copy()
    has_value = min_hashes != _EMPTY_BIN
    pending = np.flatnonzero(~has_value & np.repeat(np.diff(bounds) > 0, BINS))
    for attempt in itertools.count():
        if not len(pending):
            return signatures.reshape(-1, BINS)
        bin_indices = pending % BINS
        probes = (pending - bin_indices)[:, None] + _get_probe_bins(attempt)[
            bin_indices
        ]
        source_indices = probes[
            np.arange(len(probes)), has_value[probes].argmax(axis=1)
        ]
        signatures[pending] = min_hashes[source_indices]
        pending = pending[~has_value[source_indices]]


def compute_band_buckets(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each LSH band of `band_rows` consecutive bins, salted so bands do not share buckets."""
    bands = BINS // band_rows
    salted = mix64(signatures + np.arange(1, BINS + 1, dtype=np.uint64) * BASE)
    return (
        salted[:, : bands * band_rows]
        .reshape(-1, bands, band_rows)
        .sum(axis=2)
        .view(np.int64)
    )


def compute_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack each bin's lowest two bits into two bit planes (b-bit MinHash; Li and König, 2010)."""
    planes = np.hstack([signatures & 1 > 0, signatures & 2 > 0])
    return np.packbits(planes, axis=1).view(np.int64)


def _get_probe_bins(attempt: int) -> np.ndarray:
    """Return each bin's batch of probe targets for the given densification attempt."""
    count = BINS * _PROBE_BATCH_SIZE
    seeds = np.arange(attempt * count, (attempt + 1) * count, dtype=np.uint64)
    return (mix64(seeds * BASE) >> 64 - _BIN_BITS).view(np.int64).reshape(BINS, -1)
