"""Word tokenisation on ASCII whitespace: spaces, tabs, line breaks and form feeds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sparkledger.llm.common.arrays import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    interval_mask,
    concat_ranges,
)
from sparkledger.llm.common.hashing import BASE, SECOND_BASE, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordOffsets:
    """Word offsets for a batch of texts, as `starts` and `ends` in their concatenated UTF-8 `data`.

    Text i contains `counts[i]` words, at indices `bounds[i]:bounds[i + 1]`.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False
    ) -> None:
        data, offsets = flatten_bytes(texts)
        self.data = (
            data | (data - ord("A") < 26).view(np.uint8) << 5 if lower_ascii else data
        )
        self._inside = (data != 0x20) & (data - 0x09 > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash each word in full, processing it in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return mix64(chunks * SECOND_BASE + bytes_left.view(np.uint64) * BASE)

        sizes = self.ends - self.starts
        hashes = hash_chunks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_chunks)
        np.add.at(
            hashes,
            indices,
            hash_chunks(self.starts[indices] + offsets, sizes[indices] - offsets),
        )
        return hashes

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by `mask` with single spaces, giving one binary value per text."""
        starts = self.starts[mask]
        ends = self.ends[mask]
        bounds = sizes_to_bounds(mask)[self.bounds]
        needs_space = np.ones(len(starts) + 1, bool)
        needs_space[bounds] = False
        # Include the separator after every word except a text's last, and normalise it to a space.
        ends = ends + needs_space[1:]
        data = np.where(self._inside, self.data, np.uint8(0x20))
        byte_mask = interval_mask(starts, ends, len(data))
        return binary_array(data[byte_mask], sizes_to_bounds(ends - starts)[bounds])
