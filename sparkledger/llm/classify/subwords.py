"""Featurize texts as bags of hashed character n-grams, so similarly spelled words share features."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sparkledger.llm.common.arrays import sizes_to_bounds, parent_indices, text_slices

_POSITION_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramBags(NamedTuple):
    """Each text's distinct `buckets` and their relative frequencies (`shares`), with offsets in `bounds`."""

    buckets: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Extracts n-grams of `shortest` to `longest` characters from lowercased words and their boundaries.

    Words consist of letters, marks and the characters in `also_in_words`. Every bag also counts
    `padding` dummy n-grams, so that one spurious match cannot dominate a very short text.
    """

    shortest: int
    longest: int
    bucket_bits: int = 18
    also_in_words: str = ""
    padding: int = 1

    @property
    def size(self) -> int:
        return 1 << self.bucket_bits

    def average(self, texts: pa.Array, embedding_table: np.ndarray) -> np.ndarray:
        """Return the mean n-gram embedding of each full text."""
        code_points, bounds = self._characters(texts)
        sums = np.zeros((len(texts), embedding_table.shape[1]))
        counts = np.full(len(texts), self.padding)
        for first_row, batch_bounds, buckets in self._buckets(code_points, bounds):
            rows = slice(first_row, first_row + len(batch_bounds) - 1)
            position_sums = sum(
                embedding_table.take(bucket_row, axis=0) for bucket_row in buckets
            )
            sums[rows] += np.add.reduceat(
                position_sums, batch_bounds[:-1], dtype=np.float64
            )
            counts[rows] += np.add.reduceat(
                (buckets > 0).sum(axis=0, dtype=np.int32), batch_bounds[:-1]
            )
        return sums / counts[:, None]

    def bags(self, texts: pa.Array) -> NgramBags:
        batches = [self._bags(texts[rows]) for rows in text_slices(texts)]
        buckets, frequencies, sizes = map(np.concatenate, zip(*batches))
        return NgramBags(buckets, frequencies, sizes_to_bounds(sizes))

    def _bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        packed_keys = [
            ((first_row + parent_indices(batch_bounds) << self.bucket_bits) + buckets)[
                buckets > 0
            ]
            for first_row, batch_bounds, buckets in self._buckets(
                *self._characters(texts)
            )
        ]
        packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        text_indices = packed_keys >> self.bucket_bits
        frequencies = (
            counts
            / (np.bincount(text_indices, counts, len(texts)) + self.padding)[
                text_indices
            ]
        )
        sizes = np.bincount(text_indices, minlength=len(texts))
        return (
            (packed_keys % self.size).astype(np.int32),
            frequencies.astype(np.float32),
            sizes,
        )

    def _characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return lowercased code points and text offsets. 0 precedes each text and replaces non-word characters."""
        strings = texts.fill_null("").to_pylist()
        joined = " ".join(["", *strings, " " * self.longest])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        code_point_counts = np.bincount(code_points)
        lowercase_table = np.zeros(len(code_point_counts), np.uint32)
        for character in map(chr, np.flatnonzero(code_point_counts)):
            if (
                unicodedata.category(character)[0] in "LM"
                or character in self.also_in_words
            ):
                lowercase_table[ord(character)] = ord(character.lower()[0])
        return lowercase_table.take(code_points), sizes_to_bounds(
            [len(string) + 1 for string in strings]
        )

    def _buckets(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each batch of positions, yield the first text's index, the text offsets within the batch,
        and one row of hash buckets per n-gram size. Bucket 0 means no n-gram."""
        for start in range(0, bounds[-1], _POSITION_BATCH_SIZE):
            batch_size = min(_POSITION_BATCH_SIZE, bounds[-1] - start)
            shifted = [
                code_points[start + offset : start + offset + batch_size]
                for offset in range(self.longest)
            ]
            hashes = np.ones(batch_size, np.uint32)
            within_word = shifted[0] > 0
            bucket_rows = []
            for ngram_size, last in enumerate(shifted, start=1):
                hashes = (hashes ^ hashes >> 15) + last
                hashes *= _HASH_MULTIPLIER
                if ngram_size == 2:
                    within_word |= last > 0
                elif ngram_size > 2:
                    within_word &= shifted[ngram_size - 2] > 0
                if ngram_size >= self.shortest:
                    bucket_rows.append((hashes >> 32 - self.bucket_bits) * within_word)
            first, last = (
                np.searchsorted(bounds, [start, start + batch_size - 1], side="right")
                - 1
            )
            yield first, np.clip(
                bounds[first : last + 2] - start, 0, batch_size
            ), np.stack(bucket_rows)
