"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sparkledger.llm.common.arrays import sizes_to_bounds, concat_ranges
from sparkledger.llm.common.words import WordOffsets

# Size of each encoder's word cache: 64 MB of hash slots and another 64 MB of token ids.
CACHE_SLOTS = 1 << 22
MAX_CACHED_IDS = 1 << 24

_SLOT_DTYPE = np.dtype([("hash", np.uint64), ("start", np.int32), ("count", np.int32)])
_WORDS_PER_CALL = 64
_SEPARATOR = "~"
_PROBE_TEXT = " Words,  spaces\tand\n\nline breaks:\r\nit's 12 3 \x0b\x0c o ̈o 字 . "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Encodes whole texts without adding special tokens, given a tokenizer's JSON definition.

    Nearly all words in a corpus are repeats. If a probe text shows that the tokenizer discards
    whitespace, texts are encoded word by word and each word's ids are cached under a 64-bit hash.
    """

    def __init__(
        self, definition: str, slots: int = CACHE_SLOTS, ids: int = MAX_CACHED_IDS
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slots = np.zeros(slots, _SLOT_DTYPE)
        self._ids = np.empty(ids, np.uint32)
        self._used = 0
        self._separator = self._each([_SEPARATOR])[0]
        ignores_whitespace = np.array_equal(
            self._each([_PROBE_TEXT])[0], self._each(_PROBE_TEXT.split())[0]
        )
        self._by_word = ignores_whitespace and len(self._separator) == 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts yield no tokens."""
        if not self._by_word:
            return self._each(texts.fill_null("").to_pylist())
        if self._used > len(self._ids) * 7 // 8:
            self._slots[:], self._used = 0, 0
        words = WordOffsets(texts)
        hashes = words.hashes()
        entries = self._slots.take(self._slot_of(hashes))
        miss_idx = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse_idx = np.unique(
            hashes[miss_idx], return_index=True, return_inverse=True
        )
        data = words.data.tobytes()
        new_word_idx = miss_idx[first_idx]
        spans = zip(
            words.starts[new_word_idx].tolist(), words.ends[new_word_idx].tolist()
        )
        entries[miss_idx] = self._learn(
            new_hashes, [data[start:end].decode() for start, end in spans]
        )[inverse_idx]
        ids = self._ids[concat_ranges(entries["start"], entries["count"])]
        return ids, sizes_to_bounds(entries["count"])[words.bounds]

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._slots)).view(np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        entries = np.zeros(len(words), _SLOT_DTYPE)
        entries["hash"] = hashes
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            ids, bounds = self._together(
                words[batch_start : batch_start + _WORDS_PER_CALL]
            )
            start, self._used = self._used, self._used + len(ids)
            if self._used > len(self._ids):
                self._ids = np.resize(self._ids, self._used * 3 // 2)
            self._ids[start : self._used] = ids
            batch = entries[batch_start : batch_start + _WORDS_PER_CALL]
            batch["start"], batch["count"] = (
                start + bounds[:-1],
                bounds[1:] - bounds[:-1],
            )
        self._slots[self._slot_of(hashes)] = entries
        return entries

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one separator-joined string, returning ids and per-word offsets.

        Falls back to `_each` if a word itself contains the separator token.
        """
        ids = self._each([f" {_SEPARATOR} ".join(["", *words, ""])])[0]
        is_separator = ids == self._separator[0]
        separator_idx = np.flatnonzero(is_separator)
        if len(separator_idx) != len(words) + 1:
            return self._each(words)
        return ids[~is_separator], separator_idx - np.arange(len(separator_idx))

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        flat_ids = itertools.chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(flat_ids, np.uint32), sizes_to_bounds(
            [len(encoding) for encoding in encodings]
        )
