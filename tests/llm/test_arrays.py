"""Property-based tests of the array helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkledger.llm.common.arrays import (
    sizes_to_bounds,
    interval_mask,
    merge_intervals,
    delta_encode,
    text_slices,
    delta_decode,
)
from sparkledger.llm.common.hashing import BASE, RollingHash
from sparkledger.llm.common.words import WordOffsets
from tests.llm.corpora import words_of

TEXTS = st.lists(st.none() | st.text("abZ é\t\n\x0b\r\x00 😀", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_offsets_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = WordOffsets(pa.array(texts, pa.string()))
    expected = list(map(words_of, texts))
    flat_words = [word.encode() for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == flat_words
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))
    joined = words.joined(np.ones(len(flat_words), bool)).to_pylist()
    assert joined == [" ".join(text_words).encode() for text_words in expected]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=20), st.integers(1, 6))
def test_rolling_hash_matches_polynomial_hash_of_each_window(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    expected = [
        sum(v * BASE ** (width - i) for i, v in enumerate(w)) % 2**64 for w in windows
    ]
    assert (
        RollingHash().sliding(np.array(values, np.uint64), width).tolist() == expected
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**62), min_size=1, max_size=8), max_size=5))
def test_delta_encoding_round_trips(lists):
    flat_values = np.array([value for values in lists for value in values], np.int64)
    encoded = delta_encode(flat_values, sizes_to_bounds(list(map(len, lists))))
    assert delta_decode(encoded).tolist() == flat_values.tolist()


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 8)), max_size=10))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    starts, sizes = np.array(intervals, np.int64).reshape(-1, 2).T
    starts, ends = merge_intervals(starts, starts + sizes)
    covered = {pos for start, size in intervals for pos in range(start, start + size)}
    assert np.flatnonzero(interval_mask(starts, ends, 50)).tolist() == sorted(covered)
    assert (starts[1:] > ends[:-1]).all()


@settings(deadline=None)
@given(TEXTS)
def test_text_slices_cover_each_text_exactly_once(texts):
    slices = text_slices(pa.array(texts, pa.string()), size=16)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts
