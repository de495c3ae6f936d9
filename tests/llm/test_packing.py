"""Tests that packed sequences unpack to exactly the tokenizer's output."""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkledger.llm.packing import assemble_sequences, pack_documents
from sparkledger.llm.tokens import Encoder, vocabulary_path
from tests.llm.corpora import Doc, documents, make_edge_case_docs, generate_text
from tests.support import assert_same_rows

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
END, PAD = 2, 7

FRAGMENTS = [*" \t\n\x0b\x1c\x85 ̈~'sAΣİ1字😀", "<|endoftext|>", "ing", "'ll", "~~"]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(tokenizer(name).to_str(), slots=16, ids=64)


def encode_text(text: str | None, name: str = BY_WORD) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_word_cache_does_not_change_token_ids(name, texts):
    ids, offsets = forgetful_encoder(name).encode(pa.array(texts, pa.string()))
    encoded = [
        ids[offsets[row] : offsets[row + 1]].tolist() for row in range(len(texts))
    ]
    assert encoded == [encode_text(text, name) for text in texts]


def test_packing_leaves_no_gaps_and_round_trips_every_document(spark):
    rng, sequence_length = Random(0), 512
    docs = [
        Doc(n, generate_text(rng, rng.randint(1, 400), "fr")) for n in range(150)
    ] + make_edge_case_docs()
    segments_df = pack_documents(
        documents(spark, docs, 5), vocabulary_path(BY_WORD), END, sequence_length
    )

    position, unpacked = 0, defaultdict(list)
    for segment in segments_df.orderBy("sequence_id", "offset").collect():
        ids, doc_token_ids = (
            np.frombuffer(segment.ids, "<u4"),
            unpacked[segment.doc_id, segment.doc_offset],
        )
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length == len(ids) <= sequence_length - segment.offset
        assert (
            segment.start == len(doc_token_ids) <= segment.doc_tokens - segment.length
        )
        doc_token_ids += ids.tolist()
        position += segment.length
    expected = [(doc.doc_id, [*encode_text(doc.text), END]) for doc in docs]
    assert_same_rows([(doc_id, ids) for (doc_id, _), ids in unpacked.items()], expected)


@pytest.mark.parametrize(
    ("words", "last"), [(12, [END, *[PAD] * 7]), (13, [END]), (19, [END])]
)
def test_last_sequence_is_padded_unless_its_length_is_a_power_of_two(
    spark, words, last
):
    docs_df = documents(spark, [Doc(5, "a " * words)], partitions=1)
    segments_df = pack_documents(
        docs_df, vocabulary_path(BY_WORD), END, sequence_length=10
    )
    first, second = (
        assemble_sequences(segments_df, PAD, 10).orderBy("sequence_id").collect()
    )
    assert (
        np.frombuffer(first.ids + second.ids, "<u4").tolist()
        == encode_text("a") * words + last
    )
    assert list(map(tuple, first.boundaries)) == [(0, 10, 5, 0)]
    assert list(map(tuple, second.boundaries)) == [(0, words - 9, 5, 10)]


def test_empty_input_produces_no_segments(spark):
    assert pack_documents(documents(spark, []), vocabulary_path(BY_WORD), END).isEmpty()
