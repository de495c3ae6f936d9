"""Passage deduplication using Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.arrays import interval_mask, concat_ranges
from sparkledger.llm.common.frames import Workspace
from sparkledger.llm.common.hashing import SECOND_BASE, RollingHash
from sparkledger.llm.common.words import WordOffsets
from sparkledger.llm.dedup.addresses import (
    SPANS_SCHEMA,
    AddressedCorpus,
    TextBlock,
    Spans,
)
from sparkledger.llm.dedup.fingerprints import find_duplicate_positions

_BYTES_PER_WORD = 5


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within a single document. Every
    window is hashed and counted, and duplicate windows are merged into maximal intervals.

    Returns one row per input row with the id, `n_words`, `n_removed`, `removed` (half-open
    intervals of word positions) and `kept_text` (the remaining words, joined by single spaces).

    Null texts have no words, texts shorter than a window keep all their words, and long texts are
    not truncated. Ids are passed through and may be null or duplicated; every window of a duplicate
    row counts as repeated. Only the id and text columns are read, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    primary_hash = RollingHash()
    secondary_hash = RollingHash(SECOND_BASE)

    def hash_windows(
        texts: pa.Array, addresses: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        words = WordOffsets(texts)
        hashes = words.hashes()
        window_counts = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        # A text never has more words than bytes, so word positions fit in its address range.
        yield pa.record_batch(
            {
                "route": primary_hash.sliding(hashes, window)[starts],
                "mark": secondary_hash.sliding(hashes, window)[starts],
                "address": concat_ranges(addresses, window_counts),
            }
        )

    def remove_spans(block: TextBlock, matches: pa.Table) -> pa.Table:
        words = WordOffsets(block.texts)
        positions = block.own(matches["places"])
        spans = Spans(block, positions, positions + window)
        text_offsets = words.bounds[spans.rows]
        removed_mask = interval_mask(
            text_offsets + spans.starts, text_offsets + spans.ends, len(words.starts)
        )
        return pa.table(
            {
                "id": block.ids,
                "n_words": words.counts,
                "n_removed": spans.total_per_text(),
                "removed": spans.per_text(),
                "kept_text": words.joined(~removed_mask),
            }
        )

    workspace = Workspace(docs.sparkSession)
    corpus = AddressedCorpus(docs, id_col, text_col, workspace)
    duplicates = workspace.keep(
        find_duplicate_positions(corpus, hash_windows, _BYTES_PER_WORD)
    )
    counts_ddl = f"id {corpus.id_type}, n_words bigint, n_removed bigint"
    result = corpus.revisit(
        duplicates,
        remove_spans,
        f"{counts_ddl}, removed {SPANS_SCHEMA}, kept_text binary",
    )
    decoded = result.withColumn("kept_text", F.col("kept_text").cast("string"))
    return decoded.withColumnRenamed("id", id_col)
