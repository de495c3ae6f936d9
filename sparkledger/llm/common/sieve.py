"""A Bloom filter for pre-filtering join inputs before their texts are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.storage.scratch import Scratch

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
WORDS = 1 << 20


class BloomFilter:
    """A broadcast, single-hash Bloom filter over one key column.

    There are no false negatives, and the false positive rate is the fraction of bits set. It avoids
    most of a shuffle for up to about ten million keys and becomes less effective beyond that. It is
    only an optimisation and does not affect results.
    """

    def __init__(self, keys: DataFrame, scratch: Scratch) -> None:
        bits_df = keys.select(*_word_and_bit(keys[0])).toDF("word", "bit")
        self._words = scratch.keep(
            bits_df.groupBy("word").agg(F.bit_or("bit").alias("bits"))
        )

    def passing(self, rows: DataFrame, key: str) -> DataFrame:
        return self._joined(rows, key, "left_semi")

    def others(self, rows: DataFrame, key: str) -> DataFrame:
        return self._joined(rows, key, "left_anti")

    def _joined(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        (word_index, bit_mask), bitmap_df = _word_and_bit(rows[key]), self._words
        is_set = (word_index == bitmap_df["word"]) & (
            bit_mask.bitwiseAND(bitmap_df["bits"]) != 0
        )
        return rows.join(F.broadcast(bitmap_df), is_set, how)


def _word_and_bit(key: Column) -> tuple[Column, Column]:
    hashed = F.xxhash64(key)
    bit_index = F.shiftrightunsigned(hashed, 58).cast("int")
    return F.pmod(hashed, F.lit(WORDS)), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index
    )
