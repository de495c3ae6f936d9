"""Bloom filter pre-filtering, which drops rows with no join match before the shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets five bits in one 64-bit word. This load gives a false positive rate of about 0.5%.
KEYS_PER_WORD = 4

# Each row of the filter stores an 8 KB block of words, so the filter is capped at 64 MB.
BLOCK_WORDS = 1 << 10
MAX_BLOCKS = 1 << 13

_BITS_PER_KEY = 5


def bloom_filter_by_keys(
    df: DataFrame, keys: DataFrame, expected_keys: int
) -> DataFrame:
    """Return all rows that match a row of `keys`, plus a few false positives.

    The key columns must have the same names and types on both sides. `expected_keys` sizes a
    broadcast Bloom filter at two bytes per key. Beyond 33 million keys the filter stops growing and
    the false positive rate rises. There are no false negatives.
    """
    num_blocks = min(expected_keys // (KEYS_PER_WORD * BLOCK_WORDS) + 1, MAX_BLOCKS)
    key_hash = F.xxhash64(*keys.columns).alias("_hash")
    num_words = num_blocks * BLOCK_WORDS
    word_index = F.shiftrightunsigned("_hash", 6 * _BITS_PER_KEY) % num_words
    mask = reduce(Column.bitwiseOR, map(_bit_mask, range(_BITS_PER_KEY)))

    zero_words = keys.sparkSession.range(num_words).select(
        "id", F.lit(0).cast("bigint")
    )
    masks = (
        keys.select(key_hash)
        .select(word_index, mask)
        .union(zero_words)
        .toDF("word", "bits")
    )
    words = masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
        "_words"
    )
    blocks = words.groupBy(_block_index(F.col("word")).alias("_block")).agg(
        sorted_words
    )

    joined = df.select("*", key_hash).join(
        F.broadcast(blocks), _block_index(word_index) == F.col("_block")
    )
    bits = F.get("_words", (word_index % BLOCK_WORDS).cast("int"))
    return joined.filter(bits.bitwiseAND(mask) == mask).drop(
        "_hash", "_block", "_words"
    )


def _bit_mask(number: int) -> Column:
    bit_position = F.shiftright("_hash", 6 * number).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def _block_index(word_index: Column) -> Column:
    return F.call_function("div", word_index, F.lit(BLOCK_WORDS))
