"""SimHash (Charikar, 2002): 64-bit fingerprints where similar texts have a small Hamming distance.

For each bit position, every distinct term adds its weight if that bit is set in the term's hash and
subtracts it otherwise. A fingerprint bit is set when the sum is positive.

A term's weight is floor(min(length, 8) * (1 + ln(count))). Short words are the most common in any
language, so this down-weights them without a frequency table. A fingerprint therefore depends only
on its text, and fingerprints are comparable across corpora.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.frames import quoted_columns

BITS = 64

# Terms are lower-cased runs of letters and digits, and runs of other visible characters.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++|[^\s\p{L}\p{M}\p{N}\p{Z}]++"
FULL_WEIGHT_LENGTH = 8

# A term code packs the term's length into the low bits of its hash, so only longs need sorting.
_LENGTH_MASK = 15


def fingerprint_documents(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """Return the `keep` columns and a SimHash `fingerprint` of the full text for each row.

    The fingerprint is a long. Ties produce a 0 bit, so null or blank text yields 0. Weights are
    aggregated map-side regardless of text length, and only their sums are shuffled with the `keep`
    columns, which should be few and narrow. Duplicate rows are preserved, no other columns are
    read, and empty input returns an empty DataFrame.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Duplicate rows scale all weights equally, so those in a partition can be aggregated together.
    group_keys = {
        "row": F.struct(quoted_columns(keep)),
        "text_hash": F.xxhash64(text),
        "partition": F.spark_partition_id(),
    }
    encoded = docs.select(*group_keys.values(), _sorted_term_codes(text)).toDF(
        *group_keys, "codes"
    )
    aggregated = (
        _compute_term_weights(encoded)
        .groupBy(*group_keys)
        .agg(F.count_if("ends_row").alias("rows"), _simhash_aggregate())
    )
    exploded = aggregated.select(
        "row", "fingerprint", F.explode(F.sequence(F.lit(1), "rows"))
    )
    return exploded.select("row.*", "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def _sorted_term_codes(text: Column) -> Column:
    def encode_term(term: Column) -> Column:
        length = F.least(F.length(term), F.lit(FULL_WEIGHT_LENGTH))
        return F.xxhash64(term).bitwiseAND(~_LENGTH_MASK).bitwiseOR(length)

    terms = F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
    return F.sort_array(F.transform(terms, encode_term))


def _compute_term_weights(df: DataFrame) -> DataFrame:
    """Explode `codes` to a `hash` and `weight` per term, plus a zero-weight `ends_row` sentinel."""
    codes, code = F.col("codes"), F.col("code")
    positions = F.sequence(F.lit(1), F.size(codes))
    run_ends = F.filter(
        positions, lambda i: ~F.get(codes, i - 1).eqNullSafe(F.get(codes, i))
    )
    runs = F.arrays_zip(F.array_distinct(codes), F.array_prepend("ends", 0), "ends")
    terms = df.withColumn("ends", run_ends).select(
        *df.drop("codes").columns, F.inline_outer(runs).alias("code", "start", "end")
    )
    weight = F.floor(
        code.bitwiseAND(_LENGTH_MASK) * (1 + F.ln(F.col("end") - F.col("start")))
    )
    return terms.withColumns(
        {
            "hash": F.xxhash64(code),
            "weight": F.zeroifnull(weight),
            "ends_row": code.isNull(),
        }
    )


def _simhash_aggregate() -> Column:
    """Build the aggregate expression that sets each fingerprint bit by weighted majority."""
    # Shifting a bit to the sign position and back yields a mask, avoiding a branch or a multiply.
    bit_weights = [
        f"sum(weight & (hash << {BITS - 1 - bit} >> {BITS - 1}))" for bit in range(BITS)
    ]
    bit_exprs = [
        f"(bigint(2 * {bit_weight} > sum(weight)) << {bit})"
        for bit, bit_weight in enumerate(bit_weights)
    ]
    return F.expr(" | ".join(bit_exprs)).alias("fingerprint")
