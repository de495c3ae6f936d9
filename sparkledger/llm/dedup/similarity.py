"""Near-duplicate similarity settings, and the LSH band size and filter bounds derived from them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkledger.llm.dedup.minhash import BINS, PLANE_WORDS

# Maximum probability that a pair exactly at the threshold shares no bucket. The longest band that
# meets this target is used.
FALSE_NEGATIVE_RATE = 2e-6

# The sketch prefilter rejects pairs this many standard deviations below the threshold.
_SKETCH_MARGIN = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingle sets have Jaccard similarity >= `threshold`."""

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "need a threshold in (0, 1] and at least one word per shingle"
            )

    @property
    def band_rows(self) -> int:
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (BINS // rows)
            for rows in range(1, BINS + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= FALSE_NEGATIVE_RATE),
            default=1,
        )

    def largest_union(self, intersection_size: Column) -> Column:
        """Return the maximum union size that meets the threshold for a given intersection size."""
        ratio = Fraction(str(self.threshold)).limit_denominator(10**6)
        scaled = intersection_size.cast("bigint") * ratio.denominator
        return F.call_function("div", scaled, F.lit(ratio.numerator))

    def plausible(self, left_sketch: Column, right_sketch: Column) -> Column:
        def count_mismatches(word: int) -> Column:
            low, high = (
                left_sketch[i].bitwiseXOR(right_sketch[i])
                for i in (word, PLANE_WORDS + word)
            )
            return F.bit_count(low.bitwiseOR(high))

        # Different values collide on two bits with probability 1/4. In small sets, densified bins
        # are correlated and the count has much higher variance, so those are never rejected.
        p_mismatch = (1 - self.threshold) * 3 / 4
        max_mismatches = BINS * p_mismatch + _SKETCH_MARGIN * math.sqrt(
            2 * BINS * p_mismatch * (1 - p_mismatch)
        )
        return F.coalesce(
            reduce(add, map(count_mismatches, range(PLANE_WORDS))) <= max_mismatches,
            F.lit(True),
        )
