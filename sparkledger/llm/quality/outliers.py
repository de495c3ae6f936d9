"""Outlier detection on document text statistics, grouped by language and source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.frames import Workspace
from sparkledger.llm.quality.robust import RobustFit, chi_square_quantile
from sparkledger.llm.quality.statistics import with_text_statistics

# Each feature is (transform, numerator, denominator, scale). The transform makes the ratio roughly
# normal. The scale is a difference small enough to ignore even in a group with near-zero variance.
FEATURE_SPECS = (
    (F.log1p, "word_chars", "n_words", 0.05),
    (F.sqrt, "n_symbols", "word_chars", 0.03),
    (F.sqrt, "n_capitals", "word_chars", 0.04),
    (F.sqrt, "n_dup_lines", "n_lines", 0.15),
    (F.sqrt, "n_repeat_words", "n_words", 0.15),
)

# Group key for the whole corpus. The keys of language and source groups are JSON objects.
_CORPUS = "corpus"


def assess_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-5,
    equal_weight_size: float = 20,
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add the `with_text_statistics` counts, plus `base_failed`, `distance` and `kept`.

    A document fails the base rules if it is too short or too repetitive; null and empty texts
    always fail. The remaining documents are used to fit a robust estimate per group, and are kept
    unless their squared Mahalanobis `distance` exceeds the chi-square threshold for
    `false_positive_rate`, which assumes normally distributed features.

    Each estimate is shrunk towards the corpus estimate, with equal weights at `equal_weight_size`
    documents. A lone outlier therefore cannot define its source's baseline, while ten similar
    documents can, and the same method applies at every group size. Null is a valid group value.

    Duplicate rows are all counted and get the same result. Existing columns with the output names
    are overwritten, and empty input gives empty output.

    The rows are materialised once with their statistics, so disable `keep_text` unless the output
    needs the text.
    """
    workspace = Workspace(docs.sparkSession)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    stats = with_text_statistics(docs, text_col).withColumn("base_failed", base_failed)
    stats = workspace.keep(stats if keep_text else stats.drop(text_col))

    features = F.array(
        *[fn(_ratio(num, denom)) / scale for fn, num, denom, scale in FEATURE_SPECS]
    )
    group_key = F.to_json(F.struct(F.lit(0), *group_cols))
    groups = F.explode(F.array(group_key, F.lit(_CORPUS))).alias("group")
    points = stats.filter(~F.col("base_failed")).select(groups, features.alias("x"))
    model = RobustFit(workspace.keep(points), len(FEATURE_SPECS), workspace)
    model.shrink_towards(_CORPUS, equal_weight_size)

    threshold = chi_square_quantile(1 - false_positive_rate, len(FEATURE_SPECS))
    is_kept = ~F.col("base_failed") & (F.col("distance") <= threshold)
    return model.with_distance(stats, group_key, features).withColumn("kept", is_kept)


def _ratio(numerator_col: str, denominator_col: str) -> Column:
    return F.col(numerator_col) / F.greatest(denominator_col, F.lit(1))
