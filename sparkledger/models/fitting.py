"""Parallel model fitting and out-of-fold scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators.ordering import union_ordered

FOLDS = 4

Item = TypeVar("Item")


class CrossFitResult(NamedTuple):
    """All rows with an out-of-fold `prediction`, and the model fitted on all labelled rows."""

    scored: DataFrame
    model: Transformer


class OutlierTrimmedRegression(Estimator):
    """A regression that is refitted after dropping rows with large residuals in the initial fit.

    Least squares would otherwise let a few mistyped labels shift every prediction.
    """

    def __init__(self, regression: Estimator, max_residual_ratio: float = 5.0) -> None:
        super().__init__()
        self._regression = regression
        self._times_median_miss = max_residual_ratio

    def _fit(self, dataset: DataFrame) -> Transformer:
        scored = self._regression.copy().fit(dataset).transform(dataset)
        with_residuals = scored.withColumn(
            "miss", F.abs(F.col("label") - F.col("prediction"))
        )
        [median_residual] = with_residuals.approxQuantile("miss", [0.5], 0.01)
        inliers = with_residuals.filter(
            F.col("miss") <= self._times_median_miss * median_residual
        )
        return self._regression.copy().fit(inliers.select(*dataset.columns))


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[Item], Transformer], items: Iterable[Item]
) -> list[Transformer]:
    """Run independent fits concurrently in a thread pool; each submits a series of Spark jobs."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), item) for item in items
        ]
        return [future.result() for future in futures]


def assign_fold(key: str, folds: int) -> Column:
    """Assign each row a fold by hashing its key, so it is stable across retries and repartitions."""
    return F.pmod(F.xxhash64(key), F.lit(folds))


def cross_fit(
    df: DataFrame, key: str, estimator: Estimator, folds: int, prior: float
) -> CrossFitResult:
    """Score labelled rows out of fold, and unlabelled rows with a model fitted on all labels.

    `df` must have `features` and a nullable `label`, and should be cached. If a fold's training set
    is empty, its prediction falls back to `prior`.
    """
    if folds < 2:
        raise ValueError("folds must be at least 2")
    is_labelled = F.col("label").isNotNull()
    # Unlabelled rows form an extra fold, so that fold's model is fitted on all labelled rows.
    fold = F.when(is_labelled, assign_fold(key, folds)).otherwise(folds)

    def fit_fold(held_out: int) -> Transformer:
        train_df = df.filter(is_labelled & (fold != held_out))
        if train_df.isEmpty():
            return SQLTransformer(
                statement=f"SELECT *, {prior}D AS prediction FROM __THIS__"
            )
        return estimator.copy().fit(train_df)

    models = fit_in_parallel(df.sparkSession, fit_fold, range(folds + 1))
    scored_folds = [
        model.transform(df.filter(fold == i)) for i, model in enumerate(models)
    ]
    return CrossFitResult(union_ordered(scored_folds).drop("source_index"), models[-1])
