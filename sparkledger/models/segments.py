"""Customer segmentation with k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.models.fitting import fit_in_parallel
from sparkledger.session import cached
from sparkledger.sources.catalog import CUSTOMERS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import Output

FEATURE_COLUMNS = ("age", "interest_rate", "balance")

_FEATURE_SQL = (
    "SELECT *, ln(1 + greatest(double(balance), 0)) AS log_balance FROM __THIS__"
)


def customer_segments(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    segments: int = 5,
    starts: int = 3,
) -> DataFrame:
    """Cluster customers by age, rate and balance. Those with a missing feature get a null segment.

    K-means can converge to a local optimum, so the best of `starts` initialisations is kept. The
    published `model` holds the scaler and the centroids, and can be loaded with
    `PipelineModel.load` to assign new customers.
    """
    customers = CUSTOMERS.read(spark, inputs).select("customer_id", *FEATURE_COLUMNS)
    complete = customers.dropna()
    has_missing_feature = F.greatest(*map(F.isnull, FEATURE_COLUMNS))
    assignments = customers.filter(has_missing_feature).withColumn(
        "segment", F.lit(None).cast("int")
    )
    with Output(spark, output).publish() as release:
        if not complete.isEmpty():
            model = _fit(complete, segments, starts)
            release.model("model", model)
            assignments = assignments.unionByName(
                model.transform(complete).select(*assignments.columns)
            )
        return release.table("segments", assignments.select("customer_id", "segment"))


def _fit(customers: DataFrame, segments: int, starts: int) -> PipelineModel:
    feature_model = Pipeline(
        stages=[
            SQLTransformer(statement=_FEATURE_SQL),
            VectorAssembler(
                inputCols=["age", "interest_rate", "log_balance"], outputCol="point"
            ),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
        ]
    ).fit(customers)
    with cached(feature_model.transform(customers).select("features")) as features_df:

        def fit_k_means(seed: int) -> KMeansModel:
            # The block solver fails when there are fewer distinct points than segments.
            k_means = KMeans(k=segments, seed=seed, maxIter=100, tol=5e-3, solver="row")
            return k_means.setPredictionCol("segment").fit(features_df)

        candidates = fit_in_parallel(customers.sparkSession, fit_k_means, range(starts))
    best_model = min(candidates, key=lambda model: model.summary.trainingCost)
    return PipelineModel([*feature_model.stages, best_model])
