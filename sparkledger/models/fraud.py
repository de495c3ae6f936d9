"""A transfer fraud model trained on anomaly scores, with labels from manual reviews."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.models.anomalies import transfer_anomaly_scores
from sparkledger.models.fitting import FOLDS, cross_fit
from sparkledger.operators.lookups import lookup
from sparkledger.sources.catalog import REVIEWS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import Output
from sparkledger.storage.scratch import Scratch

# Routine checks oversample large transfers, so large amounts look legitimate in the reviewed data.
# To avoid this selection bias, the features use the amount's anomaly score but not the raw amount.
FEATURE_EXPRESSIONS = {
    "amount_term": "log1p(amount_score)",
    "hour_term": "hour_score",
    "payee_term": "payee_score",
    "amount_and_payee_term": "log1p(amount_score) * payee_score",
    "invalid_term": "sign(validity_score)",
}


def transfer_fraud_model(
    spark: SparkSession, inputs: Inputs, output: str | None = None, folds: int = FOLDS
) -> DataFrame:
    """Assign every transfer a `fraud_score` from 0 to 1 for prioritising reviews.

    A logistic regression is trained on the components of `transfer_anomaly_scores`, with review
    outcomes as labels, and labelled transfers are scored out of fold. Reviews are not a random
    sample, so the score ranks transfers but overestimates the probability of fraud. With no labels,
    every score is 0.5. The published `quality` report gives the ROC AUC of both this score and the
    raw anomaly score.
    """
    feature_sql = ", ".join(
        f"{sql} AS {name}" for name, sql in FEATURE_EXPRESSIONS.items()
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"),
    ]
    reviews = REVIEWS.read(spark, inputs).withColumn(
        "label", F.col("fraudulent").cast("double")
    )
    transfers = lookup(transfer_anomaly_scores(spark, inputs), reviews, "transfer_id")
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.002, tol=1e-3
    )

    with Scratch(spark) as scratch, Output(spark, output).publish() as release:
        features_df = PipelineModel(feature_stages).transform(scratch.keep(transfers))
        scored, model = cross_fit(
            features_df, "transfer_id", regression, folds, prior=0.5
        )
        scored = scored.withColumnsRenamed(
            {"score": "anomaly_score", "prediction": "fraud_score"}
        )
        columns = (
            "transfer_id",
            "fraudulent",
            "anomaly_score",
            "main_reason",
            "fraud_score",
        )
        scores = release.table("scores", scored.select(*columns))
        release.json("quality", _compute_metrics(scores))
        release.model("model", PipelineModel([*feature_stages, model]))
    return scores


def _compute_metrics(scores: DataFrame) -> DataFrame:
    labelled = scores.withColumn("label", F.col("fraudulent").cast("double")).dropna(
        subset="label"
    )
    has_both_classes = F.min("label") < F.max("label")
    evaluators = {
        f"{name}_area_under_roc": BinaryClassificationEvaluator(rawPredictionCol=name)
        for name in ("anomaly_score", "fraud_score")
    }
    return labelled.agg(
        F.count("*").alias("n_decided"),
        F.avg("label").alias("fraud_share"),
        *[
            F.when(has_both_classes, evaluator.evaluate(labelled)).alias(name)
            for name, evaluator in evaluators.items()
        ],
    )
