"""Loan models for default probability and monthly instalment estimation.

Both jobs publish `scores`, a `quality` report based on out-of-fold predictions, and a `model` that
can be loaded with `PipelineModel.load` and takes the same raw columns as the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    HashingTF,
    Interaction,
    SQLTransformer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.models.fitting import FOLDS, OutlierTrimmedRegression, cross_fit
from sparkledger.operators.lookups import lookup
from sparkledger.session import cached
from sparkledger.sources.catalog import CUSTOMERS, LOANS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import Output

# Each loan type is hashed into three buckets, out of about twice as many as there are types, so
# types that collide in one bucket are distinguished by the others. The bucket count is capped to
# stay within the feature limit of Spark's exact solvers.
NUM_TYPE_HASHES = 3
MAX_TYPE_FEATURES = 2000

# Numeric features of the loan default model. Amounts span orders of magnitude, so are log-scaled.
RISK_FEATURE_EXPRESSIONS = {
    "log_loan": "ln(loan)",
    "log_emi": "ln(emi)",
    "log_tenure": "ln(tenure)",
    "decades": "age / 10D",
    "decades_squared": "pow(age / 10D, 2)",
    "rate": "double(interest_rate)",
    "log_balance": "ln(balance)",
}

# Converts the predicted log mark-up to an instalment, clipping it to keep the result finite.
_INSTALMENT_EXPRESSION = "loan / tenure * exp(least(greatest(prediction, -20), 20))"


@dataclass(frozen=True)
class _ModelSpec:
    """A model's feature pipeline, estimator, post-processing, output columns and evaluation."""

    features: Pipeline
    estimator: Estimator
    prior: float
    result: SQLTransformer
    columns: Sequence[str]
    quality: Callable[[DataFrame], DataFrame]


def loans_with_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join each loan to its customer's age, rate and balance, as input to the loan default model."""
    customers = CUSTOMERS.read(spark, inputs).select(
        "customer_id", "age", "interest_rate", "balance"
    )
    return lookup(LOANS.read(spark, inputs), customers, "customer_id")


def loan_default_model(
    spark: SparkSession, inputs: Inputs, output: str | None = None, folds: int = FOLDS
) -> DataFrame:
    """Predict each loan's probability of default with logistic regression.

    Missing features are imputed with 0 and flagged in an indicator column, so no loan is dropped.
    """
    feature_exprs = {
        name: f"coalesce({sql}, 0D)" for name, sql in RISK_FEATURE_EXPRESSIONS.items()
    }
    feature_exprs |= {
        f"no_{name}": f"double({sql} IS NULL)"
        for name, sql in RISK_FEATURE_EXPRESSIONS.items()
    }
    raw_loans = LOANS.read(spark, inputs)
    loans = loans_with_customers(spark, inputs)
    spec = _ModelSpec(
        Pipeline(
            stages=[
                *_build_feature_stages(feature_exprs, raw_loans),
                *_build_feature_selection_stages(
                    [*feature_exprs, "type_vector"], raw_loans
                ),
            ]
        ),
        GeneralizedLinearRegression(family="binomial", regParam=0.002, tol=1e-3),
        prior=0.5,
        result=_build_sql_transformer({"probability": "prediction"}),
        columns=["loan_id", "defaulted", "probability"],
        quality=_evaluate_default_model,
    )
    return _train_and_score(
        loans.withColumn("label", F.col("defaulted").cast("double")),
        spec,
        folds,
        output,
    )


def emi_estimate_model(
    spark: SparkSession, inputs: Inputs, output: str | None = None, folds: int = FOLDS
) -> DataFrame:
    """Estimate each loan's monthly instalment from its amount, tenure and type.

    The target is the log of the mark-up over an interest-free instalment, modelled as a function of
    tenure for each loan type. Estimates are therefore positive and scale with the amount.
    """
    loans = LOANS.read(spark, inputs).filter(
        (F.col("loan") > 0) & (F.col("tenure") > 0)
    )
    feature_exprs = {"log_tenure": "ln(tenure)", "root_tenure": "sqrt(tenure)"}
    stages = [
        *_build_feature_stages(feature_exprs, loans),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="curve"),
        # Interaction needs named attributes, which VectorAssembler provides and HashingTF does not.
        VectorAssembler(inputCols=["type_vector"], outputCol="type_terms"),
        Interaction(inputCols=["curve", "type_terms"], outputCol="curve_of_type"),
        VectorAssembler(inputCols=["curve", "curve_of_type"], outputCol="features"),
    ]
    spec = _ModelSpec(
        Pipeline(stages=stages),
        OutlierTrimmedRegression(LinearRegression(solver="normal", regParam=1e-4)),
        prior=0.0,
        result=_build_sql_transformer({"estimated_emi": _INSTALMENT_EXPRESSION}),
        columns=["loan_id", "emi", "estimated_emi"],
        quality=_evaluate_instalment_model,
    )
    log_markup = F.ln("emi") + F.ln("tenure") - F.ln("loan")
    return _train_and_score(loans.withColumn("label", log_markup), spec, folds, output)


def _train_and_score(
    loans: DataFrame, spec: _ModelSpec, folds: int, output: str | None
) -> DataFrame:
    feature_model = spec.features.fit(loans)
    required_columns = [
        "loan_id",
        "defaulted",
        "loan",
        "emi",
        "tenure",
        "label",
        "features",
    ]
    with (
        cached(feature_model.transform(loans).select(*required_columns)) as features_df,
        Output(loans.sparkSession, output).publish() as release,
    ):
        scored, model = cross_fit(
            features_df, "loan_id", spec.estimator, folds, spec.prior
        )
        scores = release.table(
            "scores", spec.result.transform(scored).select(*spec.columns)
        )
        release.json("quality", spec.quality(scores))
        release.model(
            "model", PipelineModel([*feature_model.stages, model, spec.result])
        )
    return scores


def _build_sql_transformer(expressions: dict[str, str]) -> SQLTransformer:
    columns = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def _build_feature_stages(feature_exprs: dict[str, str], loans: DataFrame) -> list:
    """Build stages that add numeric features and hash the lowercased loan type to `type_vector`."""
    loan_type_sql = "coalesce(lower(trim(loan_type)), '')"
    tokens_sql = ", ".join(
        f"string(xxhash64({salt}, {loan_type_sql}))" for salt in range(NUM_TYPE_HASHES)
    )
    num_types = loans.select(F.approx_count_distinct(F.expr(loan_type_sql))).first()[0]
    num_features = min(2 * num_types + 16, MAX_TYPE_FEATURES)
    return [
        _build_sql_transformer(
            {**feature_exprs, "type_tokens": f"array({tokens_sql})"}
        ),
        HashingTF(
            inputCol="type_tokens", outputCol="type_vector", numFeatures=num_features
        ),
    ]


def _build_feature_selection_stages(
    feature_columns: list[str], loans: DataFrame
) -> list:
    """Build stages that assemble `features`, dropping constant ones, which prevent convergence."""
    if loans.isEmpty():
        return [VectorAssembler(inputCols=feature_columns, outputCol="features")]
    return [
        VectorAssembler(inputCols=feature_columns, outputCol="all_terms"),
        VarianceThresholdSelector(featuresCol="all_terms", outputCol="features"),
    ]


def _evaluate_default_model(scores: DataFrame) -> DataFrame:
    labelled = scores.withColumn("label", F.col("defaulted").cast("double")).dropna()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return labelled.agg(
        F.count("*").alias("n_labelled"),
        F.avg("label").alias("default_rate"),
        F.avg("probability").alias("mean_probability"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )


def _evaluate_instalment_model(scores: DataFrame) -> DataFrame:
    relative_error = F.abs(F.col("estimated_emi") - F.col("emi")) / F.col("emi")
    return scores.filter(F.col("emi") > 0).agg(
        F.count("*").alias("n_examples"),
        F.percentile_approx(relative_error, 0.5).alias("median_relative_error"),
        F.percentile_approx(relative_error, 0.95).alias("p95_relative_error"),
    )
