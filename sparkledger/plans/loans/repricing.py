"""Compute each loan's implied interest rate and its instalment after the senior discount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.annuity import implied_rate, instalment
from sparkledger.functions.money import Number
from sparkledger.operators.lookups import flag_existing_keys
from sparkledger.plans.rules import policies
from sparkledger.sources.catalog import CUSTOMERS, LOANS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import publish_table

# Converts between a monthly fractional rate and an annual percentage (12 * 100).
_ANNUAL_PERCENT_DIVISOR = 1200


def loan_repricing_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    older_than: int = policies.SENIOR_AGE,
    points: Number = policies.DISCOUNT_POINTS,
) -> DataFrame:
    """Publish the loan book with implied rates, and discounted instalments for senior customers.

    The rate is derived from principal, instalment and tenure only. Loans missing any of these, or
    whose instalments total less than the principal, get a status and a null rate. The discounted
    rate has no floor. The stored instalment is not modified, so the job is idempotent when run on
    its own output.
    """
    principal, emi, tenure, status = map(F.col, ("loan", "emi", "tenure", "status"))
    seniors = CUSTOMERS.read(spark, inputs).filter(F.col("age") > older_than)
    loans = flag_existing_keys(
        LOANS.read(spark, inputs), seniors, "customer_id", "is_senior"
    )
    status_expr = (
        F.when(
            ~((principal > 0) & (emi > 0) & (tenure > 0)).eqNullSafe(True), "incomplete"
        )
        .when(emi.cast("decimal(20,0)") * tenure < principal, "underpaid")
        .when(F.col("is_senior"), "discounted")
        .otherwise("unchanged")
    )
    monthly_rate = F.when(
        status.isin("discounted", "unchanged"), implied_rate(principal, emi, tenure)
    )
    discounted_emi = instalment(
        principal,
        (F.col("annual_rate") - float(points)) / _ANNUAL_PERCENT_DIVISOR,
        tenure,
    )
    new_emi = F.when(status == "discounted", discounted_emi).when(
        status == "unchanged", emi
    )
    repriced = (
        loans.withColumn("status", status_expr)
        .withColumn("annual_rate", monthly_rate * _ANNUAL_PERCENT_DIVISOR)
        .withColumn("new_emi", new_emi)
        .drop("is_senior")
    )
    published_loans = publish_table(repriced, output, LOANS.name)
    return published_loans.select("loan_id", "status", "annual_rate", "new_emi")
