"""Portfolio-level reports on the loan book."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.clock import DEFAULT_RUN_TIME, timestamp_literal, month_of
from sparkledger.functions.money import or_zero
from sparkledger.operators.loading import split_by_reason
from sparkledger.operators.lookups import lookup_strict
from sparkledger.plans.loans.reminders import is_due
from sparkledger.sources.catalog import CUSTOMERS, LOANS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import Output

# In months. A tenure over fifty years is treated as a data entry error.
MAX_TENURE = 600


def loan_ageing(
    spark: SparkSession, inputs: Inputs, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Aggregate loan counts and amounts by loan type and due date ageing band."""
    due_date = F.col("due_date")
    age_band = (
        F.when(due_date.isNull(), "no_date")
        .when(~is_due(as_of), "later")
        .when(due_date >= timestamp_literal(as_of), "due_soon")
        .when(due_date >= timestamp_literal(as_of - timedelta(days=30)), "overdue_30")
        .when(due_date >= timestamp_literal(as_of - timedelta(days=90)), "overdue_90")
        .otherwise("overdue_older")
    )
    return (
        LOANS.read(spark, inputs)
        .groupBy("loan_type", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("n_loans"),
            F.count_if("defaulted").alias("n_defaulted"),
            or_zero(F.sum("loan")).alias("total_loan"),
            or_zero(F.sum("emi")).alias("total_emi"),
        )
    )


def instalment_calendar(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish expected instalments by month and loan type, and the loans that cannot be scheduled.

    Loans are pre-aggregated by type, first month and tenure before being exploded into months, so
    the exploded row count does not grow with the number of loans.
    """
    reason = (
        F.when(F.col("due_date").isNull(), "no_due_date")
        .when(or_zero("emi") <= 0, "no_instalment")
        .when(~or_zero("tenure").between(1, MAX_TENURE), "tenure_out_of_range")
    )
    loans, unscheduled = split_by_reason(
        LOANS.read(spark, inputs).withColumn("reason", reason)
    )
    cohorts = loans.groupBy(
        "loan_type", month_of("due_date").alias("first_month"), "tenure"
    ).agg(F.count("*").alias("loans"), F.sum("emi").alias("emi"))
    instalment_no = F.col("number")
    tenure = F.col("tenure")
    calendar = (
        cohorts.withColumn("number", F.explode(F.sequence(F.lit(1), tenure)))
        .groupBy(
            F.add_months("first_month", instalment_no - 1).alias("month_start"),
            "loan_type",
        )
        .agg(
            F.sum("loans").alias("n_instalments"),
            F.sum("emi").alias("expected_amount"),
            F.sum(F.when(instalment_no == tenure, F.col("loans")).otherwise(0)).alias(
                "n_final"
            ),
        )
    )
    with Output(spark, output).publish() as release:
        release.table("unscheduled", unscheduled)
        return release.table("calendar", calendar)


def loan_owner_lookup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match each loan to exactly one customer by name, or report why the lookup failed."""
    loans = LOANS.read(spark, inputs).select("loan_id", "customer_name")
    customers = (
        CUSTOMERS.read(spark, inputs)
        .filter(F.col("customer_name") != "")
        .select(
            "customer_name",
            F.col("customer_id").alias("matched_customer_id"),
            "balance",
        )
    )
    return lookup_strict(loans, customers, "customer_name").drop("customer_name")
