"""Reports on customers and their accounts and loans.

Accounts and loans are each aggregated to one row per customer before joining. This prevents join
fan-out and avoids skew from customers with many accounts or loans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.currency import EUROS_PER_RUPEE, convert_to_whole
from sparkledger.functions.money import as_total, or_zero
from sparkledger.operators.groups import collect_ordered_lists
from sparkledger.plans.rules import policies
from sparkledger.plans.services.details import ACCOUNT_DETAILS, LOAN_DETAILS
from sparkledger.sources.catalog import ACCOUNTS, COUNTRIES, CUSTOMERS, LOANS
from sparkledger.sources.tables import Inputs, TableSpec
from sparkledger.storage.outputs import Output


def customer_position(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each customer's deposits, loan totals and net position."""
    loan_totals_df = (
        LOANS.read(spark, inputs)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_loans"),
            F.sum("loan").alias("borrowed"),
            F.sum("emi").alias("monthly_emi"),
            F.min("due_date").alias("first_due"),
        )
    )
    return (
        CUSTOMERS.read(spark, inputs)
        .join(_aggregate_deposits(spark, inputs), "customer_id", "left")
        .join(loan_totals_df, "customer_id", "left")
        .fillna(0, ["n_accounts", "n_loans", "borrowed", "monthly_emi"])
        .select(
            "customer_id",
            "n_accounts",
            as_total("deposits").alias("deposits"),
            "n_loans",
            "borrowed",
            "monthly_emi",
            as_total(or_zero("deposits") - F.col("borrowed")).alias("net_position"),
            "first_due",
        )
    )


def deposits_by_country(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return customer and VIP counts, deposits (INR, EUR) and customers per million, by country."""
    totals_df = (
        CUSTOMERS.read(spark, inputs)
        .join(_aggregate_deposits(spark, inputs), "customer_id", "left")
        .groupBy(F.col("country_code").alias("code"))
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if(F.col("is_vip") == policies.VIP).alias("n_vip"),
            F.sum("deposits").alias("deposits"),
        )
    )
    population = F.col("population")
    return (
        COUNTRIES.read(spark, inputs)
        .join(totals_df, "code", "left")
        .fillna(0, ["n_customers", "n_vip"])
        .select(
            "code",
            "country_name",
            "n_customers",
            "n_vip",
            as_total("deposits").alias("deposits"),
            convert_to_whole(as_total("deposits"), EUROS_PER_RUPEE).alias(
                "deposits_eur"
            ),
            F.when(population > 0, F.col("n_customers") * 1e6 / population).alias(
                "per_million"
            ),
        )
    )


def customer_json_export(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish one JSON document per customer with their accounts and loans, and read it back."""

    def collect_by_customer(
        spec: TableSpec, fields: Mapping[str, str], output_col: str
    ) -> DataFrame:
        records_df = spec.read(spark, inputs).dropna(subset="customer_id")
        entry = F.struct(
            *[F.col(column).alias(field) for column, field in fields.items()]
        )
        return collect_ordered_lists(
            records_df, "customer_id", [spec.key], entry, output_col
        )

    documents_df = (
        CUSTOMERS.read(spark, inputs)
        .join(
            collect_by_customer(ACCOUNTS, ACCOUNT_DETAILS, "account_list"),
            "customer_id",
            "left",
        )
        .join(
            collect_by_customer(LOANS, LOAN_DETAILS, "loan_list"), "customer_id", "left"
        )
        .select(
            "customer_id",
            "customer_name",
            *[
                F.coalesce(name, F.array()).alias(name)
                for name in ("account_list", "loan_list")
            ],
        )
    )
    with Output(spark, output).publish() as release:
        return release.json("customers", documents_df)


def _aggregate_deposits(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return (
        ACCOUNTS.read(spark, inputs)
        .groupBy("customer_id")
        .agg(F.count("*").alias("n_accounts"), F.sum("balance").alias("deposits"))
    )
