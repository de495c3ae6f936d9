"""Dry-run previews of the rules on the stored tables. No rows are validated or written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import (
    MONEY,
    Number,
    as_total,
    multiply_money,
    to_decimal,
)
from sparkledger.operators.groups import lower_median
from sparkledger.operators.rules import apply_rule, change_log
from sparkledger.plans.rules import policies
from sparkledger.sources.catalog import ACCOUNTS, CUSTOMERS, EMPLOYEES
from sparkledger.sources.tables import Inputs


def discounted_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the customer table with the default senior discount applied."""
    return apply_rule(CUSTOMERS.read(spark, inputs), policies.discount_rule())


def promoted_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the customer table with the default VIP promotion applied."""
    return apply_rule(CUSTOMERS.read(spark, inputs), policies.promotion_rule())


def accounts_with_interest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the account table with one month of interest applied to savings accounts."""
    return apply_rule(ACCOUNTS.read(spark, inputs), policies.interest_rule())


def employees_with_bonus(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the employee table with the default department bonus applied."""
    return apply_rule(EMPLOYEES.read(spark, inputs), policies.bonus_rule())


def rule_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the old value, new value and log message for each row matched by the four rules."""
    rules = [
        (CUSTOMERS, policies.discount_rule()),
        (CUSTOMERS, policies.promotion_rule()),
        (ACCOUNTS, policies.interest_rule()),
        (EMPLOYEES, policies.bonus_rule()),
    ]
    logs = [
        change_log(spec.read(spark, inputs), rule, spec.key) for spec, rule in rules
    ]
    return reduce(DataFrame.unionByName, logs)


def interest_compounding(
    spark: SparkSession,
    inputs: Inputs,
    months: int = 12,
    rate: Number = policies.MONTHLY_RATE,
) -> DataFrame:
    """Project each savings account's balance over successive runs of the interest rule.

    Uses a fold instead of exponentiation so that each month is rounded as in a real run.
    """
    if months < 1:
        raise ValueError("months must be at least 1")

    def compound_month(balances: Column, _month: Column) -> Column:
        return F.array_append(
            balances, multiply_money(F.element_at(balances, -1), 1 + to_decimal(rate))
        )

    month_numbers = F.sequence(F.lit(1), F.lit(months))
    projected = (
        ACCOUNTS.read(spark, inputs)
        .filter(F.col("account_type") == policies.SAVINGS)
        .withColumn(
            "balances", F.aggregate(month_numbers, F.array("balance"), compound_month)
        )
        .withColumn("month_no", F.explode(month_numbers))
    )
    opening_balance = F.get("balances", F.col("month_no") - 1)
    closing_balance = F.get("balances", F.col("month_no"))
    interest = (closing_balance - opening_balance).cast(MONEY)
    return projected.select(
        "account_id",
        "month_no",
        interest.alias("interest"),
        closing_balance.alias("balance"),
    )


def payroll_bonus_cost(
    spark: SparkSession, inputs: Inputs, percent: Number = policies.BONUS_PERCENT
) -> DataFrame:
    """Compute the total payroll, exact median salary and projected bonus cost per department."""
    employees = EMPLOYEES.read(spark, inputs)
    bonus = multiply_money(F.col("salary"), to_decimal(percent) / 100)
    totals = employees.groupBy("department").agg(
        F.count("*").alias("headcount"),
        F.count("salary").alias("n_paid"),
        as_total(F.sum("salary")).alias("payroll"),
        as_total(F.sum(bonus)).alias("bonus_cost"),
    )
    medians = lower_median(employees, "department", "salary", "median_salary")
    medians = medians.withColumnRenamed("department", "of")
    return totals.join(
        medians, F.col("department").eqNullSafe(F.col("of")), "left"
    ).drop("of")
