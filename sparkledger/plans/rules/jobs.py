"""Jobs that load a table, apply one rule, and publish the updated table, log and rejected rows.

The input is never modified and the three outputs are published atomically, so an interrupted job
is safe to rerun. If a `run_id` has already been published to the output, the job is a no-op and
returns that run's result, even when that result is passed back as its input. Without a `run_id`, a
job refuses to use its own output as input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkledger.functions.clock import DEFAULT_RUN_TIME, normalize_month
from sparkledger.functions.money import Number
from sparkledger.operators.loading import load
from sparkledger.operators.rules import Rule, apply_rule
from sparkledger.plans.rules import policies
from sparkledger.plans.rules.previews import rule_messages
from sparkledger.sources.catalog import ACCOUNTS, CUSTOMERS, EMPLOYEES
from sparkledger.sources.tables import Inputs, TableSpec
from sparkledger.storage.outputs import DraftRelease, Output, publish_table


def senior_discount_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    older_than: int = policies.SENIOR_AGE,
    points: Number = policies.DISCOUNT_POINTS,
    run_id: str | None = None,
) -> DataFrame:
    """Reduce the interest rate for customers above an age threshold, and log each discount."""
    rule = policies.discount_rule(older_than, points)
    spec = CUSTOMERS.limiting("customer_name")
    customers = run_rule(CUSTOMERS.read(spark, inputs), spec, rule, output, run_id)
    return customers.select(
        "customer_id", "customer_name", "age", "interest_rate", "message"
    )


def vip_promotion_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    above: Number = policies.VIP_BALANCE,
    run_id: str | None = None,
) -> DataFrame:
    """Flag customers with a balance above a threshold as VIP, and log each promotion."""
    rule = policies.promotion_rule(above)
    customers = run_rule(CUSTOMERS.read(spark, inputs), CUSTOMERS, rule, output, run_id)
    return customers.select(
        "customer_id", "customer_name", "balance", "is_vip", "message"
    )


def monthly_interest_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    month: str = f"{DEFAULT_RUN_TIME:%Y-%m}",
    rate: Number = policies.MONTHLY_RATE,
) -> DataFrame:
    """Credit monthly interest to savings accounts, at most once per month and output.

    Other account types skip validation and logging, and are published unchanged.
    """
    rule = policies.interest_rule(rate)
    accounts = ACCOUNTS.read(spark, inputs)
    savings = accounts.filter(rule.applies)
    non_savings = accounts.filter(~rule.applies.eqNullSafe(True))
    updated = run_rule(
        savings, ACCOUNTS, rule, output, normalize_month(month), untouched=non_savings
    )
    return updated.filter(rule.applies).select(
        "account_id", "account_holder", "balance", "message"
    )


def department_bonus_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    department: str = policies.BONUS_DEPARTMENT,
    percent: Number = policies.BONUS_PERCENT,
    run_id: str | None = None,
) -> DataFrame:
    """Raise one department's salaries by a percentage, and log each raise."""
    rule = policies.bonus_rule(department, percent)
    return run_rule(EMPLOYEES.read(spark, inputs), EMPLOYEES, rule, output, run_id)


def rule_change_log(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish a combined dry-run audit log for the four rules without modifying any table."""
    return publish_table(rule_messages(spark, inputs), output, "change_log").drop(
        "message"
    )


def run_rule(
    df: DataFrame,
    spec: TableSpec,
    rule: Rule,
    output: str | None,
    run_id: str | None = None,
    untouched: DataFrame | None = None,
) -> DataFrame:
    """Apply `rule` and publish `rejected`, `log` and the `spec.name` table with a `message` column.

    Rows in `untouched` bypass validation and the rule, and are unioned into the published table.
    """

    def write_outputs(release: DraftRelease) -> None:
        load_result = load(df, spec)
        updated = apply_rule(load_result.accepted, rule, log_as="message")
        if untouched is not None:
            updated = updated.unionByName(untouched, allowMissingColumns=True)
        release.table("rejected", load_result.rejected)
        release.lines("log", release.table(spec.name, updated), "message")

    run_key = run_id and f"{rule.name}/{run_id}"
    guarded_input = None if rule.idempotent else df
    return (
        Output(df.sparkSession, output)
        .publish_once(run_key, write_outputs, guarded_input)
        .read(spec.name)
    )
