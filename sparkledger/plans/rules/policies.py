"""The bank's four bulk update rules, shared by the jobs, previews and monthly close."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sparkledger.functions.money import (
    Number,
    decimal_literal,
    multiply_money,
    to_decimal,
)
from sparkledger.functions.text import plain_number, render_template
from sparkledger.operators.rules import Rule

# Default rule parameters.
SENIOR_AGE = 60
DISCOUNT_POINTS = Decimal(1)
VIP_BALANCE = Decimal(10000)
MONTHLY_RATE = Decimal("0.01")
BONUS_DEPARTMENT = "HR"
BONUS_PERCENT = Decimal(10)

# Log message templates, rendered for each matched row.
DISCOUNT_MESSAGE = (
    "{points}% discount applied for: {customer_name} (Customer ID: {customer_id})"
)
PROMOTION_MESSAGE = "Promoted to VIP: {customer_name} (Customer ID: {customer_id})"
INTEREST_MESSAGE = "Interest applied for Account ID: {account_id}"
BONUS_MESSAGE = "Bonus applied to Employee ID: {emp_id}"

SAVINGS = "savings"
VIP = "Y"


def discount_rule(
    older_than: int = SENIOR_AGE, points: Number = DISCOUNT_POINTS
) -> Rule:
    """Build a rule that lowers seniors' interest rate by percentage points, with no lower bound."""
    return Rule(
        "senior_discount",
        F.col("age") > older_than,
        {"interest_rate": F.col("interest_rate") - decimal_literal(points)},
        render_template(DISCOUNT_MESSAGE, points=plain_number(decimal_literal(points))),
    )


def promotion_rule(threshold: Number = VIP_BALANCE, balance: str = "balance") -> Rule:
    """Build a rule that sets the VIP flag where the `balance` column exceeds `threshold`.

    Existing VIP flags are never cleared.
    """
    return Rule(
        "vip_promotion",
        F.col(balance) > decimal_literal(threshold),
        {"is_vip": F.lit(VIP)},
        render_template(PROMOTION_MESSAGE),
        idempotent=True,
    )


def interest_rule(rate: Number = MONTHLY_RATE) -> Rule:
    """Build a rule that applies monthly interest to savings accounts, including overdrawn ones.

    Balances are not rounded to cents.
    """
    return Rule(
        "monthly_interest",
        F.col("account_type") == SAVINGS,
        {"balance": multiply_money(F.col("balance"), 1 + to_decimal(rate))},
        render_template(INTEREST_MESSAGE),
    )


def bonus_rule(
    department: str = BONUS_DEPARTMENT, percent: Number = BONUS_PERCENT
) -> Rule:
    """Build a rule that raises salaries in `department` (exact match) by `percent`."""
    return Rule(
        "department_bonus",
        F.col("department") == department,
        {"salary": multiply_money(F.col("salary"), 1 + to_decimal(percent) / 100)},
        render_template(BONUS_MESSAGE),
    )
