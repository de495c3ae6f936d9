"""Exact decimal arithmetic for monetary amounts.

Spark silently reduces the scale when a result would need more than 38 digits. Amounts are
therefore summed and subtracted as `SUBTOTAL`, and widened to `TOTAL` only in the last step.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,8)"
SUBTOTAL = "decimal(34,8)"
TOTAL = "decimal(38,8)"

# Maximum precision of a factor for its product with a MONEY value to stay exact.
MAX_FACTOR_DIGITS = 13

Number = Decimal | int | str


def to_decimal(value: Number) -> Decimal:
    """Convert a number to a Decimal via fixed-point notation, preserving its digits as written."""
    return Decimal(format(Decimal(str(value)), "f"))


def decimal_precision(value: Number) -> int:
    """Return the precision Spark infers for the value as a decimal literal."""
    _, digits, exponent = to_decimal(value).as_tuple()
    return max(len(digits), -exponent)


def decimal_literal(value: Number) -> Column:
    """Return a decimal literal. A Python float would promote the whole expression to double."""
    return F.lit(to_decimal(value))


def multiply_money(amount: Column, factor: Number) -> Column:
    """Multiply exactly, then round once to the eight decimal places of MONEY, half away from zero."""
    if decimal_precision(factor) > MAX_FACTOR_DIGITS:
        raise ValueError(f"{factor} has more than {MAX_FACTOR_DIGITS} digits")
    return (amount * decimal_literal(factor)).cast(MONEY)


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def as_total(value: Column | str) -> Column:
    """Cast a final sum to TOTAL, replacing the null from an empty sum with 0."""
    return or_zero(value).cast(TOTAL)


def parse_money(text: Column, whole_digits: int = 16) -> Column:
    """Parse a plain decimal string such as `-12.5`. Exponents, whitespace and non-ASCII digits yield null."""
    is_plain_decimal = text.rlike(
        rf"\A-?[0-9]{{1,{whole_digits}}}(?:\.[0-9]{{1,8}})?\z"
    )
    return F.when(is_plain_decimal, text.try_cast(MONEY))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide 32-bit integers, rounding half away from zero to two places. Division by zero yields null."""
    quotient = F.try_divide(
        numerator.cast("decimal(12,2)"), denominator.cast("decimal(12,2)")
    )
    return F.round(quotient, 2).cast("decimal(12,2)")
