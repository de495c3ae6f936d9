"""Annuity formulas for loans repaid in equal instalments. Rates are per period, as fractions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWTON_STEPS = 8

# Below this interest-to-principal ratio, the first-order approximation is effectively exact.
_NEAR_ZERO_THRESHOLD = 1e-7


def instalment(principal: Column, rate: Column, periods: Column) -> Column:
    """Return the periodic payment for a loan. The rate may be zero or negative but must exceed -1."""
    return F.when(rate == 0, principal / periods).otherwise(
        principal * rate / _one_minus_discount_factor(rate, periods)
    )


def implied_rate(principal: Column, payment: Column, periods: Column) -> Column:
    """Return the rate implied by positive integer payments, or null if they total less than the principal.

    The instalment is convex in the rate, with a slope between 0.5 and 1. Starting from the
    interest-only rate, Newton's method therefore converges in a few iterations for any loan term.
    """
    interest_ratio = (payment.cast("decimal(20,0)") * periods - principal).cast(
        "double"
    ) / principal
    payment_ratio = payment / principal

    def apply_newton_step(rate: Column, _step: Column) -> Column:
        discount = _one_minus_discount_factor(rate, periods)
        derivative = (
            1 - rate * periods * (1 - discount) / (1 + rate) / discount
        ) / discount
        return rate - (rate / discount - payment_ratio) / derivative

    steps = F.array_repeat(F.lit(0), _NEWTON_STEPS)
    newton_rate = F.when(
        interest_ratio >= _NEAR_ZERO_THRESHOLD,
        F.aggregate(steps, payment_ratio, apply_newton_step),
    )
    return newton_rate.when(interest_ratio >= 0, 2 * interest_ratio / (periods + 1.0))


def _one_minus_discount_factor(rate: Column, periods: Column) -> Column:
    """Compute 1 - (1 + rate) ^ -periods in a form that is numerically stable for rates near zero."""
    return -F.expm1(-F.log1p(rate) * periods)
