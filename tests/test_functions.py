"""Edge case tests for column functions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkledger.functions.clock import micros_between, timestamp_literal, period_number
from sparkledger.functions.currency import convert_to_whole
from sparkledger.functions.money import (
    MONEY,
    TOTAL,
    decimal_literal,
    ratio,
    multiply_money,
)
from sparkledger.functions.text import plain_number, render_template


@pytest.fixture
def values(spark):
    def evaluate(*columns: Column) -> list:
        return list(spark.range(1).select(*columns).first())

    return evaluate


def test_plain_number_omits_exponent_and_trailing_zeros(values):
    literals = ["5000", "0", "0.5", "-12.25", "0.00000001", "9999999999999999.99999999"]
    assert (
        values(*[plain_number(decimal_literal(text).cast(MONEY)) for text in literals])
        == literals
    )


def test_render_template_uses_configured_null_placeholder(values):
    null = F.lit(None)
    assert values(
        render_template("{{{a}}}", a=null), render_template("{a}!", "null", a=null)
    ) == ["{}", "null!"]


def test_products_are_rounded_once_with_ties_away_from_zero(values):
    exact_half = multiply_money(decimal_literal("-0.0000005").cast(MONEY), "1.01")
    just_below_half = convert_to_whole(
        decimal_literal("39.99999999").cast(TOTAL), "0.0125"
    )
    assert values(exact_half, just_below_half) == [Decimal("-0.00000051"), 0]


def test_multiply_money_rejects_factor_with_excess_precision(spark):
    with pytest.raises(ValueError, match="digits"):
        multiply_money(F.lit(1), "1.00000000000001")


def test_ratio_handles_rounding_zero_divisor_and_int_overflow(values):
    pairs = [(284, 3), (201, 200), (-201, 200), (-1, 1000), (1, 0), (-(2**31), -1)]
    expected = ["94.67", "1.01", "-1.01", "0.00", None, "2147483648.00"]
    assert (
        values(*[ratio(F.lit(a), F.lit(b)).cast("string") for a, b in pairs])
        == expected
    )


def test_time_arithmetic_ignores_dst_in_session_time_zone(values):
    before_dst = datetime(2025, 3, 9, 1, 30)
    in_dst_gap = datetime(2025, 3, 9, 2, 30, 0, 1)
    tz_aware = datetime(2025, 3, 9, 7, tzinfo=timezone(timedelta(hours=5, minutes=30)))
    assert values(
        micros_between(timestamp_literal(before_dst), timestamp_literal(in_dst_gap)),
        micros_between(timestamp_literal(before_dst), timestamp_literal(tz_aware)),
        period_number(
            timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999999)),
            timedelta(days=1),
        ),
    ) == [3_600_000_001, 0, -1]
