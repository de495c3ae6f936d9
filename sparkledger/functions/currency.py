"""Currency conversion of user-entered amounts at fixed exchange rates."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkledger.functions.money import (
    Number,
    decimal_precision,
    decimal_literal,
    parse_money,
)
from sparkledger.functions.text import strip_white_space


class Rate(NamedTuple):
    """The conversion factor from the `source` currency to the target currency, `unit`."""

    source: str
    factor: Decimal
    unit: str


# Fixed exchange rates and the error message for unsupported currencies.
EUROS_PER_RUPEE = Decimal("0.0125")
RUPEES_PER_EURO = Decimal(80)
RATES = (Rate("rupees", EUROS_PER_RUPEE, "EUR"), Rate("euro", RUPEES_PER_EURO, "INR"))
UNKNOWN_CURRENCY_MESSAGE = "Please enter valid currency: Euro or Rupees"

_MAX_INPUT_DIGITS = 15


def convert_to_whole(amount: Column, factor: Number) -> Column:
    """Multiply `amount` by `factor` exactly, then round once to an integer, half away from zero."""
    # Narrow the amount so that the product fits 38 digits; otherwise Spark would round it twice.
    narrowed_amount = amount.cast(f"decimal({37 - decimal_precision(factor)},8)")
    return F.round(narrowed_amount * decimal_literal(factor), 0).cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse an amount from a form field, treating an empty string as 0."""
    return F.when(text == "", 0).otherwise(parse_money(text, _MAX_INPUT_DIGITS))


def parse_currency(text: Column) -> Column:
    """Trim and lowercase a currency name from a form field."""
    return F.lower(strip_white_space(text))


def convert_currency(
    amount: Column, currency: Column, rates: Sequence[Rate] = RATES
) -> Column:
    """Return a struct of the `converted` amount and its `unit`, or null if the currency has no rate."""

    def apply_rate(rate: Rate) -> Column:
        converted = convert_to_whole(amount, rate.factor)
        return F.struct(converted.alias("converted"), F.lit(rate.unit).alias("unit"))

    return F.coalesce(
        *[F.when(currency == rate.source.lower(), apply_rate(rate)) for rate in rates]
    )


def format_conversion(result: Column) -> Column:
    """Format a `convert_currency` result for display. A known currency with a null amount yields null."""
    formatted = F.concat(result["converted"].cast("string"), F.lit(" "), result["unit"])
    return F.when(result.isNull(), UNKNOWN_CURRENCY_MESSAGE).otherwise(formatted)
