"""Currency conversion results for the web app's converter form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions import currency
from sparkledger.functions.currency import RATES, Rate
from sparkledger.sources.catalog import UI_EVENTS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import publish_table


def converted_amounts(
    spark: SparkSession, inputs: Inputs, rates: Sequence[Rate] = RATES
) -> DataFrame:
    """Convert each submitted amount, returning an error message for unknown currencies."""
    submissions = (
        UI_EVENTS.read(spark, inputs)
        .filter(F.col("event_type") == "convert")
        .select(
            "event_id",
            currency.parse_amount(F.col("amount_text")).alias("amount"),
            currency.parse_currency(F.col("currency_text")).alias("currency"),
        )
        .distinct()
    )
    result = currency.convert_currency(F.col("amount"), F.col("currency"), rates)
    return submissions.withColumn("result", result).select(
        "event_id",
        "result.*",
        currency.format_conversion(F.col("result")).alias("result_text"),
    )


def currency_convert_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    rates: Sequence[Rate] = RATES,
) -> DataFrame:
    """Publish the conversion result for every form submission, including errors."""
    return publish_table(converted_amounts(spark, inputs, rates), output, "conversions")
