"""Render the country table as a text report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.text import render_template
from sparkledger.sources.catalog import COUNTRIES
from sparkledger.sources.jdbc import DatabaseTable
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import Output

# Report heading and the template for each country's text block.
HEADING = "Country Data : "
COUNTRY_TEMPLATE = """\
Country Code: {code}
Country Name: {country_name}
Population: {population}
Capital: {capital}
Currency: {currency}
-------------------------------"""


def country_report_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    database_table: str = COUNTRIES.name,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish a labelled text block per country. `inputs` may also be a JDBC URL.

    The report is sorted, so the heading comes first when its files are read in name order. Each
    block is a single row, so it is never split across files.
    """
    if str(inputs).startswith("jdbc:"):
        countries_df = DatabaseTable(
            spark, inputs, database_table, properties or {}
        ).read(COUNTRIES)
    else:
        countries_df = COUNTRIES.read(spark, inputs)
    heading_df = spark.range(1).select(F.lit(HEADING).alias("report_block"))
    with Output(spark, output).publish() as release:
        block = render_template(COUNTRY_TEMPLATE, null="null").alias("report_block")
        blocks_df = release.table("blocks", countries_df.select("code", block))
        report_df = blocks_df.unionByName(heading_df, allowMissingColumns=True)
        release.text(
            "report", report_df.orderBy(F.asc_nulls_first("code")), "report_block"
        )
    return blocks_df
