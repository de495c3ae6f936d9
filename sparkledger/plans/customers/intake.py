"""Validate and ingest new customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.errors import ControlTotalError
from sparkledger.operators.loading import (
    validate_rows,
    keep_first_of_key,
    load,
    split_by_reason,
    find_violations,
)
from sparkledger.plans.customers.changes import is_save
from sparkledger.sources.catalog import CUSTOMER_FEED, CUSTOMERS
from sparkledger.sources.delimited import (
    extract_data_lines,
    count_header_columns,
    parse_lines,
)
from sparkledger.sources.landed import read_feed
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import Output, publish_table
from sparkledger.storage.scratch import Scratch

CUSTOMER_INTAKE_SPEC = CUSTOMERS.select(
    "customer_id", "customer_name", "balance", "is_vip"
)


def customer_load_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Load incoming CSV files into a new customer table, quarantining invalid lines and files.

    The first valid line for each id is loaded. Nothing is published unless every data line is
    either loaded or rejected. A rerun overwrites the table instead of appending to it.
    """
    files_df = read_feed(spark, inputs, "customer_rows")
    spec = CUSTOMER_INTAKE_SPEC
    unreadable_df = files_df.filter(count_header_columns(spec).isNull()).select(
        "file_id", "file_path", F.lit("no_valid_header").alias("reason")
    )
    with Scratch(spark) as scratch, Output(spark, output).publish() as release:
        parsed_df = validate_rows(
            parse_lines(extract_data_lines(files_df, spec), spec), spec
        )
        lines_df, input_count = scratch.keep_measured(parsed_df, F.count("*"))
        lineage_cols = ["file_id", "line_no"]
        valid_df, invalid_df = split_by_reason(
            keep_first_of_key(lines_df, spec.key, lineage_cols)
        )

        loaded_df = release.table(
            "customers", valid_df.select(*spec.columns, *lineage_cols)
        )
        rejected_df = release.table(
            "rejected", invalid_df.select(*lineage_cols, "line", "reason")
        )
        release.table("unreadable_files", unreadable_df)
        if (output_count := loaded_df.count() + rejected_df.count()) != input_count:
            raise ControlTotalError(
                f"read {input_count} data lines but accounted for {output_count}"
            )
    return loaded_df


def constraint_check(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish every key and length violation that inserting the feed's saves would cause."""
    inserts_df = _read_inserts(spark, inputs, *CUSTOMERS.max_bytes)
    violations_df = find_violations(
        inserts_df, CUSTOMERS, into=CUSTOMERS.read(spark, inputs)
    )
    report_df = violations_df.select(
        "change_id", "column_name", "violation", "customer_id"
    )
    return publish_table(report_df, output, "violations")


def customers_after_inserts(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Insert the feed's saves, and publish the customer table and rows that violate a constraint.

    The inserts omit the VIP flag, so new customers get its default value.
    """
    insert_cols = [name for name in CUSTOMERS.values if name not in CUSTOMERS.defaults]
    inserts_df = _read_inserts(spark, inputs, *insert_cols).drop("change_id")
    load_result = load(inserts_df, CUSTOMERS, into=CUSTOMERS.read(spark, inputs))
    with Output(spark, output).publish() as release:
        release.table("rejected", load_result.rejected)
        return release.table(CUSTOMERS.name, load_result.accepted)


def _read_inserts(spark: SparkSession, inputs: Inputs, *columns: str) -> DataFrame:
    saves_df = CUSTOMER_FEED.read(spark, inputs).filter(is_save())
    return saves_df.select("change_id", "customer_id", *columns).distinct()
