"""Read single records and ordered lists from XML country files, and look up countries by code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import or_zero
from sparkledger.functions.text import render_template
from sparkledger.operators.lookups import lookup_ignore_case, flag_existing_keys
from sparkledger.operators.ordering import number_rows
from sparkledger.plans.services import endpoints
from sparkledger.plans.services.details import item_requests
from sparkledger.session import cached
from sparkledger.sources.catalog import COUNTRIES
from sparkledger.sources.landed import (
    read_feed,
    explode_records,
    scan_records,
    unreadable_files,
)
from sparkledger.sources.tables import Inputs
from sparkledger.sources.xml_beans import parse_bean, parse_bean_list
from sparkledger.storage.outputs import Output
from sparkledger.storage.scratch import Scratch

# Bean ids to read, the column-to-property mapping, and the display template for a record.
RECORD_ID = "country"
LIST_ID = "countryList"
PROPERTIES = {"code": "code", "country_name": "name"}
DISPLAY_LINE = "Country: Country{{name='{country_name}', code='{code}'}}"

# Sort order used to concatenate the lists from all files.
LIST_ORDER = ("file_id", "pos")


def read_country_records(
    spark: SparkSession,
    inputs: Inputs,
    record_id: str = RECORD_ID,
    strict: bool = False,
) -> DataFrame:
    """Read each file's country record, if any. Log unreadable files, or raise if `strict`."""
    return scan_records(_parse_record_files(spark, inputs, record_id), strict).drop(
        "pos"
    )


def country_record_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    record_id: str = RECORD_ID,
) -> DataFrame:
    """Publish each file's country record as a display line and JSON, and list files without one."""
    records = F.col("records")
    status = F.when(records.isNull(), "unreadable").when(
        F.size(records) == 0, "no_record"
    )
    files_df = (
        _parse_record_files(spark, inputs, record_id)
        .withColumns({"status": status.otherwise("ok"), "record": F.get(records, 0)})
        .select("file_id", "file_path", "status", "problem", "record.*")
    )
    is_ok = F.col("status") == "ok"
    line = F.when(is_ok, render_template(DISPLAY_LINE, null="null"))
    with Output(spark, output).publish() as release:
        files_df = release.table("files", files_df.withColumn("line", line))
        documents_df = files_df.filter(is_ok).withColumnsRenamed(PROPERTIES)
        release.lines("lines", files_df, "line")
        release.json("records", documents_df.select("file_id", "name", "code"))
        problem_files_df = files_df.filter(~is_ok).select(
            "file_id", "file_path", "status", "problem"
        )
        release.table("problem_files", problem_files_df)
    return files_df.drop("file_path", "problem")


def read_country_list_entries(
    spark: SparkSession, inputs: Inputs, list_id: str = LIST_ID, strict: bool = False
) -> DataFrame:
    """Read each file's list entries and positions. Log unreadable files, or raise if `strict`."""
    return scan_records(_parse_list_files(spark, inputs, list_id), strict)


def country_list_scan(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    list_id: str = LIST_ID,
) -> DataFrame:
    """Publish the entries of all country lists, numbered through, and the unreadable files."""
    with (
        cached(_parse_list_files(spark, inputs, list_id)) as files_df,
        Scratch(spark) as scratch,
        Output(spark, output).publish() as release,
    ):
        release.table("unreadable_files", unreadable_files(files_df))
        entries_df = number_rows(
            explode_records(files_df), LIST_ORDER, "list_pos", scratch
        )
        return release.table(
            "entries", entries_df.select(*LIST_ORDER, "list_pos", *PROPERTIES)
        )


def country_answers(
    spark: SparkSession, inputs: Inputs, list_id: str = LIST_ID
) -> DataFrame:
    """Return the first list entry matching each request's country code, ignoring case."""
    return _lookup_requested_countries(
        spark, inputs, read_country_list_entries(spark, inputs, list_id)
    )


def country_lookup_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    list_id: str = LIST_ID,
) -> DataFrame:
    """Publish a JSON response for each country code request. Unmatched codes get null fields."""
    with (
        cached(_parse_list_files(spark, inputs, list_id)) as files_df,
        Output(spark, output).publish() as release,
    ):
        release.table("unreadable_files", unreadable_files(files_df))
        responses_df = _lookup_requested_countries(
            spark, inputs, explode_records(files_df)
        )
        written_df = release.json(
            "answers", responses_df.withColumnsRenamed(PROPERTIES)
        )
    return written_df.toDF(*responses_df.columns)


def country_source_mismatch(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the XML lists with the country table by case-insensitive country code."""
    match_key = F.struct(F.lower("code").alias("code_key"), "country_name").alias(
        "spelling"
    )
    countries_df = COUNTRIES.read(spark, inputs).select(match_key)
    entries_df = read_country_list_entries(spark, inputs).filter(
        F.col("code").isNotNull()
    )
    counts_df = flag_existing_keys(
        entries_df.groupBy(match_key).count(), countries_df, "spelling", "in_table"
    )

    is_match = F.col("in_table") & F.col("spelling.country_name").isNotNull()
    codes_df = (
        counts_df.unionByName(countries_df, allowMissingColumns=True)
        .groupBy("spelling.code_key")
        .agg(
            or_zero(F.sum("count")).alias("n_entries"),
            or_zero(F.sum(F.when(~is_match, F.col("count")))).alias("n_unmatched"),
            F.bool_or(F.col("count").isNull()).alias("has_row"),
        )
    )
    status = (
        F.when(F.col("n_entries") == 0, "table_only")
        .when(~F.col("has_row"), "xml_only")
        .when(F.col("n_unmatched") == 0, "agree")
        .otherwise("conflict")
    )
    return codes_df.select(
        "code_key", "n_entries", "n_unmatched", status.alias("status")
    )


def _parse_record_files(
    spark: SparkSession, inputs: Inputs, record_id: str
) -> DataFrame:
    return parse_bean(read_feed(spark, inputs, "country_record"), record_id, PROPERTIES)


def _parse_list_files(spark: SparkSession, inputs: Inputs, list_id: str) -> DataFrame:
    return parse_bean_list(
        read_feed(spark, inputs, "country_list"), list_id, PROPERTIES
    )


def _lookup_requested_countries(
    spark: SparkSession, inputs: Inputs, entries_df: DataFrame
) -> DataFrame:
    requests_df = item_requests(
        spark, inputs, endpoints.COUNTRY_ITEMS, "requested_code"
    )
    responses_df = lookup_ignore_case(
        requests_df, entries_df, "code", LIST_ORDER, by="requested_code"
    )
    return responses_df.select("request_id", "requested_code", "found", *PROPERTIES)
