"""Build responses to logged account and loan detail requests. Credentials are not checked."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.requests import addresses_item, path_argument
from sparkledger.operators.lookups import lookup_first
from sparkledger.plans.services import endpoints
from sparkledger.sources.catalog import ACCOUNTS, LOANS, REQUESTS
from sparkledger.sources.tables import Inputs, TableSpec
from sparkledger.storage.outputs import Output

# Response columns mapped to their JSON field names. The first column is the lookup key.
ACCOUNT_DETAILS = {
    "account_number": "number",
    "account_type": "type",
    "balance": "balance",
}
LOAN_DETAILS = {
    "loan_number": "number",
    "loan_type": "type",
    "loan": "loan",
    "emi": "emi",
    "tenure": "tenure",
}


def item_requests(
    spark: SparkSession, inputs: Inputs, prefix: str, key_col: str
) -> DataFrame:
    """Return deduplicated item requests under `prefix`, with the path parameter in `key_col`."""
    path = F.col("request_path")
    requests = REQUESTS.read_once(spark, inputs, "request_path").filter(
        addresses_item(path, prefix)
    )
    return requests.select("request_id", path_argument(path, prefix).alias(key_col))


def account_details(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a response per account request, using the oldest account if a number is duplicated."""
    return _lookup_details(
        spark, inputs, endpoints.ACCOUNT_ITEMS, ACCOUNTS, ACCOUNT_DETAILS
    )


def account_detail_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish a JSON response with number, type and balance for each account request."""
    return _publish_responses(account_details(spark, inputs), ACCOUNT_DETAILS, output)


def loan_detail_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish a JSON response with number, type, amount, instalment and tenure per loan request."""
    responses = _lookup_details(
        spark, inputs, endpoints.LOAN_ITEMS, LOANS, LOAN_DETAILS
    )
    return _publish_responses(responses, LOAN_DETAILS, output)


def _lookup_details(
    spark: SparkSession,
    inputs: Inputs,
    prefix: str,
    spec: TableSpec,
    fields: Mapping[str, str],
) -> DataFrame:
    join_key, *detail_cols = fields
    requests = item_requests(spark, inputs, prefix, join_key)
    lookup_table = spec.read(spark, inputs).select(spec.key, *fields)
    responses = lookup_first(requests, lookup_table, join_key, order=[spec.key])
    return responses.select("request_id", join_key, "found", *detail_cols)


def _publish_responses(
    responses: DataFrame, fields: Mapping[str, str], output: str | None
) -> DataFrame:
    with Output(responses.sparkSession, output).publish() as release:
        published = release.json("answers", responses.withColumnsRenamed(dict(fields)))
    return published.toDF(*responses.columns)
