"""Find customers by key, query by example or fuzzy matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.text import MATCH_MODES
from sparkledger.operators.keyed import (
    count_matches_by_example,
    filter_by_keys,
    count_rows,
)
from sparkledger.operators.similarity import pairs_within_one_edit
from sparkledger.operators.text_search import find_terms, paginate_matches
from sparkledger.plans.customers.changes import is_save
from sparkledger.plans.rules import policies
from sparkledger.sources.catalog import ACCOUNTS, CUSTOMER_FEED, CUSTOMERS, LOANS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import publish_table
from sparkledger.storage.scratch import Scratch

# Maps each case-sensitivity setting to the `ignore_case` values to search with.
CASE_SETTINGS = {"match": [False], "ignore": [True], "both": [False, True]}

PROBE_FIELDS = ("customer_name", "age", "is_vip", "country_code")

# Blocking keys: duplicate customers must match exactly on these and approximately on name.
IDENTITY_FIELDS = ("age", "country_code")


def senior_customers(
    spark: SparkSession, inputs: Inputs, older_than: int = policies.SENIOR_AGE
) -> DataFrame:
    """Return customers older than the given age. The predicate is pushed down to the scan."""
    return CUSTOMERS.read(spark, inputs).filter(F.col("age") > older_than)


def vip_count(
    spark: SparkSession, inputs: Inputs, country_code: str | None = None
) -> DataFrame:
    """Count VIP customers, optionally filtered by country."""
    filters = {"is_vip": policies.VIP, "country_code": country_code}
    return count_rows(CUSTOMERS.read(spark, inputs), filters)


def customers_with_loans(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row for each customer with at least one loan."""
    return filter_by_keys(
        CUSTOMERS.read(spark, inputs), LOANS.read(spark, inputs), "customer_id"
    )


def customers_without_accounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return customers who have no account."""
    customers_df = CUSTOMERS.read(spark, inputs)
    accounts_df = ACCOUNTS.read(spark, inputs)
    return filter_by_keys(customers_df, accounts_df, "customer_id", present=False)


def match_example(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """For each save in the feed, count the customers matching all its non-null `PROBE_FIELDS`."""
    saves_df = CUSTOMER_FEED.read(spark, inputs).filter(is_save())
    probes_df = saves_df.select("change_id", *PROBE_FIELDS).distinct()
    matches_df = count_matches_by_example(
        probes_df, CUSTOMERS.read(spark, inputs), "customer_id", PROBE_FIELDS
    )
    return matches_df.select(
        "change_id", "n_matches", F.col("first_key").alias("first_customer_id")
    )


def similar_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find likely duplicate pairs: same age and country, and names within edit distance 1."""
    candidates_df = prepare_customers_for_matching(CUSTOMERS.read(spark, inputs))
    pairs_df = pairs_within_one_edit(
        candidates_df, "customer_id", "name", IDENTITY_FIELDS, Scratch(spark)
    )
    return pairs_df.toDF("low_customer_id", "high_customer_id", "distance")


def prepare_customers_for_matching(customers_df: DataFrame) -> DataFrame:
    """Add a normalized `name` column and drop customers missing a name or an identity field."""
    normalized_df = customers_df.withColumn("name", F.lower(F.trim("customer_name")))
    return normalized_df.filter(F.col("name") != "").dropna(subset=IDENTITY_FIELDS)


def customer_search_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    terms: Sequence[str] | None = None,
    modes: Sequence[str] = tuple(MATCH_MODES),
    case: str = "both",
    page_size: int = 20,
) -> DataFrame:
    """Search customer names for a batch of terms and publish paginated matches with totals.

    `terms` defaults to every customer name in the loans table and each word in those names.
    """
    if terms is None:
        name = F.col("customer_name")
        name_terms = F.explode(F.array_append(F.split(name, " "), name)).alias("term")
        terms_df = LOANS.read(spark, inputs).select(name_terms)
    else:
        terms_df = spark.createDataFrame([(term,) for term in terms], "term string")
    with Scratch(spark) as scratch:
        customers_df = CUSTOMERS.read(spark, inputs)
        pages_df = search_customers(
            terms_df, customers_df, scratch, modes, case, page_size
        )
        return publish_table(pages_df, output, "pages")


def search_customers(
    terms: DataFrame,
    customers_df: DataFrame,
    scratch: Scratch,
    modes: Sequence[str] = tuple(MATCH_MODES),
    case: str = "both",
    page_size: int = 20,
) -> DataFrame:
    """Return paginated `customer_ids` for each non-empty `term`, match mode and case setting."""
    if case not in CASE_SETTINGS or page_size < 1 or not modes:
        raise ValueError(
            f"need a mode, a positive page size, and a case of {list(CASE_SETTINGS)}"
        )
    modes = list(dict.fromkeys(modes))
    unique_terms_df = scratch.keep(
        terms.select("term").filter(F.col("term") != "").distinct()
    )
    searches_df = unique_terms_df.withColumn(
        "ignore_case", F.explode(F.lit(CASE_SETTINGS[case]))
    )
    matches_df = find_terms(
        searches_df, customers_df, "customer_id", "customer_name", modes, scratch
    )
    materialized_df = scratch.keep(matches_df)
    return paginate_matches(
        searches_df, materialized_df, "customer_id", modes, page_size, "customer_ids"
    )
