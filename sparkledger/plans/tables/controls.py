"""Table-level data quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.sources import catalog
from sparkledger.sources.tables import Inputs, TableSpec

COUNTED_TABLES = (
    catalog.CUSTOMERS,
    catalog.ACCOUNTS,
    catalog.LOANS,
    catalog.EMPLOYEES,
    catalog.TRANSFERS,
    catalog.CUSTOMER_FEED,
    catalog.REQUESTS,
    catalog.UI_EVENTS,
)


def table_row_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return control totals for a load: each table's row count and exact distinct key count."""
    counts = [
        spec.read(spark, inputs).agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct(spec.key).alias("n_keys"),
        )
        for spec in COUNTED_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def orphan_references(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return foreign key values with no matching customer or account, and their row counts."""
    customer_refs = [
        _unpivot_foreign_keys(spec, spec.read(spark, inputs), "customer_id")
        for spec in (catalog.ACCOUNTS, catalog.LOANS, catalog.USERS)
    ]
    account_cols = ("from_account_id", "to_account_id")
    transfers = catalog.TRANSFERS.read_once(spark, inputs, *account_cols)

    def find_orphans(references: DataFrame, parent_spec: TableSpec) -> DataFrame:
        ref_counts = references.groupBy(*references.columns).agg(
            F.count("*").alias("n_rows")
        )
        join_condition = F.col("missing_id") == F.col(parent_spec.key)
        return ref_counts.join(
            parent_spec.read(spark, inputs), join_condition, "left_anti"
        )

    return find_orphans(
        reduce(DataFrame.unionByName, customer_refs), catalog.CUSTOMERS
    ).unionByName(
        find_orphans(
            _unpivot_foreign_keys(catalog.TRANSFERS, transfers, *account_cols),
            catalog.ACCOUNTS,
        )
    )


def _unpivot_foreign_keys(spec: TableSpec, df: DataFrame, *columns: str) -> DataFrame:
    with_table_name = df.withColumn("table_name", F.lit(spec.name))
    return with_table_name.unpivot(
        "table_name", list(columns), "column_name", "missing_id"
    ).dropna()
