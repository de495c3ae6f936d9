"""Tests for JDBC reads, using a Derby database embedded in the Spark driver JVM."""

from __future__ import annotations

from decimal import Decimal

import pytest
from sparkledger.plans.countries.report import country_report_job
from sparkledger.sources.catalog import ACCOUNTS
from tests.support import collect_sorted_column

URL = "jdbc:derby:memory:bank"

# Two key clusters between the bigint bounds: equal strides would put nearly all rows in one partition.
KEYS = [-(2**63), *range(300), *range(10**15, 10**15 + 700, 7), 2**63 - 1]
VALUES = [
    ("007", 1, " Zoë 😀 ", "", Decimal("0.00000001")),
    (None, None, None, None, None),
    ("", -1, "x" * 2000, "savings", Decimal("-9999999999999999.99999999")),
]
ROWS = [(key, *VALUES[index % 3]) for index, key in enumerate(KEYS)]


@pytest.fixture(scope="module", autouse=True)
def database(spark, tmp_path_factory):
    java = spark._jvm.java
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    connection = java.sql.DriverManager.getConnection(f"{URL};create=true")
    columns_ddl = ACCOUNTS.schema.replace("`", "").replace("string", "clob")
    for statement in (
        f"CREATE TABLE bank_accounts ({columns_ddl}, PRIMARY KEY (account_id))",
        f"CREATE TABLE no_accounts ({columns_ddl})",
        "CREATE TABLE lands (code char(3), country_name varchar(9), population bigint,"
        " capital varchar(9), currency varchar(9))",
        "INSERT INTO lands VALUES ('AAA', 'Alpha', 12, NULL, '')",
    ):
        connection.createStatement().executeUpdate(statement)
    connection.close()
    spark.createDataFrame(ROWS, ACCOUNTS.schema).write.jdbc(
        URL, "bank_accounts", mode="append"
    )


def test_country_report_reads_from_jdbc_source(spark):
    [block] = collect_sorted_column(
        country_report_job(spark, URL, database_table="lands"), "report_block"
    )
    assert block.splitlines()[1:5] == [
        "Country Name: Alpha",
        "Population: 12",
        "Capital: null",
        "Currency: ",
    ]
