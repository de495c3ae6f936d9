"""Tests for loading rows and CSV files against a table spec. The malformed lines are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from sparkledger.errors import ControlTotalError
from sparkledger.operators.loading import load
from sparkledger.plans.customers import intake
from sparkledger.sources.catalog import LANDED_FILES
from sparkledger.storage.outputs import Output
from tests.support import START, collect_sorted_column, collect_sorted_rows, write_table

HEADER = "customer_id,customer_name,balance"


def write_landed_csv_files(folder, *file_contents: str | None) -> str:
    rows = [
        (n, "customer_rows", f"{n}.csv", START, text)
        for n, text in enumerate(file_contents)
    ]
    return write_table(folder, LANDED_FILES, rows)


def test_default_applies_to_missing_column_but_not_explicit_null(spark):
    missing_column_df = spark.createDataFrame(
        [("1", "")], "customer_id string, customer_name string"
    )
    explicit_null_df = spark.createDataFrame(
        [(2, None)], "customer_id int, is_vip string"
    )
    existing_df = load(missing_column_df, intake.CUSTOMER_INTAKE_SPEC).accepted
    combined_df = load(
        explicit_null_df, intake.CUSTOMER_INTAKE_SPEC, into=existing_df
    ).accepted
    assert collect_sorted_rows(combined_df) == [
        (1, None, None, "N"),
        (2, None, None, None),
    ]


def test_constraint_violations_are_rejected_with_reason(spark):
    rows = [
        (1, "taken"),
        (2, "twin"),
        (2, "twin"),
        (None, "keyless"),
        (3, "é" * 26),
        (4, "é" * 25),
    ]
    existing_df = spark.createDataFrame(
        [(1, "old", None, "N")], intake.CUSTOMER_INTAKE_SPEC.schema
    )
    inserts_df = spark.createDataFrame(rows, "customer_id bigint, customer_name string")
    load_result = load(inserts_df, intake.CUSTOMER_INTAKE_SPEC, into=existing_df)
    assert collect_sorted_column(load_result.accepted, "customer_id") == [1, 4]
    assert collect_sorted_rows(load_result.rejected, "customer_id", "reason") == [
        (None, "customer_id:null_key"),
        (1, "customer_id:existing_key"),
        (2, "customer_id:duplicate_key"),
        (2, "customer_id:duplicate_key"),
        (3, "customer_name:too_long"),
    ]


def test_csv_lines_are_loaded_or_rejected_with_file_and_line_number(
    spark, tmp_path, output
):
    long_name = '"' + '""x' * 50_000 + '"'
    lines = [
        '1,"Rao, ""A""",-0.5',
        "",
        '2,"open,1',
        "3,a",
        "x,a,1",
        ",a,1",
        f"4,{long_name},1",
    ]
    second_csv = f"{HEADER},is_vip\r\n001,again,1,Y\r\n4, padded ,,\r\n"
    inputs = write_landed_csv_files(
        tmp_path, "\n".join([HEADER, *lines]), second_csv, None, "id,name\n5,a"
    )

    assert collect_sorted_rows(intake.customer_load_job(spark, inputs, output)) == [
        (1, 'Rao, "A"', Decimal("-0.5"), "N", 0, 2),
        (4, " padded ", None, None, 1, 3),
    ]
    assert collect_sorted_rows(
        Output(spark, output).read("rejected"), "file_id", "line_no", "reason"
    ) == [
        (0, 4, "bad_quoting"),
        (0, 5, "wrong_field_count"),
        (0, 6, "customer_id:not_a_number"),
        (0, 7, "customer_id:null_key"),
        (0, 8, "customer_name:too_long"),
        (1, 2, "customer_id:duplicate_key"),
    ]
    assert collect_sorted_column(
        Output(spark, output).read("unreadable_files"), "file_id"
    ) == [2, 3]


def test_load_is_not_published_on_row_count_mismatch(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(
        intake, "keep_first_of_key", lambda df, *_: df.filter("line_no = 2")
    )
    with pytest.raises(ControlTotalError):
        intake.customer_load_job(
            spark, write_landed_csv_files(tmp_path, f"{HEADER}\n1,a,1\n2,b,2"), output
        )
    assert not Output(spark, output).latest().has("customers")
