"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from sparkledger.cli import build_parser, main
from sparkledger.errors import RunIdRequiredError
from sparkledger.sources.catalog import (
    ACCOUNTS,
    CUSTOMERS,
    EMPLOYEES,
    TRANSFERS,
    UI_EVENTS,
)
from sparkledger.storage.outputs import Output
from tests.support import START, collect_sorted_rows, write_table


def test_job_reads_output_of_upstream_job(spark, tmp_path, output, capsys):
    input_dir = write_table(tmp_path, CUSTOMERS, [(1, "Asha", 55, 9, 600, "N")])
    upstream_output = str(tmp_path / "first")
    main(
        [
            "senior_discount_job",
            input_dir,
            upstream_output,
            "--older-than",
            "50",
            "--points",
            "0.5",
        ]
    )
    main(
        [
            "vip_promotion_job",
            input_dir,
            output,
            "--after",
            upstream_output,
            "--above",
            "500",
        ]
    )

    table_paths = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    customers_df = spark.read.parquet(table_paths[CUSTOMERS.name])
    assert collect_sorted_rows(customers_df, "interest_rate", "is_vip") == [
        (Decimal("8.5"), "Y")
    ]


@pytest.mark.parametrize(
    ("command", "spec", "column"),
    [
        ("senior_discount_job", CUSTOMERS, "interest_rate"),
        ("keyed_rate_update", CUSTOMERS, "interest_rate"),
        ("department_bonus_job", EMPLOYEES, "salary"),
        (
            "transfer_funds_job --source 1 --destination 2 --amount 5",
            ACCOUNTS,
            "balance",
        ),
        ("transfer_replay", ACCOUNTS, "balance"),
    ],
)
def test_job_reading_its_own_output_is_idempotent_per_run_id(
    spark, tmp_path, output, command, spec, column
):
    write_table(tmp_path, CUSTOMERS, [(1, "Asha", 65, 9)])
    write_table(tmp_path, EMPLOYEES, [(1, "Asha", "HR", 100)])
    write_table(tmp_path, ACCOUNTS, [(1, "1", 1, "Asha", "savings", 20000)])
    input_dir = write_table(tmp_path, TRANSFERS, [(1, START, START, 1, 2, 5)])

    def run_job(*options: str) -> list:
        main([*command.split(), input_dir, output, *options])
        return collect_sorted_rows(Output(spark, output).read(spec.name), column)

    first_result = run_job()
    with pytest.raises(RunIdRequiredError):
        run_job("--after", output)
    second_result = run_job("--after", output, "--run-id", "july")
    assert (
        first_result != second_result == run_job("--after", output, "--run-id", "july")
    )


def test_publishes_report_by_name_and_accepts_table_path_overrides(
    spark, tmp_path, output
):
    input_dir = write_table(
        tmp_path, UI_EVENTS, [(1, START, START, 5, "convert", "3", "Yen")]
    )
    path_args = ["unused", output, "--tables", f"ui_events={UI_EVENTS.path(input_dir)}"]
    main(["current_counters", *path_args])
    main(["currency_convert_job", *path_args, "--rates", "yen:0.5:INR"])
    assert collect_sorted_rows(Output(spark, output).read("current_counters")) == [
        (5, 0, 0, 0)
    ]
    assert collect_sorted_rows(Output(spark, output).read("conversions")) == [
        (1, 2, "INR", "2 INR")
    ]


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        (
            "month_end_close a b --closing-time 2025-08-01",
            "closing_time",
            datetime(2025, 8, 1),
        ),
        (
            "access_audit_job a b --rules /x=A /y/**=B",
            "rules",
            {"/x": "A", "/y/**": "B"},
        ),
        (
            "transfer_funds_job a b --source 1 --destination 2 --amount 3 --strict",
            "strict",
            True,
        ),
        ("sorted_account_pages a b --page 3", "page", 3),
    ],
)
def test_options_are_parsed_as_their_parameter_types(arguments, name, value):
    assert getattr(build_parser().parse_args(arguments.split()), name) == value


@pytest.mark.parametrize(
    "arguments",
    [
        "vip_promotion_job a b --above lots",
        "monthly_interest_job a b",
        "transfer_funds_job a b",
    ],
)
def test_invalid_numbers_and_missing_required_options_are_usage_errors(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())
