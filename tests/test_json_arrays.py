"""Tests for parsing numeric values and long strings in JSON files."""

from __future__ import annotations

from decimal import Decimal

import pytest

from sparkledger.errors import UnreadableFilesError
from sparkledger.functions.money import MONEY
from sparkledger.plans.feeds.json_feeds import read_feed_records
from sparkledger.sources.json_arrays import JsonField, parse_json_arrays
from sparkledger.sources.landed import explode_records
from tests.support import collect_sorted_rows

MAX_BIGINT = 2**63 - 1


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "int",
            {"7": 7, "-0": 0, "7.0": 7, "1e3": 1000, "2147483648": None, '"7"': None},
        ),
        ("int", {"7.5": None, "1e-30": None, "1e999": None, "true": None, "[7]": None}),
        (
            "int",
            {
                '{"a": 1, "a": 2}': None,
                '[{"a": 1, "a": 2}]': None,
                "9" * 1200: None,
                "1": 1,
            },
        ),
        (
            "int",
            {
                '2, "extra": ' + "9" * 1200: 2,
                '3, "deep": ' + "[" * 1500 + "]" * 1500: 3,
            },
        ),
        (
            "bigint",
            {
                str(MAX_BIGINT): MAX_BIGINT,
                str(MAX_BIGINT + 1): None,
                f"{MAX_BIGINT}.5": None,
            },
        ),
        (
            MONEY,
            {
                "9999999999999999.99999999": Decimal("9999999999999999.99999999"),
                "1e16": None,
            },
        ),
        (MONEY, {"0.000000015": Decimal("0.00000002"), "4.5E2": 450, '""': None}),
    ],
)
def test_numeric_field_is_null_unless_value_fits_column_type(spark, kind, values):
    json_text = "[" + ",".join(f'{{"n": {literal}}}' for literal in values) + "]"
    files_df = spark.createDataFrame([(1, json_text)], "file_id int, file_text string")
    parsed_df = explode_records(
        parse_json_arrays(files_df, {"n": JsonField("n", kind)})
    )
    assert collect_sorted_rows(parsed_df, "pos", "n") == list(
        enumerate(values.values(), start=1)
    )


def test_string_exceeding_default_parser_limit_is_read_in_full(spark):
    json_expr = """concat('[{"body": "', repeat('x', 21000000 + int(id)), '"}]')"""
    files_df = spark.range(1).selectExpr("id AS file_id", f"{json_expr} AS file_text")
    parsed_df = explode_records(
        parse_json_arrays(files_df, {"body": JsonField("body")})
    )
    assert collect_sorted_rows(parsed_df.selectExpr("length(body)")) == [(21_000_000,)]


def test_unreadable_files_are_logged_or_raise_in_strict_mode(spark, tmp_path, caplog):
    (tmp_path / "good.json").write_text(
        r'[{"id": {"a": 1, "a": 2}, "title": "\"id\": ["}]'
    )
    (tmp_path / "cut.json").write_text('[{"id": 1, "ti')  # Synthetic truncated JSON
    inputs = {"posts": str(tmp_path)}
    assert collect_sorted_rows(
        read_feed_records(spark, inputs), "post_id", "title"
    ) == [(None, '"id": [')]
    assert "1 unreadable files" in caplog.text and "cut.json" in caplog.text
    with pytest.raises(UnreadableFilesError, match="cut.json"):
        read_feed_records(spark, inputs, strict=True)
