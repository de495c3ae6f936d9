"""Tests that the schema audit finds every JSON feed field. The malformed payloads are synthetic."""

from __future__ import annotations

from sparkledger.plans.feeds.schema_audit import feed_schema_audit_job
from sparkledger.sources.catalog import LANDED_FILES
from sparkledger.sources.json_fields import count_fields
from sparkledger.storage.outputs import Output
from tests.support import (
    timestamp_at,
    collect_sorted_column,
    collect_sorted_rows,
    write_table,
)

INVALID_PAYLOADS = [
    None,
    "",
    "{}",
    "[{}, 1]",
    "[{}, null]",
    "[[{}]]",
    "[{}] x",
    '[{"id": NaN}]',
    '[{"id": 1,}]',
    '[{"id": 01}]',
    '[{"id": "two\nlines"}]',
    "[" * 100_000,
]


def test_audit_reports_field_stats_unreadable_files_and_schema_drift(
    spark, tmp_path, output, caplog
):
    early = timestamp_at(days=1)
    late = timestamp_at(days=2)
    nested_payload = '[{"id": 1, "meta": {"tags": ["a", "b", [true], {}]}, "meta.tags": []}, {"id": null}]'
    landed_files = [
        ("books", late, nested_payload),
        ("books", early, '[{"\\u0069d": {"lost": 1}, "id": 2}, {"id": "n/a"}]'),
        ("books", timestamp_at(days=9), " [] "),
        ("offices", early, '[{"rent": 1e999}, {}]'),
        ("offices", late, '[{"rent": 1e999}, {}]'),
        ("Books", early, '[{"other": 1}]'),
        *[("books", early, payload) for payload in INVALID_PAYLOADS],
    ]
    rows = [
        (n, feed, f"{n}.json", *rest) for n, (feed, *rest) in enumerate(landed_files)
    ]
    fields = feed_schema_audit_job(
        spark, write_table(tmp_path, LANDED_FILES, rows), output
    )
    assert collect_sorted_rows(fields) == [
        ("books", "id", "null", 1, 1, 1, 0.25, late, late),
        ("books", "id", "number", 2, 2, 2, 0.5, early, late),
        ("books", "id", "string", 1, 1, 1, 0.25, early, early),
        ("books", "meta", "object", 1, 1, 1, 0.25, late, late),
        ("books", "meta.tags", "array", 2, 1, 1, 0.25, late, late),
        ("books", "meta.tags[]", "array", 1, 1, 1, 0.25, late, late),
        ("books", "meta.tags[]", "object", 1, 1, 1, 0.25, late, late),
        ("books", "meta.tags[]", "string", 2, 1, 1, 0.25, late, late),
        ("books", "meta.tags[][]", "boolean", 1, 1, 1, 0.25, late, late),
        ("offices", "rent", "number", 2, 2, 2, 0.5, early, late),
    ]
    release = Output(spark, output).latest()
    assert collect_sorted_column(release.read("unreadable_files"), "file_id") == list(
        range(6, len(rows))
    )
    assert f"{len(INVALID_PAYLOADS)} unreadable files" in caplog.text
    schema_drift = collect_sorted_rows(
        release.read("not_loaded"), "finding", "field_path", "value_kind"
    )
    extra_fields = [
        ("extra_field", *row[1:3])
        for row in collect_sorted_rows(fields)
        if row[1].startswith("meta")
    ]
    assert schema_drift == [*extra_fields, ("unexpected_kind", "id", "string")]


def test_count_fields_handles_unusual_keys_large_numbers_and_deep_nesting(spark):
    nested_arrays = "[" * 1500 + "]" * 1500
    payload = f'[{{"": {{"": 1}}, "\\ud83d\\ude00 \\ud83d": {"9" * 5000}, "deep": {nested_arrays}}}]'
    [(_, record_count, fields)] = collect_sorted_rows(
        count_fields(spark.createDataFrame([(payload,)], ["file_text"]))
    )
    expected = {"": "object", ".": "number", "😀 �": "number"}
    expected |= {"deep" + "[]" * depth: "array" for depth in range(1500)}
    assert {field["field_path"]: field["value_kind"] for field in fields} == expected
    assert record_count == 1


def test_audit_supports_feed_selection_and_directory_inputs(spark, tmp_path):
    rows = [
        (n, feed, "a.json", timestamp_at(), '[{"id": 1}]')
        for n, feed in enumerate(["posts", "books"])
    ]
    table_path = LANDED_FILES.path(write_table(tmp_path, LANDED_FILES, rows))
    (tmp_path / "trains").mkdir()
    (tmp_path / "trains" / "a.json").write_text('[{"late": true}]')
    inputs = {"landed_files": table_path, "trains": str(tmp_path / "trains")}
    fields = feed_schema_audit_job(spark, inputs, feeds=["trains", "books", "trains"])
    actual = collect_sorted_rows(fields, "feed", "field_path", "n_values")
    assert actual == [("books", "id", 1), ("trains", "late", 1)]
