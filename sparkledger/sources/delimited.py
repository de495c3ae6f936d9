"""Line-by-line CSV parsing, so that each malformed line can be identified and quarantined.

Spark's CSV reader repairs stray quotes and has no line numbers, so its loads cannot be audited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.labels import map_labels
from sparkledger.functions.money import MONEY, parse_money
from sparkledger.operators.ordering import explode_with_position
from sparkledger.sources.tables import TableSpec

_LINE_END = r"\r?\n"

# A field is either quoted, with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Field parsers by column type. Each returns null for invalid input.
_PARSERS = {
    "string": lambda text: text,
    "bigint": lambda text: F.when(
        text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint")
    ),
    MONEY: parse_money,
}


def count_header_columns(spec: TableSpec) -> Column:
    """Return the number of columns in a file's header, or null if it does not match the schema.

    A valid header lists the columns in order, and may omit trailing columns that have a default.
    """
    column_names = list(spec.columns)
    header_widths = {",".join(column_names): len(column_names)}
    while column_names[-1] in spec.defaults:
        column_names.pop()
        header_widths[",".join(column_names)] = len(column_names)
    return map_labels(F.get(F.split("file_text", _LINE_END, 2), 0), header_widths)


def extract_data_lines(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Return non-empty lines after a valid header as `file_id`, `width`, `line_no` and `line`."""
    valid_files = files.withColumn("width", count_header_columns(spec)).filter(
        F.col("width").isNotNull()
    )
    lines = explode_with_position(
        valid_files, ["file_id", "width"], F.split("file_text", _LINE_END), "line"
    )
    numbered_lines = lines.withColumnRenamed("pos", "line_no")
    return numbered_lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse `extract_data_lines` output into typed columns, setting `reason` on malformed lines.

    Empty fields become null and whitespace is not trimmed. A default applies only when the header
    omits its column.
    """
    raw_fields = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(f"({_FIELD}),")
    )
    unquoted_fields = F.when(
        F.col("line").rlike(_LINE), F.transform(raw_fields, _unquote)
    )

    typed_cols = {}
    reason = F.when(F.col("_texts").isNull(), "bad_quoting")
    reason = reason.when(F.size("_texts") != F.col("width"), "wrong_field_count")
    for index, (name, dtype) in enumerate(spec.columns.items()):
        text = F.get("_texts", index)
        default = F.lit(spec.defaults.get(name)).cast(dtype)
        typed_cols[name] = F.when(
            F.col("width") > index, _PARSERS[dtype](text)
        ).otherwise(default)
        reason = reason.when(
            text.isNotNull() & F.col(name).isNull(), f"{name}:not_a_number"
        )
    parsed = lines.withColumn("_texts", unquoted_fields).withColumns(typed_cols)
    return parsed.withColumn("reason", reason).drop("_texts", "width")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
