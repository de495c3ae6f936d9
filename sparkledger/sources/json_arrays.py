"""Parse files that each contain a single JSON array of objects."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "corrupt",
}
_INTEGER_TYPES = ("int", "bigint")


class JsonField(NamedTuple):
    """A JSON field's case-sensitive name and the Spark type of its output column."""

    name: str
    kind: str = "string"


def parse_json_arrays(
    files_df: DataFrame, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Replace `file_text` with `records`, an array of structs with one field per key in `fields`.

    Parsing is all-or-nothing: `records` is null unless the file is one well-formed array of objects.
    Extra fields are ignored. Missing fields and numbers that do not fit their type become null.
    """
    # Spark's parser treats a single object as an array and ignores anything after the first value.
    # Wrapping the text in an envelope that ends with a checksum forces it to parse the whole input.
    checksum = F.xxhash64("file_text")
    text = _mask_nested_number_fields(F.col("file_text"), fields)
    envelope = F.concat(
        F.lit('{"values":['),
        text,
        F.lit('],"end":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    fields_ddl = ",".join(
        f"`{field.name}`:{_raw_type(field)}" for field in fields.values()
    )
    schema = f"values array<array<struct<{fields_ddl}>>>, end bigint, corrupt string"
    parsed_df = files_df.withColumn(
        "_file", F.from_json(envelope, schema, _STRICT_JSON)
    )

    raw_records = F.get("_file.values", 0)
    is_valid = (
        F.col("_file.corrupt").isNull()
        & (F.col("_file.end") == checksum)
        & (F.size("_file.values") == 1)
        & F.forall(raw_records, lambda record: record.isNotNull())
    )

    def cast_record(record: Column) -> Column:
        return F.struct(
            *[
                _cast_value(record[f.name], f.kind).alias(name)
                for name, f in fields.items()
            ]
        )

    records = F.when(is_valid, F.transform(raw_records, cast_record))
    return parsed_df.withColumn("records", records).drop("file_text", "_file")


def _mask_nested_number_fields(text: Column, fields: Mapping[str, JsonField]) -> Column:
    """Rename numeric fields that contain an object or array so the parser skips them as extras.

    Parsed as a variant, such a value would fail the whole file if it had duplicate keys. The
    pattern cannot match inside a JSON string, where every quote is escaped.
    """

    def build_name_pattern(name: str) -> str:
        return "".join(rf"(?:\x{{{ord(c):x}}}|\\u(?i:{ord(c):04x}))" for c in name)

    pattern = "|".join(
        build_name_pattern(field.name)
        for field in fields.values()
        if field.kind != "string"
    )
    return (
        F.regexp_replace(text, rf'"(?:{pattern})"(?=\s*+:\s*+[\[{{])', '"#"')
        if pattern
        else text
    )


def _raw_type(field: JsonField) -> str:
    """Return the type to parse as. Numbers use variant so `"n/a"` nulls one value, not the file."""
    return "string" if field.kind == "string" else "variant"


def _cast_value(value: Column, data_type: str) -> Column:
    if data_type == "string":
        return value
    # Strings keep their quotes when serialized to JSON, so only JSON numbers cast successfully.
    text = F.to_json(value)
    if data_type not in _INTEGER_TYPES:
        return text.try_cast(data_type)
    decimal_value = text.try_cast("decimal(38,18)")
    int_value = decimal_value.try_cast(data_type)
    # The second comparison catches fractions too small for the decimal, such as 1e-30.
    return F.when(
        (decimal_value == int_value) & (text.try_cast("double") == int_value), int_value
    )
