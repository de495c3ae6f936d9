"""Profile the fields of JSON records without a predefined schema.

Spark's JSON functions either need a schema or expand one nesting level per step and shuffle a row
per value. Instead, each file is traversed once in Python, to any depth, yielding per-field counts.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PROFILE_SCHEMA = """
    problem string, n_records bigint,
    fields array<struct<field_path:string, value_kind:string, n_values:bigint, n_records:bigint>>
"""
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff]")


def count_fields(files_df: DataFrame) -> DataFrame:
    """Replace `file_text` with `n_records` and `fields`, or with an error message in `problem`.

    Each file must be one well-formed array of objects (its records). `fields` has one entry per
    `field_path` and `value_kind`, counting the matching values and the records that contain them.
    Paths join names with `.` and append `[]` for each array, e.g. `meta.tags[]`; paths that render
    identically are counted together. If an object has duplicate keys, only the last value counts.
    """
    schema = StructType.fromDDL(_PROFILE_SCHEMA)
    arrow_schema = to_arrow_type(schema)

    def profile_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_profile_file(content or b"") for content in contents.to_pylist()],
            arrow_schema,
        )

    # Mark the UDF nondeterministic so predicate pushdown does not parse the files a second time.
    profile = F.arrow_udf(profile_batch, schema).asNondeterministic()(
        F.col("file_text").cast("binary")
    )
    return (
        files_df.withColumn("_census", profile)
        .select("*", "_census.*")
        .drop("file_text", "_census")
    )


def _profile_file(content: bytes) -> dict:
    try:
        records = json.loads(
            content.decode(), parse_int=float, parse_constant=_reject_constant
        )
    except (ValueError, RecursionError) as error:
        return {"problem": str(error)}
    if type(records) is not list or any(type(record) is not dict for record in records):
        return {"problem": "not an array of objects"}

    value_counts, record_counts = Counter(), Counter()
    for record in records:
        field_types = list(_iter_field_types(record))
        value_counts.update(field_types)
        record_counts.update(set(field_types))
    fields = [
        (*field, count, record_counts[field]) for field, count in value_counts.items()
    ]
    return {"n_records": len(records), "fields": fields}


def _iter_field_types(record: dict) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of every value, including objects and arrays."""
    stack = [(_sanitize_surrogates(name), value) for name, value in record.items()]
    while stack:
        path, value = stack.pop()
        yield path, (json_type := _JSON_TYPE_NAMES[type(value)])
        if json_type == "object":
            stack += [
                (f"{path}.{_sanitize_surrogates(name)}", child)
                for name, child in value.items()
            ]
        elif json_type == "array":
            stack += zip([f"{path}[]"] * len(value), value)


def _sanitize_surrogates(name: str) -> str:
    """Replace unpaired surrogates, which JSON can escape but UTF-8 cannot encode."""
    return name if name.isascii() else _SURROGATE_PATTERN.sub("�", name)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
