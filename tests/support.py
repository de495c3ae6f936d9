"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sparkledger.sources.tables import TableSpec
from sparkledger.storage.outputs import Release

START = datetime(2025, 4, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(24,8)": pa.decimal128(24, 8),
    "array<string>": pa.list_(pa.string()),
    "array<struct<player_name:string,score:int>>": pa.list_(
        pa.struct([("player_name", pa.string()), ("score", pa.int32())])
    ),
}


class Stopped(Exception):
    """Raised to simulate the process being killed."""


def get_data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def write_table(
    folder: Path,
    spec: TableSpec,
    rows: Iterable[Sequence | Mapping],
    part: int | None = None,
) -> str:
    """Write rows as a Parquet table, or as its part file number `part`. Omitted columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    )
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    records = [
        dict(r) if isinstance(r, Mapping) else dict(zip(spec.columns, r)) for r in rows
    ]
    for record in records:
        record.update(
            {
                c: Decimal(str(record[c]))
                for c in decimal_columns
                if record.get(c) is not None
            }
        )
    path = Path(spec.path(str(folder)))
    if part is not None:
        path /= f"part-{part:03d}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    # Rename atomically and set mtime so a running stream sees only complete files, in part order.
    temp_path = path.with_name(f".{path.name}")
    mtime = timestamp_at(seconds=part or 0).timestamp()
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(path)
    return str(folder)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def collect_sorted_column(df: DataFrame, column: str = "value") -> list:
    return [row[0] for row in collect_sorted_rows(df, column)]


def read_published_text(release: Release, table_name: str) -> str:
    """Concatenate the part files of a published text or JSON table in filename order."""
    files = sorted(Path(release.paths(table_name)[0]).glob("part-*"))
    return "".join(file.read_bytes().decode() for file in files)


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    columns, expected = run_sql(sql, folder)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-15)
    return ours == theirs


def _sort_key(value: object) -> tuple:
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)
