"""Load rows into a declared table, enforcing the key and length constraints that Parquet lacks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.operators.lookups import lookup, flag_existing_keys
from sparkledger.sources.tables import TableSpec


class Check(NamedTuple):
    column: str
    violation: str
    fails: Column


class LoadResult(NamedTuple):
    """The accepted rows, and the rejected rows with their `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the declared types, convert empty strings to null, and default missing columns.

    Explicit nulls are preserved. Undeclared columns, such as a row's origin, pass through.
    """
    input_cols = df.columns

    def conform_column(name: str, dtype: str) -> Column:
        if name not in input_cols:
            return F.lit(spec.defaults.get(name)).cast(dtype)
        typed = F.col(name).cast(dtype)
        return F.when(typed != "", typed) if dtype == "string" else typed

    declared = [
        conform_column(name, dtype).alias(name) for name, dtype in spec.columns.items()
    ]
    return df.select(
        *declared, *[name for name in input_cols if name not in spec.columns]
    )


def find_violations(
    df: DataFrame, spec: TableSpec, into: DataFrame | None = None
) -> DataFrame:
    """Return each row once per violated constraint, with `column_name` and `violation`.

    All rows with a duplicate key are reported. `into` is the target table.
    """
    flagged, key_checks = _key_checks(df, spec.key, into)
    violations = [
        F.when(
            c.fails,
            F.struct(F.lit(c.column).alias("column"), F.lit(c.violation).alias("kind")),
        )
        for c in _row_checks(spec) + key_checks
    ]
    exploded = flagged.select(
        *df.columns, F.explode(F.array(*violations)).alias("_found")
    )
    return exploded.filter(F.col("_found").isNotNull()).select(
        *df.columns,
        F.col("_found.column").alias("column_name"),
        F.col("_found.kind").alias("violation"),
    )


def load(df: DataFrame, spec: TableSpec, into: DataFrame | None = None) -> LoadResult:
    """Conform the rows and reject those that violate a constraint, including key uniqueness.

    With `into`, its existing keys are also rejected, and `accepted` is `into` plus the new rows.
    """
    conformed = conform_to_schema(df, spec)
    flagged, key_checks = _key_checks(conformed, spec.key, into)
    reason = _first_failure_reason(_row_checks(spec) + key_checks).alias("reason")
    accepted, rejected = split_by_reason(flagged.select(*conformed.columns, reason))
    return LoadResult(
        accepted if into is None else into.unionByName(accepted), rejected
    )


def validate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Set `reason` on rows with a null key or an oversized string, unless it is already set."""
    return df.withColumn(
        "reason", F.coalesce("reason", _first_failure_reason(_row_checks(spec)))
    )


def keep_first_of_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Among rows with a null `reason`, flag all but the first per key as duplicates."""
    is_valid = F.col("reason").isNull()
    sort_key = F.struct(*order)
    duplicate_keys = (
        df.filter(is_valid)
        .groupBy(key)
        .agg(F.min(sort_key).alias("_first"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    reason = _first_failure_reason(
        [Check(key, "duplicate_key", sort_key > F.col("_first"))]
    )
    flagged = lookup(df, duplicate_keys, key).withColumn(
        "reason", F.coalesce("reason", reason)
    )
    return flagged.select(*df.columns)


def split_by_reason(df: DataFrame) -> LoadResult:
    is_valid = F.col("reason").isNull()
    return LoadResult(df.filter(is_valid).drop("reason"), df.filter(~is_valid))


def _row_checks(spec: TableSpec) -> list[Check]:
    length_checks = [
        Check(c, "too_long", F.octet_length(c) > n) for c, n in spec.max_bytes.items()
    ]
    return [Check(spec.key, "null_key", F.col(spec.key).isNull()), *length_checks]


def _key_checks(
    df: DataFrame, key: str, into: DataFrame | None
) -> tuple[DataFrame, list[Check]]:
    """Return the rows with key conflict flags, and the uniqueness checks that read those flags.

    Duplicates are detected from the key column alone. In the common case of no duplicates, the
    wide rows are never shuffled.
    """
    checks = []
    duplicate_keys = (
        df.dropna(subset=key).groupBy(key).count().filter(F.col("count") > 1)
    )
    if not duplicate_keys.isEmpty():
        df = flag_existing_keys(df, duplicate_keys, key, "_repeated")
        checks.append(Check(key, "duplicate_key", F.col("_repeated")))
    if into is not None:
        df = flag_existing_keys(df, into, key, "_existing")
        checks.append(Check(key, "existing_key", F.col("_existing")))
    return df, checks


def _first_failure_reason(checks: Sequence[Check]) -> Column:
    """Return the first failed check as `column:violation`, or null for a valid row."""
    return F.coalesce(*[F.when(c.fails, f"{c.column}:{c.violation}") for c in checks])
