"""Bulk updates. A rule is one projection over the table, so it needs no shuffle at any size."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparkledger.functions.text import plain_number


@dataclass(frozen=True)
class Rule:
    """An update condition, assignments and log message, all evaluated against the original row.

    Rows where `applies` is null are left unchanged. Reapplying an `idempotent` rule has no effect,
    so it is safe to retry on its own output.
    """

    name: str
    applies: Column
    assignments: Mapping[str, Column]
    message: Column
    idempotent: bool = False


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows that match `condition` and return the full table, preserving column types."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.when(condition, value.cast(dtypes[name])).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def apply_rule(df: DataFrame, rule: Rule, log_as: str | None = None) -> DataFrame:
    """Apply the rule and return the full table, with its messages in column `log_as` if given."""
    if log_as:
        df = df.withColumn(log_as, F.when(rule.applies, rule.message))
    return update_where(df, rule.applies, rule.assignments)


def change_log(df: DataFrame, rule: Rule, key_col: str) -> DataFrame:
    """Preview a rule: return old and new values as strings per matched row and assigned column."""

    def build_entry(name: str, value: Column) -> Column:
        dtype = df.schema[name].dataType
        old, new = F.col(name), value.cast(dtype)
        to_string = (
            plain_number
            if isinstance(dtype, DecimalType)
            else lambda c: c.cast("string")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            to_string(old).alias("old_value"),
            to_string(new).alias("new_value"),
            (~old.eqNullSafe(new)).alias("changed"),
        )

    return df.filter(rule.applies).select(
        F.lit(rule.name).alias("rule_name"),
        F.col(key_col).alias("row_id"),
        F.inline(
            F.array(
                *[build_entry(name, value) for name, value in rule.assignments.items()]
            )
        ),
        rule.message.alias("message"),
    )
