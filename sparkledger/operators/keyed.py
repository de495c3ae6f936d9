"""Bulk upsert, delete, query and count operations on a keyed table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.text import text_matches
from sparkledger.operators.lookups import (
    last_per_key,
    lookup,
    flag_existing_keys,
    disable_broadcast,
)
from sparkledger.operators.rules import update_where

# A query-by-example probe may leave any of its fields null, so this allows 1,024 field masks.
MAX_PROBE_FIELDS = 10


def upsert_by_key(
    df: DataFrame, changes: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Upsert each key's latest change, replacing the entire existing row, even with null values.

    Adds `origin`: `kept`, `replaced` or `inserted`. Changes with a null key are ignored.
    """
    value_cols = df.drop(key).columns
    latest = last_per_key(changes.filter(F.col(key).isNotNull()), key, order)
    existing = df.select(key, F.struct(*value_cols).alias("_stored"))
    joined = existing.join(
        latest.select(key, F.struct(*value_cols).alias("_saved")), key, "full"
    )
    origin = (
        F.when(F.col("_saved").isNull(), "kept")
        .when(F.col("_stored").isNull(), "inserted")
        .otherwise("replaced")
    )
    row = F.coalesce("_saved", "_stored")
    return joined.select(
        key, *[row[name].alias(name) for name in value_cols], origin.alias("origin")
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key: str, present: bool = True
) -> DataFrame:
    """Semi-join on `keys`, or anti-join if `present` is false. Null and duplicate keys are safe."""
    return df.join(
        keys.select(key).distinct(), key, "left_semi" if present else "left_anti"
    )


def delete_by_key(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove the rows whose key is in `keys`."""
    return filter_by_keys(df, keys, key, present=False)


def update_by_keys(
    df: DataFrame, keys: DataFrame, key: str, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows whose key is in `keys`, once each even if `keys` repeats it. Adds `matched`."""
    return update_where(
        flag_existing_keys(df, keys, key, "matched"), F.col("matched"), assignments
    )


def filter_by_example(
    df: DataFrame,
    probe: Mapping[str, object],
    mode: str = "exact",
    ignore_case: bool = False,
) -> DataFrame:
    """Filter on each non-null probe field, matching text by `mode` and other types by equality."""
    for name, value in probe.items():
        if isinstance(value, str):
            df = df.filter(text_matches(F.col(name), F.lit(value), mode, ignore_case))
        elif value is not None:
            df = df.filter(F.col(name) == value)
    return df


def count_rows(df: DataFrame, probe: Mapping[str, object] | None = None) -> DataFrame:
    """Count all rows, or those that match the probe exactly. Returns one row with `n_rows`."""
    return filter_by_example(df, probe or {}).agg(F.count("*").alias("n_rows"))


def count_matches_by_example(
    probes: DataFrame, table: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Match probes in bulk as in `filter_by_example`. Adds `n_matches` and the lowest `first_key`.

    Comparing every probe with every row would be a cross join. Instead, the table is aggregated
    once per field mask in use, with the unset fields nulled out, and each probe looks up its count.
    """
    if len(fields) > MAX_PROBE_FIELDS:
        raise ValueError(f"a probe can have at most {MAX_PROBE_FIELDS} fields")
    masks = probes.select(
        *[F.col(name).isNotNull().alias(name) for name in fields]
    ).distinct()

    def build_join_key(mask: Sequence[bool]) -> Column:
        """Build the row's join key for this field mask, or null if any selected field is null."""
        all_non_null = F.lit(True)
        for name, is_set in zip(fields, mask):
            if is_set:
                all_non_null &= F.col(name).isNotNull()
        masked = [
            F.when(F.lit(is_set), F.col(c)).alias(c) for c, is_set in zip(fields, mask)
        ]
        return F.when(all_non_null, F.struct(*masked))

    used_masks = masks.take(1 << len(fields)) or [[False] * len(fields)]
    match_counts = (
        table.select(
            key, F.explode(F.array(*map(build_join_key, used_masks))).alias("_probe")
        )
        .groupBy("_probe")
        .agg(F.count("*").alias("n_matches"), F.min(key).alias("first_key"))
    )
    joined = lookup(
        probes, disable_broadcast(match_counts), "_probe", by=F.struct(*fields)
    )
    return joined.fillna({"n_matches": 0})
