"""Bulk lookups against a keyed table that never drop or duplicate request rows.

Nothing here forces a broadcast: Spark broadcasts small tables and shuffles the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.session import warn_if_skew_unhandled

_KEY = "_lookup_key"


def lookup(
    requests: DataFrame,
    table: DataFrame,
    key: str,
    by: Column | str | None = None,
    how: str = "left",
) -> DataFrame:
    """Add the non-key columns of the row in `table` whose `key` equals the request's `by`.

    `by` defaults to `key`. Null keys never match.

    A hot key may account for a third of all requests. Adaptive query execution splits a skewed
    partition only if both join sides come directly from a shuffle, which is not the case for a
    table just grouped by its key. Null-safe equality forces a separate shuffle for the join, so
    skew handling always applies.
    """
    warn_if_skew_unhandled(requests.sparkSession)
    by = key if by is None else by
    join_key = F.col(by) if isinstance(by, str) else by
    lookup_table = table.withColumnRenamed(key, _KEY).filter(F.col(_KEY).isNotNull())
    return requests.join(lookup_table, join_key.eqNullSafe(F.col(_KEY)), how).drop(_KEY)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an exploded DataFrame, as Spark would use its pre-explode size."""
    return df.hint("merge")


def flag_existing_keys(
    requests: DataFrame,
    keys: DataFrame,
    key: str,
    flag_col: str,
    by: Column | str | None = None,
) -> DataFrame:
    """Add a boolean column for whether the request's key is in `keys`, which may have duplicates."""
    distinct_keys = keys.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup(requests, distinct_keys, key, by).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    first_row = F.min_by(F.struct(*df.drop(key).columns), F.struct(*order))
    return df.groupBy(key).agg(first_row.alias("_row")).select(key, "_row.*")


def last_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the last row per key. Also supports streaming DataFrames."""
    last_row = F.max_by(F.struct(*df.drop(key).columns), F.struct(*order))
    return df.groupBy(key).agg(last_row.alias("_row")).select(key, "_row.*")


def lookup_first(
    requests: DataFrame,
    table: DataFrame,
    key: str,
    order: Sequence[str],
    by: Column | str | None = None,
) -> DataFrame:
    """Look up the first matching row in a table that may have duplicate keys. Adds `found`."""
    first_rows = first_per_key(table, key, order).withColumn("found", F.lit(True))
    return lookup(requests, first_rows, key, by).withColumn(
        "found", F.col("found").isNotNull()
    )


def lookup_ignore_case(
    requests: DataFrame, table: DataFrame, key: str, order: Sequence[str], by: str
) -> DataFrame:
    """Run `lookup_first` on lower-cased, untrimmed keys. `key` keeps its case from `table`."""
    normalised = table.withColumn("_folded", F.lower(key))
    return lookup_first(requests, normalised, "_folded", order, F.lower(by))


def lookup_strict(
    requests: DataFrame, table: DataFrame, key: str, by: Column | str | None = None
) -> DataFrame:
    """Look up each request, returning the table's values only if exactly one row matches.

    Adds `n_matches`, and `status`: `found`, `not_found` or `ambiguous`.
    """
    count = F.count("*")
    unique_row = F.when(count == 1, F.first(F.struct(*table.drop(key).columns)))
    matches_by_key = table.groupBy(key).agg(
        count.alias("n_matches"), unique_row.alias("_row")
    )
    n_matches = F.coalesce("n_matches", F.lit(0))
    status = (
        F.when(n_matches == 0, "not_found")
        .when(n_matches == 1, "found")
        .otherwise("ambiguous")
    )
    return lookup(requests, matches_by_key, key, by).select(
        *requests.columns,
        n_matches.alias("n_matches"),
        status.alias("status"),
        "_row.*",
    )
