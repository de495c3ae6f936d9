"""Salted joins for results that are much larger than their input.

When many rows each join to every member of a large group, the join's input is small, so Spark
detects no skew and a single task would write the whole cross product. Instead, group members are
hashed into salt buckets of bounded size, and each row is replicated to every bucket of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.operators.lookups import disable_broadcast
from sparkledger.session import fixed_partitions

TILE_ROWS = 256


def salt_members(members: DataFrame, member_col: str) -> DataFrame:
    """Return `key`, the salt `tile` and `member_col`. Rows need their group's `key` and `size`."""
    salt = F.pmod(F.xxhash64(member_col), _salt_bucket_count(F.col("size")))
    return members.select("key", salt.alias("tile"), member_col)


def join_group_members(rows: DataFrame, group: Column, members: DataFrame) -> DataFrame:
    """Join each row to every member of its group.

    `group` is a struct of `key` and `size`, and `members` is the output of `salt_members`.
    """
    salts = F.explode(F.sequence(F.lit(0), _salt_bucket_count(group["size"]) - 1))
    replicated = rows.select("*", group["key"].alias("key"), salts.alias("tile"))
    repartitioned = replicated.repartition(
        fixed_partitions(rows.sparkSession), "key", "tile"
    )
    return (
        disable_broadcast(repartitioned)
        .join(members, ["key", "tile"])
        .drop("key", "tile")
    )


def _salt_bucket_count(size: Column) -> Column:
    return F.ceil(size / TILE_ROWS)
