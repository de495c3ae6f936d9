"""Tests for temporarily overriding Spark session settings."""

from __future__ import annotations

import pytest

from sparkledger.operators.lookups import lookup
from sparkledger.session import fixed_partitions, settings, shuffle_partitions

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_settings_are_restored_after_error(spark):
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    unset_key = "spark.sql.files.minPartitionNum"
    with pytest.raises(ZeroDivisionError), settings(
        spark, {SHUFFLE_PARTITIONS_KEY: "3", unset_key: "5"}
    ):
        assert shuffle_partitions(spark) == 3
        raise ZeroDivisionError
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get(unset_key, None),
    ) == (original_value, None)


def test_state_partitions_are_capped_at_core_count_in_local_mode(spark):
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "5000"}):
        assert fixed_partitions(spark) == spark.sparkContext.defaultParallelism


def test_lookup_warns_when_skew_join_is_disabled(spark):
    overrides = {"spark.sql.adaptive.skewJoin.enabled": "false"}
    with settings(spark, overrides), pytest.warns(UserWarning, match="SKEW_SETTINGS"):
        lookup(spark.range(1), spark.range(1), "id")
