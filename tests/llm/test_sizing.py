"""Tests that partition count, not size, grows with the corpus regardless of the session default."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from sparkledger.llm.common import sizing
from sparkledger.llm.dedup.passages import remove_repeated_passages
from sparkledger.llm.dedup.suffixes import remove_repeated_bytes
from sparkledger.session import fixed_partitions, shuffle_partitions
from tests.llm.corpora import Doc, documents, generate_text
from tests.support import collect_sorted_column, get_final_plan, collect_sorted_rows


def test_round_robin_distributes_groups_evenly_in_one_shuffle(spark):
    def get_partition_id(_group: pa.Table) -> pa.Table:
        return pa.table({"task": [TaskContext.get().partitionId()]})

    df = spark.range(600).select((F.col("id") % 60).cast("int").alias("number"))
    grouped = sizing.group_round_robin(df, "number", 60, 20 * sizing.TASK_BYTES)
    partition_ids_df = grouped.applyInArrow(get_partition_id, "task bigint")
    assert Counter(collect_sorted_column(partition_ids_df, "task")) == dict.fromkeys(
        range(20), 3
    )
    assert get_final_plan(partition_ids_df).count("Exchange") == 1


def test_shuffle_partitions_increase_only_inside_context_manager(spark):
    original_partitions = shuffle_partitions(spark)
    assert sizing.estimate_num_partitions(spark, 0) == fixed_partitions(spark)
    with sizing.scaled_shuffle_partitions(spark, 500 * sizing.TASK_BYTES):
        assert shuffle_partitions(spark) == 500
    assert shuffle_partitions(spark) == original_partitions


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_results_are_unchanged_when_partitions_exceed_session_default(
    spark, monkeypatch, remove
):
    rng = Random(0)
    shared_passage = generate_text(rng, 60)
    texts = [f"{generate_text(rng, 50)} {shared_passage}" for _ in range(60)]
    docs_df = documents(spark, map(Doc, range(60), texts))
    expected = collect_sorted_rows(remove(docs_df))

    monkeypatch.setattr(sizing, "TASK_BYTES", sum(map(len, texts)) // 19 + 1)
    deduplicated_df = remove(docs_df)
    assert collect_sorted_rows(deduplicated_df) == expected
    assert deduplicated_df.rdd.getNumPartitions() == 19
