"""Tests for publishing, merging and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from sparkledger.storage import outputs, scratch
from sparkledger.storage.outputs import TOMBSTONE_COLUMN, Output
from sparkledger.storage.scratch import (
    CHECKPOINT_SETTING,
    IncrementalUnion,
    Scratch,
    get_shared_folder,
)
from tests.support import (
    Stopped,
    timestamp_at,
    collect_sorted_column,
    collect_sorted_rows,
)


def test_publish_is_atomic_across_tables(spark, output):
    target = Output(spark, output)
    with target.publish() as release:
        release.table("a", spark.range(1))
        release.table("kept", spark.range(5))
    previous_release = target.latest()

    with target.publish() as release:
        release.table("a", spark.range(2))
        release.json("b", spark.range(3))
        assert target.read("a").count() == 1
        assert not target.latest().has("b")
    assert [target.read(name).count() for name in ("a", "b", "kept")] == [2, 3, 5]
    assert previous_release.read("a").count() == 1


def test_failed_run_removes_only_its_own_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(ZeroDivisionError), Output(
        spark, str(tmp_path)
    ).publish() as release:
        release.table("a", spark.range(1))
        raise ZeroDivisionError
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_concurrent_publish_rejects_second_commit(spark, output):
    with pytest.raises(FileExistsError), Output(spark, output).publish() as slow_writer:
        slow_writer.table("a", spark.range(1))
        with Output(spark, output).publish() as fast_writer:
            fast_writer.table("a", spark.range(2))
    assert Output(spark, output).read("a").count() == 2


def test_merge_results_are_consistent_across_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_PENDING_MERGES", 3)
    target, expected, pending_counts = Output(spark, output), {}, []
    batches = [
        {1: "a", 2: "a", 9: None},
        {2: None, 3: "b"},
        {2: "c", 3: "c"},
        {1: None},
        {4: "d"},
    ]
    for batch in batches:
        changes = spark.createDataFrame(list(batch.items()), "key int, value string")
        with target.publish() as release:
            release.merge(
                "t", changes.withColumn(TOMBSTONE_COLUMN, F.isnull("value")), ["key"]
            )
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert collect_sorted_rows(target.read("t")) == sorted(expected.items())
        pending_counts.append(len(release.manifest.tables["t"].merges))
    assert pending_counts == [0, 1, 2, 0, 1]


def test_merge_by_date_results_are_consistent_across_partition_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_PENDING_MERGES", 2)
    target, expected = Output(spark, output), {}
    for batch in [
        {1: "a", 2: "a", 30: "a"},
        {2: None, 3: "b"},
        {1: None, 3: None},
        {},
        {2: "c"},
    ]:
        rows = [(timestamp_at(hours=hour), value) for hour, value in batch.items()]
        changes = spark.createDataFrame(rows, "time timestamp_ntz, value string")
        with target.publish() as release:
            with_tombstones = changes.withColumn(TOMBSTONE_COLUMN, F.isnull("value"))
            release.merge_by_date("t", with_tombstones, ["time"], "time")
        expected = {
            time: value for time, value in (expected | dict(rows)).items() if value
        }
        assert collect_sorted_rows(target.read("t")) == sorted(expected.items())
    assert list(map(len, release.manifest.tables["t"].days.values())) == [1, 1]


def test_append_hides_uncommitted_rows_from_failed_and_interrupted_runs(
    spark, output, stop_once
):
    def append_batch(start_id: int, before_commit=lambda: None) -> None:
        with Output(spark, output).publish() as release:
            df = spark.range(start_id, start_id + 2).withColumn(
                "parity", F.col("id") % 2
            )
            release.append("t", df, folders_by=["parity"])
            before_commit()

    append_batch(0)
    first_release = Output(spark, output).latest()
    with pytest.raises(ZeroDivisionError):
        append_batch(2, before_commit=lambda: 1 / 0)
    stop_once()
    with pytest.raises(Stopped):
        append_batch(2)
    assert collect_sorted_column(Output(spark, output).read("t"), "id") == [0, 1]

    append_batch(2)
    assert collect_sorted_column(Output(spark, output).read("t"), "id") == [0, 1, 2, 3]
    assert collect_sorted_column(first_release.read("t"), "id") == [0, 1]
    assert sorted(p.name for p in Path(output, "t").glob("parity=*")) == [
        "parity=0",
        "parity=1",
    ]


def test_scratch_writes_to_shared_folder_and_cleans_up(spark):
    with Scratch(spark) as scratch_space:
        materialized_df, count = scratch_space.keep_measured(
            spark.range(7), F.count("*")
        )
        assert count == materialized_df.count() == 7
        file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not file.parents[1].exists()
    assert file.parents[2].exists()


class FakeSessionWithoutCheckpointDir:
    def __init__(self, master: str) -> None:
        checkpoint_dirs = [None]
        self.conf = {}
        self.sparkContext = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )


def test_local_session_creates_and_reuses_shared_folder():
    session = FakeSessionWithoutCheckpointDir("local[8]")
    assert Path(get_shared_folder(session)).is_dir()
    assert get_shared_folder(session) == get_shared_folder(session)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    session = FakeSessionWithoutCheckpointDir(master)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session)
    session.conf[CHECKPOINT_SETTING] = "hdfs:///shared"
    assert get_shared_folder(session) == "hdfs:///shared"


def test_incremental_union_preserves_rows_when_materialized(spark, monkeypatch):
    monkeypatch.setattr(scratch, "PILE_HEIGHT", 2)
    with Scratch(spark) as scratch_space:
        incremental_union = IncrementalUnion(scratch_space)
        for number in range(5):
            incremental_union.add(spark.range(number, number + 1))
        assert collect_sorted_column(incremental_union.union(), "id") == [0, 1, 2, 3, 4]
