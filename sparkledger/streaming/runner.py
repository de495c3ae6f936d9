"""Streaming query runner that publishes each micro-batch exactly once as an output release."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.errors import ForeignCheckpointError
from sparkledger.session import cached, fixed_partitions, settings
from sparkledger.storage.folders import Folder
from sparkledger.storage.outputs import DraftRelease, Output

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark disables adaptive query execution for streams, but foreachBatch needs it to handle skew.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


class ChangeStream(NamedTuple):
    """A stream of rows to merge into a table by `key`, or to append to it if there is no key."""

    rows: DataFrame
    key: Sequence[str] = ()


def deduplicate_stream(stream: DataFrame, key: str, remember: str | None) -> DataFrame:
    """Deduplicate a stream by `key`.

    Keys stay in state indefinitely unless `remember` sets a retention period such as `30 days`.
    Retention uses processing time, so it bounds the state without dropping late rows.
    """
    if not remember:
        return stream.dropDuplicates([key])
    watermarked = stream.withColumn("_seen", F.current_timestamp()).withWatermark(
        "_seen", remember
    )
    return watermarked.dropDuplicatesWithinWatermark([key]).drop("_seen")


def get_earliest_date(df: DataFrame, time_col: Column | str) -> date:
    """Return the earliest date in a batch, or `date.max` if the batch is empty."""
    return df.agg(F.to_date(F.min(time_col))).first()[0] or date.max


def merge_streams(output: Output, every: str | None, **streams: ChangeStream) -> None:
    """Apply each stream to the table of the same name, committing all tables together per batch."""
    wrapped = [
        changes.rows.select(F.struct("*").alias(name))
        for name, changes in streams.items()
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)

    def write_batch(batch: DataFrame, release: DraftRelease) -> None:
        with cached(batch) if len(streams) > 1 else nullcontext():
            for name, changes in streams.items():
                rows = batch.filter(F.col(name).isNotNull()).select(f"{name}.*")
                if changes.key:
                    release.merge(name, rows, changes.key)
                else:
                    release.append(name, rows)

    publish_batches(unioned, output, write_batch, every)


def publish_batches(
    stream: DataFrame,
    output: Output,
    write_batch: Callable[[DataFrame, DraftRelease], None],
    every: str | None,
) -> None:
    """Run the stream in update mode, publishing each micro-batch as a release via `write_batch`.

    Each release records its batch ID. If Spark replays a batch after a restart, its state is
    rebuilt but it is not published again. Batch IDs are specific to a checkpoint, so the stream
    fails if its checkpoint was lost, reset or replaced.
    """
    checkpoint = Folder(output.spark, f"{output.path}/_checkpoint")
    mismatch_error = ForeignCheckpointError(
        f"{checkpoint.path} does not match the published releases"
    )
    manifest = output.latest().manifest
    if manifest.last_batch >= 0 and not (
        checkpoint.has(f"offsets/{manifest.last_batch}")
        and manifest.stream_id in (None, _read_stream_id(checkpoint))
    ):
        raise mismatch_error

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = output.latest().manifest.last_batch
        if batch_id == last_batch_id:
            batch.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise mismatch_error
        with settings(batch.sparkSession, _BATCH_SETTINGS), output.publish() as release:
            write_batch(batch, release)
            release.manifest.last_batch = batch_id
            release.manifest.stream_id = _read_stream_id(checkpoint)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(fixed_partitions(output.spark))
    }
    with settings(output.spark, STATE_SETTINGS | shuffle_settings):
        query = writer.start(checkpointLocation=checkpoint.path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if output.latest().manifest.last_batch < 0:
        # No input files yet. Publish empty tables so that readers do not fail on missing ones.
        empty_batch = output.spark.createDataFrame([], stream.schema)
        output.publish_once("empty", partial(write_batch, empty_batch))


def _read_stream_id(checkpoint: Folder) -> str:
    return (
        json.loads(checkpoint.read_text("metadata"))["id"]
        if checkpoint.has("metadata")
        else ""
    )
