"""Read landed files as rows, so a corrupt file can be reported without failing the job.

The parsers in `json_arrays` and `xml_beans` add a `records` array to each file, which is null if
the file is unreadable. Work is parallelized by file.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.errors import UnreadableFilesError
from sparkledger.functions.clock import EPOCH, MICROSECOND, timestamp_literal, span
from sparkledger.operators.ordering import explode_with_position
from sparkledger.sources.catalog import LANDED_FILES
from sparkledger.sources.tables import Inputs, file_stream
from sparkledger.storage.scratch import Scratch

logger = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_feed(spark: SparkSession, inputs: Inputs, feed: str) -> DataFrame:
    """Read a feed's files from its directory in `inputs`, or else from the landed files table."""
    if isinstance(inputs, Mapping) and feed in inputs:
        return _to_landed_schema(
            spark.read.format("binaryFile").load(str(inputs[feed])), feed
        )
    return LANDED_FILES.read(spark, inputs).filter(F.col("feed") == feed)


def read_feeds(spark: SparkSession, inputs: Inputs, feeds: Sequence[str]) -> DataFrame:
    """Read and union one or more feeds. Feeds in the landed files table share a single scan."""
    if not feeds:
        raise ValueError("name at least one feed")
    directory_feeds = {
        feed for feed in feeds if isinstance(inputs, Mapping) and feed in inputs
    }
    feed_dfs = [read_feed(spark, inputs, feed) for feed in sorted(directory_feeds)]
    if table_feeds := sorted(set(feeds) - directory_feeds):
        feed_dfs.append(
            LANDED_FILES.read(spark, inputs).filter(F.col("feed").isin(table_feeds))
        )
    return reduce(DataFrame.unionByName, feed_dfs)


def stream_feed(
    spark: SparkSession, inputs: Inputs, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's files as they arrive. This is the streaming equivalent of `read_feed`."""
    if isinstance(inputs, Mapping) and feed in inputs:
        reader = file_stream(spark, _FILE_SCHEMA, files_per_batch).format("binaryFile")
        return _to_landed_schema(reader.load(str(inputs[feed])), feed)
    return LANDED_FILES.stream(spark, inputs, files_per_batch).filter(
        F.col("feed") == feed
    )


def explode_records(parsed_df: DataFrame, *file_columns: str) -> DataFrame:
    """Return one row per record with `file_id`, `file_columns`, a 1-based `pos` and its fields."""
    source_columns = ["file_id", *file_columns]
    return explode_with_position(parsed_df, source_columns, "records", "record").select(
        *source_columns, "pos", "record.*"
    )


def scan_records(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Run `explode_records` and report unreadable files, for readers that publish no output.

    Logs a warning with the unreadable file count and first path, or raises it if `strict` is set.
    """
    unreadable_path = F.when(F.col("records").isNull(), F.col("file_path"))
    summary = F.struct(F.count(unreadable_path), F.min(unreadable_path))
    files_df, (unreadable_count, first_path) = Scratch(
        parsed_df.sparkSession
    ).keep_measured(parsed_df, summary)
    if unreadable_count:
        message = f"{unreadable_count} unreadable files give no records, among them {first_path}"
        if strict:
            raise UnreadableFilesError(message)
        logger.warning(message)
    return explode_records(files_df)


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their `problem` if the parser provides one."""
    detail_columns = [
        name
        for name in ("file_path", "landed_at", "problem")
        if name in parsed_df.columns
    ]
    return parsed_df.filter(F.col("records").isNull()).select(
        "file_id", *detail_columns
    )


def _to_landed_schema(files_df: DataFrame, feed: str) -> DataFrame:
    """Map a directory's non-empty UTF-8 files to the landed files schema, hashing paths as IDs."""
    modified_at = timestamp_literal(EPOCH) + F.unix_micros("modificationTime") * span(
        MICROSECOND
    )
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.lit(feed).alias("feed"),
        F.col("path").alias("file_path"),
        modified_at.alias("landed_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("file_text"),
    )
