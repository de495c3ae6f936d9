"""DataFrame helpers for intermediate tables, column names and columns derived from text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkledger.llm.common.arrays import text_slices
from sparkledger.session import settings
from sparkledger.storage.scratch import Scratch

# Intermediate tables are as large as the corpus. Once written, their shuffle files can be deleted.
_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}

# By default, Spark sends batches of up to 64 MB to Python and reads whole Parquet column chunks.
# Both are copied off-heap, and the executor and its workers retain that memory.
_BUFFER_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    "parquet.hadoop.vectored.io.enabled": "false",
}

_SCOPE: ContextVar[ExitStack] = ContextVar("scope")


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd compression and shuffle file cleanup for table writes."""
    return settings(spark, _LOW_DISK_SETTINGS)


def small_buffers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce Arrow and Parquet buffer sizes, respecting explicit session settings."""
    return settings(spark, _get_missing_buffer_settings(spark))


def configure_small_buffers(spark: SparkSession) -> None:
    """Apply `small_buffers` for the rest of the session, to cover lazily evaluated results."""
    for name, value in _get_missing_buffer_settings(spark).items():
        spark.conf.set(name, value)


def _get_missing_buffer_settings(spark: SparkSession) -> dict[str, str]:
    unset = [name for name in _BUFFER_SETTINGS if spark.conf.get(name, None) is None]
    return {name: _BUFFER_SETTINGS[name] for name in unset}


class Workspace(Scratch):
    """Scratch storage that always writes with `low_disk_usage` settings."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark)
        if scope := _SCOPE.get(None):
            scope.push(self)

    @staticmethod
    @contextmanager
    def scope() -> Iterator[None]:
        """On exit, delete all workspaces created within this context.

        An operator's result reads from its workspace, so write the result before exiting.
        """
        with ExitStack() as scope:
            scope.callback(_SCOPE.reset, _SCOPE.set(scope))
            yield

    def keep(self, df: DataFrame) -> DataFrame:
        with low_disk_usage(df.sparkSession):
            return super().keep(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_columns(names: Iterable[str]) -> list[Column]:
    """Return quoted column references, so that dots and backticks in names are taken literally."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in names]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def annotate(
    docs: DataFrame, text_col: str, compute: Callable[[pa.Array], pa.Array], schema: str
) -> DataFrame:
    """Apply `compute` to batches of texts and add the returned struct fields as columns.

    Only the text column is sent to Python. Invalid UTF-8 bytes become replacement characters.
    """
    fields = StructType.fromDDL(schema)

    def compute_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(texts[rows]) for rows in text_slices(texts)])

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    udf = F.arrow_udf(compute_in_slices, fields).asNondeterministic()
    result_col = unique_column_name(docs, "result")
    df = docs.withColumn(
        result_col, udf(F.make_valid_utf8(F.col(text_col).cast("string")))
    )
    return df.withColumns(
        {name: F.col(result_col)[name] for name in fields.names}
    ).drop(result_col)
