"""Output file formats and the options each needs for a lossless round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# By default, Spark's JSON writer drops null fields and truncates timestamps to milliseconds.
JSON_OPTIONS = {
    "encoding": "UTF-8",
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
FORMAT_OPTIONS = {"parquet": {}, "json": JSON_OPTIONS, "text": {"lineSep": "\n"}}


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write `df` to `path`, which must not already exist."""
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(path)


def read_files(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
    return reader.schema(schema).load(list(paths))


def escape_line_breaks(text: Column) -> Column:
    """Escape carriage returns and newlines to prevent log injection."""
    return F.replace(
        F.replace(text, F.lit("\r"), F.lit("\\r")), F.lit("\n"), F.lit("\\n")
    )
