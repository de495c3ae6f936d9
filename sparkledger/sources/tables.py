"""Table definitions with batch and streaming readers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# A job's input locations: a directory containing `<table>.parquet`, or a path per table name.
Inputs = str | Mapping[str, str]


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and their Spark types. The first column is the key.

    `defaults` fill columns that an insert omits, and `max_bytes` limits text length in UTF-8 bytes.
    Both are applied in `operators.loading`; reads return the rows as stored.
    """

    name: str
    columns: Mapping[str, str]
    defaults: Mapping[str, object] = field(default_factory=dict)
    max_bytes: Mapping[str, int] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return list(self.columns)[1:]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def select(self, *names: str) -> TableSpec:
        """Return a spec with only the given columns and their defaults and length limits."""
        return replace(
            self.limiting(*names),
            columns={name: self.columns[name] for name in names},
            defaults={
                name: value for name, value in self.defaults.items() if name in names
            },
        )

    def limiting(self, *names: str) -> TableSpec:
        """Return a spec that keeps length limits only for the given columns."""
        limits = {name: size for name, size in self.max_bytes.items() if name in names}
        return replace(self, max_bytes=limits)

    def path(self, inputs: Inputs) -> str:
        if isinstance(inputs, Mapping):
            return str(inputs[self.name])
        return f"{str(inputs).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, inputs: Inputs) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(inputs))

    def read_once(
        self, spark: SparkSession, inputs: Inputs, *columns: str
    ) -> DataFrame:
        """Read the key and the given columns of an event log, deduplicating redelivered events.

        Duplicates match in every column, so `distinct` is enough. It partially aggregates before
        the shuffle and still allows later filters to be pushed down to the scan.
        """
        return self.read(spark, inputs).select(self.key, *columns).distinct()

    def stream(
        self, spark: SparkSession, inputs: Inputs, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's files as they arrive, oldest first."""
        # The file source rejects a single-file path but accepts a glob matching a file or directory.
        parent, separator, name = self.path(inputs).rstrip("/").rpartition("/")
        glob = f"{parent}{separator}{{{name}}}"
        return file_stream(spark, self.schema, files_per_batch).parquet(glob)


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
