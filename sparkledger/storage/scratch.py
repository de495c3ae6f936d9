"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing an intermediate result as Parquet truncates its lineage, protects it from executor loss, and
gives the next step column pruning and accurate size statistics for join planning.
"""

from __future__ import annotations

import itertools
import tempfile
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sparkledger.session import is_local
from sparkledger.storage.folders import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# `IncrementalUnion` materializes every batch of this many DataFrames to keep the query plan small.
PILE_HEIGHT = 32


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkledger-"))
    return sc.getCheckpointDir()


class Scratch:
    """A private temporary directory for intermediate tables.

    It is deleted when the application ends or, if used as a context manager, when the block exits.
    DataFrames that read from it are valid until then.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = OwnedFolder(spark, get_shared_folder(spark), "scratch")
        self._folder.remove_at_exit()
        self._numbers = itertools.count()
        self._kept: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return self._folder.child(f"step-{next(self._numbers)}")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame over the written files."""
        path = self.new_path()
        df.write.parquet(path)
        materialized_df = self._spark.read.schema(df.schema).parquet(path)
        self._kept[materialized_df] = path.rpartition("/")[2]
        return materialized_df

    def release(self, kept: DataFrame) -> None:
        """Delete the files of a DataFrame returned by `keep`. It must not be read afterward."""
        self._folder.remove_child(self._kept.pop(kept))

    def keep_measured(
        self, df: DataFrame, metric: Column
    ) -> tuple[DataFrame, int | float | None]:
        """Like `keep`, but also return the aggregate `metric`, computed during the same write."""
        observation = Observation()
        materialized_df = self.keep(df.observe(observation, metric.alias("measure")))
        return materialized_df, observation.get["measure"]


class IncrementalUnion:
    """Union the DataFrames produced by a loop, materializing periodically to truncate lineage."""

    def __init__(self, scratch: Scratch) -> None:
        self._scratch = scratch
        self._written: list[DataFrame] = []
        self._loose: list[DataFrame] = []

    def add(self, df: DataFrame) -> None:
        self._loose.append(df)
        if len(self._loose) == PILE_HEIGHT:
            self._written.append(
                self._scratch.keep(reduce(DataFrame.unionByName, self._loose))
            )
            self._loose = []

    def union(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._written + self._loose)
