"""Publish a job's output tables atomically.

Spark commits one table at a time, but balances, their log and the rejected rows must be mutually
consistent. A job therefore writes them all to a new directory, then commits a small manifest that
lists them. Readers use the latest manifest, so partial runs are never visible, and a rerun
supersedes the previous result without modifying its files::

    output/_releases/0000000002.json
    output/release-0000000001-<id>/customers/   log/   rejected/
    output/release-0000000002-<id>/customers/   log/   rejected/

Each output directory supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkledger.errors import RunIdRequiredError
from sparkledger.storage.folders import Folder, OwnedFolder
from sparkledger.storage.formats import read_files, escape_line_breaks, write_files
from sparkledger.storage.scratch import Scratch

logger = logging.getLogger(__name__)

# Flags the rows in a merge that delete their key.
TOMBSTONE_COLUMN = "_deleted"

# Innermost partition column of an append-only table, identifying the release that wrote the files.
_WRITER = "written_by"

# Columns of a date-partitioned table: the row's date and the number of the release that wrote it.
_DAY, _VERSION = "day", "_version"

# A merge writes only a delta. A table or date partition is compacted once this many accumulate.
MAX_PENDING_MERGES = 16


@dataclass
class TableFiles:
    """The directories that make up a table, relative to the output directory.

    `merges` lists deltas that are merged on read by `key`. An `appended` table has one directory
    shared by all releases. A date-partitioned table uses only `days`, which lists deltas per date.
    """

    file_format: str
    schema: dict
    parts: list[str]
    key: list[str] = field(default_factory=list)
    merges: list[str] = field(default_factory=list)
    appended: bool = False
    days: dict[str, list[str]] | None = None


@dataclass
class Manifest:
    """A release's tables and commit history.

    `runs` maps run IDs to release numbers, `last_batch` is the latest micro-batch of the stream
    `stream_id`, and `abandoned` lists releases that were started but never published.
    """

    number: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    runs: dict[str, int] = field(default_factory=dict)
    last_batch: int = -1
    stream_id: str | None = None
    abandoned: list[str] = field(default_factory=list)

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        values = json.loads(text)
        tables = {
            name: TableFiles(**files) for name, files in values.pop("tables").items()
        }
        return cls(tables=tables, **values)


class Release:
    """A consistent snapshot of tables that stays readable after later releases are published."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest) -> None:
        self.spark = spark
        self.manifest = manifest
        self._root = root

    def has(self, name: str) -> bool:
        return name in self.manifest.tables

    def paths(self, name: str) -> list[str]:
        """Return a table's directories so other tools can read its files directly."""
        files = self.manifest.tables[name]
        if files.merges or files.days or (files.appended and self.manifest.abandoned):
            raise ValueError(
                f"the files of {name} hold rows that no longer count; use read()"
            )
        return [f"{self._root}/{part}" for part in files.parts]

    def as_inputs(self) -> dict[str, str]:
        """Map each single-directory table's name to its path, for use as job inputs."""
        tables = self.manifest.tables
        return {
            name: self.paths(name)[0] for name in tables if len(tables[name].parts) == 1
        }

    def read(self, name: str) -> DataFrame:
        files = self.manifest.tables[name]
        if files.days is not None:
            return self._read_days(files, list(files.days))
        schema = StructType.fromJson(files.schema)
        if files.appended:
            written_by = F.col(_WRITER)
            next_release = _release_name(self.manifest.number + 1)
            appended_df = self._scan(
                files.parts, "parquet", schema.add(_WRITER, "string")
            )
            is_published = (written_by < next_release) & ~written_by.isin(
                self.manifest.abandoned
            )
            return appended_df.filter(is_published).drop(_WRITER)
        base_df = self._scan(files.parts, files.file_format, schema)
        return self._apply_merges(base_df, files) if files.merges else base_df

    def read_since(self, name: str, start_date: date) -> DataFrame:
        """Read a date-partitioned table from `start_date` onward, pruning earlier partitions."""
        files = self.manifest.tables[name]
        return self._read_days(
            files, [day for day in files.days if day >= start_date.isoformat()]
        )

    def _read_days(self, files: TableFiles, days: Sequence[str]) -> DataFrame:
        columns = StructType.fromJson(files.schema).names
        schema = (
            StructType.fromJson(files.schema)
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(_VERSION, "long")
        )

        def scan_partitions(needs_merge: bool) -> DataFrame:
            parts_per_day = [
                files.days[day]
                for day in days
                if (len(files.days[day]) > 1) == needs_merge
            ]
            parts = [part for day_parts in parts_per_day for part in day_parts]
            if not parts:
                return self.spark.createDataFrame([], schema).limit(0)
            return self._scan(parts, "parquet", schema)

        latest_row = F.max_by(F.struct(*schema.names), _VERSION).alias("_row")
        merged_df = (
            scan_partitions(needs_merge=True)
            .groupBy(*files.key)
            .agg(latest_row)
            .select("_row.*")
        )
        return (
            merged_df.union(scan_partitions(needs_merge=False))
            .filter(~F.col(TOMBSTONE_COLUMN))
            .select(*columns)
        )

    def _apply_merges(self, base_df: DataFrame, files: TableFiles) -> DataFrame:
        change_schema = StructType.fromJson(files.schema).add(
            TOMBSTONE_COLUMN, "boolean"
        )
        delta_dfs = [
            self._scan([part], "parquet", change_schema).withColumn(
                "_merge", F.lit(merge_index)
            )
            for merge_index, part in enumerate(files.merges)
        ]
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        latest_row = F.max_by(F.struct(*change_schema.names), "_merge").alias("_row")
        upserts_df = (
            changes_df.groupBy(*files.key)
            .agg(latest_row)
            .select("_row.*")
            .filter(~F.col(TOMBSTONE_COLUMN))
        )
        unchanged_df = base_df.join(
            changes_df.select(*files.key), files.key, "left_anti"
        )
        return upserts_df.drop(TOMBSTONE_COLUMN).unionByName(unchanged_df)

    def _scan(
        self, parts: Sequence[str], file_format: str, schema: StructType
    ) -> DataFrame:
        paths = [f"{self._root}/{part}" for part in parts]
        return read_files(self.spark, paths, file_format, schema)


class DraftRelease(Release):
    """An uncommitted release. Unmodified tables carry over from the previous release.

    Methods that replace a table return a DataFrame over the written files, for downstream use.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest) -> None:
        super().__init__(spark, root, manifest)
        self.folder = OwnedFolder(spark, root, _release_name(manifest.number))
        self.has_appended = False

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with Parquet files."""
        return self._replace(name, df, "parquet")

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with JSON Lines files, writing null fields explicitly."""
        return self._replace(name, df, "json")

    def lines(self, name: str, df: DataFrame, column: str) -> DataFrame:
        """Replace a table with exactly one text line per non-null value of `column`."""
        return self.text(
            name, df.withColumn(column, escape_line_breaks(F.col(column))), column
        )

    def text(self, name: str, df: DataFrame, column: str) -> DataFrame:
        """Replace a table with the non-null values of `column`, which may span lines."""
        values_df = df.filter(F.col(column).isNotNull()).select(
            F.col(column).alias("value")
        )
        return self._replace(name, values_df, "text")

    def model(self, name: str, model: MLWritable) -> None:
        """Replace a Spark ML model. Use `paths` to get the directory to load it from."""
        model.write().save(self.folder.child(name))
        self.manifest.tables[name] = TableFiles(
            "model", {}, [f"{self.folder.name}/{name}"]
        )

    def append(self, name: str, df: DataFrame, folders_by: Sequence[str] = ()) -> None:
        """Append rows to a Parquet table partitioned by the `folders_by` columns.

        Rebalancing writes a small partition to one file and splits a large one across several.
        """
        self.has_appended = True
        rebalanced_df = df.hint("rebalance", *folders_by) if folders_by else df
        tagged_df = rebalanced_df.withColumn(_WRITER, F.lit(self.folder.name))
        tagged_df.write.partitionBy(*folders_by, _WRITER).parquet(
            f"{self._root}/{name}", "append"
        )
        files = TableFiles("parquet", df.schema.jsonValue(), [name], appended=True)
        self.manifest.tables[name] = files

    def merge(self, name: str, changes_df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by `key`, which must be non-null and unique within `changes_df`.

        Rows whose optional `TOMBSTONE_COLUMN` is true delete their key instead.
        """
        if TOMBSTONE_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if not self.has(name):
            self.table(
                name, changes_df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            )
            return
        files = self.manifest.tables[name]
        files.key = list(key)
        files.merges.append(self._write(f"{name}-changes", changes_df, "parquet"))
        if len(files.merges) >= MAX_PENDING_MERGES:
            self.table(name, self.read(name))

    def merge_by_date(
        self, name: str, changes_df: DataFrame, key: Sequence[str], time: str
    ) -> None:
        """Like `merge`, but for a time-series table partitioned by the date of key column `time`.

        Only partitions with changes are written to or compacted.
        """
        if TOMBSTONE_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        schema = changes_df.drop(TOMBSTONE_COLUMN).schema.jsonValue()
        empty_table = TableFiles("parquet", schema, [], list(key), days={})
        files = self.manifest.tables.setdefault(name, empty_table)
        for day, part in self._write_days(f"{name}-changes", changes_df, time).items():
            files.days.setdefault(day, []).append(part)

        if days_to_compact := [
            day for day, parts in files.days.items() if len(parts) > MAX_PENDING_MERGES
        ]:
            merged_df = self._read_days(files, days_to_compact).withColumn(
                TOMBSTONE_COLUMN, F.lit(False)
            )
            compacted = self._write_days(name, merged_df, time)
            files.days |= {
                day: [compacted[day]] if day in compacted else []
                for day in days_to_compact
            }

    def _write_days(
        self, folder_name: str, rows: DataFrame, time: str
    ) -> dict[str, str]:
        metadata_columns = {
            _DAY: F.to_date(time),
            _VERSION: F.lit(self.manifest.number).cast("long"),
        }
        rebalanced_df = rows.withColumns(metadata_columns).hint("rebalance", _DAY)
        rebalanced_df.write.partitionBy(_DAY).parquet(self.folder.child(folder_name))
        day_dirs = self.folder.names(f"{folder_name}/{_DAY}=*")
        return {
            day_dir.partition("=")[2]: f"{self.folder.name}/{folder_name}/{day_dir}"
            for day_dir in day_dirs
        }

    def _replace(self, name: str, df: DataFrame, file_format: str) -> DataFrame:
        part = self._write(name, df, file_format)
        self.manifest.tables[name] = TableFiles(
            file_format, df.schema.jsonValue(), [part]
        )
        return self.read(name)

    def _write(self, folder_name: str, df: DataFrame, file_format: str) -> str:
        write_files(df, self.folder.child(folder_name), file_format)
        return f"{self.folder.name}/{folder_name}"


class Output:
    """A job's output directory. Defaults to scratch space that lasts until the application ends."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else Scratch(spark).new_path()
        self._manifests = Folder(spark, f"{self.path}/_releases")
        latest_name = self._manifests.last_name("*.json")
        self._number = int(latest_name.removesuffix(".json")) if latest_name else 0

    def latest(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        while self._manifests.has(_manifest_name(self._number + 1)):
            self._number += 1
        return self._release(self._number)

    def read(self, name: str) -> DataFrame:
        return self.latest().read(name)

    @contextmanager
    def publish(self) -> Iterator[DraftRelease]:
        """Yield a draft release and commit it unless the `with` block raises."""
        manifest = self.latest().manifest
        manifest.number += 1
        draft = DraftRelease(self.spark, self.path, manifest)
        try:
            yield draft
        except Exception:
            # Appends are stored outside the draft, so keep it for the next release to mark abandoned.
            if not draft.has_appended:
                draft.folder.remove()
            raise
        attempts = Folder(self.spark, self.path).names(
            f"{_release_name(manifest.number)}-*"
        )
        manifest.abandoned += [name for name in attempts if name != draft.folder.name]
        self._manifests.create_text(
            _manifest_name(manifest.number), json.dumps(asdict(manifest))
        )
        logger.info("published release %d of %s", manifest.number, self.path)

    def publish_once(
        self,
        run_id: str | None,
        write_fn: Callable[[DraftRelease], object],
        target_df: DataFrame | None = None,
    ) -> Release:
        """Publish the output of `write_fn` idempotently per `run_id` and return the run's release.

        `target_df` is the table that the run updates. If it was read from this same output,
        `run_id` is required, because a retry would otherwise apply the update twice.
        """
        if not run_id and target_df is not None:
            input_dirs = {file.rpartition("/")[0] for file in target_df.inputFiles()}
            if any(map(Folder(self.spark, self.path).holds, map(unquote, input_dirs))):
                raise RunIdRequiredError(
                    f"the input lies in {self.path}; give the run an id"
                )
        if number := self.latest().manifest.runs.get(run_id):
            logger.info("%s is already in release %d of %s", run_id, number, self.path)
            return self._release(number)
        with self.publish() as draft:
            write_fn(draft)
            if run_id:
                draft.manifest.runs[run_id] = draft.manifest.number
        return draft

    def _release(self, number: int) -> Release:
        if not number:
            return Release(self.spark, self.path, Manifest())
        manifest = Manifest.from_json(self._manifests.read_text(_manifest_name(number)))
        return Release(self.spark, self.path, manifest)


def publish_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Publish a job's only table and return a DataFrame over the written files."""
    with Output(df.sparkSession, output).publish() as release:
        return release.table(name, df)


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"


def _release_name(number: int) -> str:
    return f"release-{number:010d}"
