from __future__ import annotations

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from sparkledger.session import build_session
from sparkledger.storage.folders import Folder
from sparkledger.storage.scratch import Scratch
from tests.awkward_tables import write_edge_case_tables
from tests.support import Stopped


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a Spark session in a time zone with daylight saving to expose any reliance on UTC."""
    session = build_session(
        "sparkledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def rows_written(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the row count of each scratch table that the test writes."""
    original_keep, row_counts = Scratch.keep, []

    def keep_spy(scratch_space: Scratch, df: DataFrame) -> DataFrame:
        materialized = original_keep(scratch_space, df)
        row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in materialized.inputFiles())
        )
        return materialized

    monkeypatch.setattr(Scratch, "keep", keep_spy)
    return row_counts


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_once(monkeypatch: pytest.MonkeyPatch):
    """Return a function that makes the next publish fail just before or after writing its manifest."""
    original_create_text = Folder.create_text

    def inject_failure(after_publishing: bool = False) -> None:
        def fail_once(folder: Folder, name: str, text: str) -> None:
            monkeypatch.setattr(Folder, "create_text", original_create_text)
            if after_publishing:
                original_create_text(folder, name, text)
            raise Stopped

        monkeypatch.setattr(Folder, "create_text", fail_once)

    return inject_failure
