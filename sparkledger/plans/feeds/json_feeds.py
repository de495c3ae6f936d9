"""Ingestion jobs for feeds delivered as files, each containing a JSON array of records.

Every job publishes its records together with a list of unreadable files. A rerun overwrites both,
so no file is ingested twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.labels import map_labels, threshold_band
from sparkledger.functions.money import MONEY, Number, ratio
from sparkledger.functions.text import plain_number, render_template
from sparkledger.session import cached
from sparkledger.sources.json_arrays import JsonField, parse_json_arrays
from sparkledger.sources.landed import (
    read_feed,
    explode_records,
    scan_records,
    unreadable_files,
)
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import DraftRelease, Output

# Schema of each feed: output columns mapped to their source JSON fields.
FEEDS = {
    "posts": {
        "post_id": JsonField("id", "bigint"),
        "title": JsonField("title"),
        "body": JsonField("body"),
    },
    "students": {
        "student_name": JsonField("name"),
        "school": JsonField("school"),
        "total": JsonField("total", "int"),
        "goal": JsonField("goal", "int"),
    },
    "cohorts": {
        "cohort_code": JsonField("cohortCode"),
        "technology": JsonField("technology"),
        "start_date": JsonField("startDate"),
        "trainer_name": JsonField("trainerName"),
        "coach_name": JsonField("coachName"),
        "current_status": JsonField("currentStatus"),
    },
    "offices": {
        "office_name": JsonField("name"),
        "address": JsonField("address"),
        "rent": JsonField("rent", MONEY),
    },
    "books": {
        "book_id": JsonField("id", "bigint"),
        "bname": JsonField("bname"),
        "price": JsonField("price", MONEY),
    },
}

# Cohort colours by status, and rent bands as (at or below the limit, above the limit).
STATUS_COLORS = {"Ongoing": "green"}
OTHER_COLOR = "blue"
RENT_LIMIT = Decimal(60000)
RENT_BANDS = ("textRed", "textGreen")


def read_feed_records(
    spark: SparkSession, inputs: Inputs, feed: str = "posts", strict: bool = False
) -> DataFrame:
    """Read a feed's records, each with its `file_id` and position in the file.

    Unreadable files are logged and skipped, or raise an error if `strict` is set.
    """
    return scan_records(_parse_feed_files(spark, inputs, feed), strict)


def posts_ingest_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish the id, title and body of every blog post in the feed, including duplicates."""
    with _ingest_feed(spark, inputs, "posts", output) as (posts, release):
        return release.table("posts", posts)


def student_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each student's score as total / goal, formatted with `%` but not scaled by 100."""
    return _with_score(read_feed_records(spark, inputs, "students"))


def student_score_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish a score card for every student."""
    with _ingest_feed(spark, inputs, "students", output) as (students, release):
        return release.table("score_cards", _with_score(students))


def cohort_colors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the training cohorts with a status colour that highlights ongoing ones."""
    return _with_color(read_feed_records(spark, inputs, "cohorts"))


def cohort_status_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish the training cohorts with their status colour."""
    with _ingest_feed(spark, inputs, "cohorts", output) as (cohorts, release):
        return release.table("cohorts", _with_color(cohorts))


def rent_bands(
    spark: SparkSession, inputs: Inputs, limit: Number = RENT_LIMIT
) -> DataFrame:
    """Return the office listings with their rent band."""
    return _with_band(read_feed_records(spark, inputs, "offices"), limit)


def office_rent_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    limit: Number = RENT_LIMIT,
) -> DataFrame:
    """Publish the office listings with their rent band."""
    with _ingest_feed(spark, inputs, "offices", output) as (offices, release):
        return release.table("offices", _with_band(offices, limit))


def book_list_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish the books as a table, and as tab-separated lines in their order within each file."""
    line = render_template(
        "{file_id}\t{pos}\t{bname}\t{price}", price=plain_number(F.col("price"))
    )
    with _ingest_feed(spark, inputs, "books", output) as (books, release):
        release.lines("book_lines", books.withColumn("line", line), "line")
        return release.table("books", books)


def _parse_feed_files(spark: SparkSession, inputs: Inputs, feed: str) -> DataFrame:
    return parse_json_arrays(read_feed(spark, inputs, feed), FEEDS[feed])


@contextmanager
def _ingest_feed(
    spark: SparkSession, inputs: Inputs, feed: str, output: str | None
) -> Iterator[tuple[DataFrame, DraftRelease]]:
    """A feed's records, parsed once, and a release that already lists its unreadable files."""
    with (
        cached(_parse_feed_files(spark, inputs, feed)) as parsed_files,
        Output(spark, output).publish() as release,
    ):
        release.table("unreadable_files", unreadable_files(parsed_files))
        yield explode_records(parsed_files), release


def _with_score(students: DataFrame) -> DataFrame:
    scored = students.withColumn("score", ratio(F.col("total"), F.col("goal")))
    return scored.withColumn(
        "score_text", F.concat(F.col("score").cast("string"), F.lit("%"))
    )


def _with_color(cohorts: DataFrame) -> DataFrame:
    return cohorts.withColumn(
        "color", map_labels(F.col("current_status"), STATUS_COLORS, OTHER_COLOR)
    )


def _with_band(offices: DataFrame, limit: Number) -> DataFrame:
    return offices.withColumn("band", threshold_band(F.col("rent"), limit, *RENT_BANDS))
