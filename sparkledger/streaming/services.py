"""Streaming jobs that monitor web service requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.clock import span
from sparkledger.operators import access
from sparkledger.plans.services import endpoints
from sparkledger.sources.catalog import REQUESTS, USERS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import DraftRelease, Output
from sparkledger.storage.scratch import Scratch
from sparkledger.streaming.runner import (
    ChangeStream,
    get_earliest_date,
    deduplicate_stream,
    merge_streams,
    publish_batches,
)

ALERT_WINDOW = "10 minutes"
ALERT_SLIDE = "5 minutes"
_ALERT_KEY = ["client_ip", "window_start"]


def request_window_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    late_hours: int = 2,
    files_per_batch: int | None = None,
    every: str | None = None,
    remember: str | None = None,
) -> DataFrame:
    """Maintain hourly request counts per endpoint and route late requests to a separate table.

    Lateness is computed from each row's event time and arrival time. A watermark would derive it
    from earlier batches, making the counts depend on batch boundaries.
    """
    is_late = F.col("received_at") > F.col("ts") + span(timedelta(hours=late_hours))
    requests = REQUESTS.stream(spark, inputs, files_per_batch).select(
        "request_id",
        "ts",
        "received_at",
        endpoints.endpoint(F.col("request_path")).alias("endpoint"),
        (F.coalesce("auth_header", F.lit("")) == "").alias("without_header"),
    )
    hourly_counts = (
        deduplicate_stream(requests.filter(~is_late), "request_id", remember)
        .groupBy(F.window("ts", "1 hour")["start"].alias("window_start"), "endpoint")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if("without_header").alias("n_without_header"),
        )
    )
    late_requests = deduplicate_stream(requests.filter(is_late), "request_id", remember)
    target = Output(spark, output)
    merge_streams(
        target,
        every,
        hourly_counts=ChangeStream(hourly_counts, ["window_start", "endpoint"]),
        too_late=ChangeStream(late_requests.select("request_id", "ts", "received_at")),
    )
    return target.read("hourly_counts")


def failed_login_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    threshold: int = 5,
    files_per_batch: int | None = None,
    every: str | None = None,
    remember: str | None = None,
) -> DataFrame:
    """Upsert an alert when an IP reaches `threshold` failed logins in a ten-minute sliding window.

    Credentials are checked per micro-batch so that a join skewed by a hot username can be split.
    Only request IDs are checkpointed, and only aggregates are written to the tables. The tables
    are partitioned by date, so a batch skips dates before its earliest window.
    """
    logins = REQUESTS.stream(spark, inputs, files_per_batch).filter(
        (F.col("request_path") == endpoints.AUTHENTICATE)
        & F.col("client_ip").isNotNull()
    )
    credentials = access.presented_credentials(
        logins.drop("request_path", "received_at")
    )

    def write_batch(batch: DataFrame, release: DraftRelease) -> None:
        auth_results = access.check_credentials(batch, USERS.read(spark, inputs))
        failures = auth_results.filter(F.col("outcome") != access.OK).select(
            "client_ip",
            F.window("ts", ALERT_WINDOW, ALERT_SLIDE)["start"].alias("window_start"),
            F.lit(1).alias("n_failures"),
            F.col("ts").alias("last_failure_at"),
        )
        with Scratch(spark) as scratch:
            counts = scratch.keep(_aggregate_failures(failures))
            if release.has("failure_counts"):
                recent_counts = release.read_since(
                    "failure_counts", get_earliest_date(counts, "window_start")
                )
                existing_counts = recent_counts.join(counts, _ALERT_KEY, "left_semi")
                counts = scratch.keep(
                    _aggregate_failures(counts.unionByName(existing_counts))
                )
            alerts = counts.filter(F.col("n_failures") >= threshold)
            release.merge_by_date("failure_counts", counts, _ALERT_KEY, "window_start")
            release.merge_by_date("alerts", alerts, _ALERT_KEY, "window_start")

    target = Output(spark, output)
    publish_batches(
        deduplicate_stream(credentials, "request_id", remember),
        target,
        write_batch,
        every,
    )
    return target.read("alerts")


def _aggregate_failures(failures: DataFrame) -> DataFrame:
    return failures.groupBy(*_ALERT_KEY).agg(
        F.sum("n_failures").alias("n_failures"),
        F.max("last_failure_at").alias("last_failure_at"),
    )
