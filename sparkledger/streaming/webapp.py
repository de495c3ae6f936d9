"""Streaming jobs that maintain per-user web app state from UI events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.functions.clock import period_number, span
from sparkledger.operators.lookups import lookup
from sparkledger.plans.webapp.events import (
    compute_counters,
    login_states,
    filter_user_events,
)
from sparkledger.session import cached
from sparkledger.sources.catalog import UI_EVENTS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import TOMBSTONE_COLUMN, DraftRelease, Output
from sparkledger.streaming.runner import (
    ChangeStream,
    get_earliest_date,
    deduplicate_stream,
    merge_streams,
    publish_batches,
)


def event_counter_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    remember: str | None = None,
) -> DataFrame:
    """Maintain each user's up/down counter. Duplicates are dropped and late events always count."""
    events = filter_user_events(UI_EVENTS.stream(spark, inputs, files_per_batch))
    updates = compute_counters(deduplicate_stream(events, "event_id", remember))
    target = Output(spark, output)
    merge_streams(target, every, counters=ChangeStream(updates, ["user_id"]))
    return target.read("counters")


def login_state_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's login state. A late event never overrides a newer one."""
    updates = login_states(
        filter_user_events(UI_EVENTS.stream(spark, inputs, files_per_batch))
    )
    target = Output(spark, output)
    merge_streams(target, every, login_states=ChangeStream(updates, ["user_id"]))
    return target.read("login_states")


def ui_visit_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    idle_minutes: int = 30,
    files_per_batch: int | None = None,
    every: str | None = None,
    remember: str | None = None,
) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps longer than `idle_minutes`.

    Spark's session windows drop late events and do not emit open sessions. Here the visits table
    is the state, so a late event can extend an existing visit or merge two. Visits are partitioned
    by end date, and a batch reads only those that end late enough for its events to affect them.
    """
    idle_timeout = timedelta(minutes=idle_minutes)
    events = filter_user_events(UI_EVENTS.stream(spark, inputs, files_per_batch))

    def write_batch(batch: DataFrame, release: DraftRelease) -> None:
        with cached(_build_partial_visits(batch, idle_timeout)) as batch_visits:
            partial_visits = batch_visits.withColumn("stored", F.lit(False))
            if release.has("visits"):
                lookback_start = F.min("first_ts") - span(idle_timeout)
                cutoffs = batch_visits.groupBy("user_id").agg(
                    lookback_start.alias("reach")
                )
                recent_visits = release.read_since(
                    "visits", get_earliest_date(cutoffs, "reach")
                )
                candidates = lookup(recent_visits, cutoffs, "user_id").filter(
                    F.col("last_ts") >= F.col("reach")
                )
                partial_visits = partial_visits.unionByName(
                    candidates.drop("reach").withColumn("stored", F.lit(True))
                )
            changes = _build_visit_changes(partial_visits, idle_timeout)
            release.merge_by_date("visits", changes, ["user_id", "last_ts"], "last_ts")

    target = Output(spark, output)
    publish_batches(
        deduplicate_stream(events, "event_id", remember), target, write_batch, every
    )
    return target.read("visits")


def _build_partial_visits(events: DataFrame, idle_timeout: timedelta) -> DataFrame:
    """Pre-aggregate each user's events into time buckets of length `idle_timeout`.

    Events in one bucket always belong to the same visit. Even for a very active user, this leaves
    at most one row per bucket for the window functions in `_build_visit_changes`.
    """
    return (
        events.groupBy(
            "user_id", period_number(F.col("ts"), idle_timeout).alias("period")
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("event_type") == "convert").alias("n_conversions"),
        )
        .drop("period")
    )


def _build_visit_changes(
    partial_visits: DataFrame, idle_timeout: timedelta
) -> DataFrame:
    """Return upserts for new or changed visits, and tombstones for stored visits that now end later."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "stored")
    previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_visit_start = F.coalesce(
        F.col("first_ts") > previous_end + span(idle_timeout), F.lit(True)
    )
    sessionized = partial_visits.withColumn("opens", is_visit_start).withColumn(
        "start", F.max(F.when(F.col("opens"), F.col("first_ts"))).over(user_window)
    )

    visit_window = Window.partitionBy("user_id", "start")
    visit_cols = {
        "last_ts": F.max("last_ts").over(visit_window),
        "n_events": F.sum("n_events").over(visit_window),
        "n_conversions": F.sum("n_conversions").over(visit_window),
        "changed": F.bool_or(~F.col("stored")).over(visit_window),
        "stored_end": F.when(F.col("stored"), F.col("last_ts")),
    }
    is_tombstone = F.col(TOMBSTONE_COLUMN)
    stored_end = F.col("stored_end")
    return (
        sessionized.withColumns(visit_cols)
        .filter("changed")
        .withColumn(TOMBSTONE_COLUMN, F.explode(F.lit([False, True])))
        .filter(
            F.when(is_tombstone, stored_end < F.col("last_ts")).otherwise(
                F.col("opens")
            )
        )
        .withColumn(
            "last_ts", F.when(is_tombstone, stored_end).otherwise(F.col("last_ts"))
        )
        .drop("stored", "opens", "start", "changed", "stored_end")
    )
