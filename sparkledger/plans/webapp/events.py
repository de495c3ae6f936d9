"""Current and historical web app state per user, derived from UI events.

`compute_counters` and `login_states` accept both batch and streaming DataFrames;
`streaming.webapp` keeps their results up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.labels import map_labels
from sparkledger.operators.timeline import Timeline, running_max, latest, total
from sparkledger.sources.catalog import UI_EVENTS
from sparkledger.sources.tables import Inputs

EVENT_ORDER = ("ts", "event_id")

# Counter delta and login state by event type, and the greeting for each login state.
COUNTER_STEPS = {"increment": 1, "decrement": -1}
LOGIN_STATE_BY_EVENT = {"login": True, "logout": False}
GREETINGS = {True: "Welcome back", False: "Please sign up."}


def filter_user_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `user_id`, without the conversion form columns."""
    user_events = events.filter(F.col("user_id").isNotNull())
    return user_events.select("user_id", *EVENT_ORDER, "event_type")


def compute_counters(events: DataFrame) -> DataFrame:
    """Compute each user's counter. `events` must already be deduplicated."""
    delta = map_labels(F.col("event_type"), COUNTER_STEPS, 0)
    return events.groupBy("user_id").agg(
        F.count_if(delta > 0).alias("increments"),
        F.count_if(delta < 0).alias("decrements"),
        F.sum(delta).alias("counter"),
    )


def login_states(events: DataFrame) -> DataFrame:
    """Compute each user's login state and greeting. Tolerates duplicate and out-of-order events."""
    state = map_labels(F.col("event_type"), LOGIN_STATE_BY_EVENT)
    state_change = F.when(
        state.isNotNull(), F.struct(*EVENT_ORDER, state.alias("state"))
    )
    logged_in = F.coalesce("last.state", F.lit(False))
    return (
        events.groupBy("user_id")
        .agg(F.max(state_change).alias("last"))
        .select(
            "user_id",
            logged_in.alias("logged_in"),
            F.col("last.ts").alias("changed_at"),
            map_labels(logged_in, GREETINGS).alias("greeting"),
        )
    )


def current_counters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each user's current counter from the full event log in batch mode."""
    return compute_counters(
        filter_user_events(UI_EVENTS.read(spark, inputs)).drop("ts").distinct()
    )


def current_logins(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each user's current login state from the full event log in batch mode."""
    return login_states(filter_user_events(UI_EVENTS.read(spark, inputs)))


def counter_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each user's counter value and its running maximum after every counter event."""
    events = filter_user_events(UI_EVENTS.read(spark, inputs))
    counter_events = events.filter(F.col("event_type").isin(*COUNTER_STEPS)).select(
        "user_id",
        *EVENT_ORDER,
        map_labels(F.col("event_type"), COUNTER_STEPS).alias("step"),
    )
    timeline = Timeline(counter_events, ["user_id"], EVENT_ORDER)
    with_counter = timeline.running(
        counter_events.distinct(), counter=total(F.col("step"))
    )
    with_peak = timeline.running(
        with_counter, peak=running_max(F.greatest("counter", F.lit(0)))
    )
    return with_peak.select("event_id", "user_id", "counter", "peak")


def login_sessions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each user's login sessions, counting the events other than logins and logouts.

    Logouts split a user's events into segments. A segment that contains a login yields one
    session, from its first login to the end of the segment.
    """
    state = F.col("state")
    events = filter_user_events(UI_EVENTS.read(spark, inputs)).select(
        "user_id",
        *EVENT_ORDER,
        map_labels(F.col("event_type"), LOGIN_STATE_BY_EVENT).alias("state"),
    )
    segmented = Timeline(events, ["user_id"], EVENT_ORDER).running(
        events.distinct(),
        stretch=total((~state).cast("int"), before=True),
        was_in=latest(state, before=True),
    )
    was_logged_in = F.coalesce("was_in", F.lit(False))
    return (
        segmented.filter(was_logged_in | state)
        .groupBy("user_id", "stretch")
        .agg(
            F.max(F.when(~was_logged_in, F.col("event_id"))).alias("login_event_id"),
            F.min("ts").alias("started_at"),
            F.max(F.when(~state, F.col("ts"))).alias("ended_at"),
            F.count_if(state.isNull()).alias("n_actions"),
        )
        .select("login_event_id", "user_id", "started_at", "ended_at", "n_actions")
    )
