"""Streams give the same tables however they are cut into batches, stopped and resumed."""

from __future__ import annotations

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sparkledger.errors import ForeignCheckpointError
from sparkledger.plain_sql import load_sql
from sparkledger.sources.catalog import ACCOUNTS, REQUESTS, TRANSFERS, UI_EVENTS, USERS
from sparkledger.storage import outputs
from sparkledger.storage.outputs import Output
from sparkledger.streaming import records, services, transfers, webapp
from sparkledger.streaming.runner import deduplicate_stream, publish_batches
from tests.awkward_tables import generate_edge_case_rows, get_table_spec
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    collect_sorted_column,
    get_final_plan,
    collect_sorted_rows,
    write_table,
)

# Each stream with the table that it follows and the SQL for its final result.
STREAMS = [
    (webapp.event_counter_stream, "ui_events", "current_counters"),
    (webapp.login_state_stream, "ui_events", "current_logins"),
    (webapp.ui_visit_stream, "ui_events", "ui_visit_stream"),
    (transfers.transfer_intake_stream, "transfers", "transfer_intake_stream"),
    (transfers.transfer_settlement_stream, "transfers", "transfer_settlement_stream"),
    (records.customer_merge_stream, "customer_feed", "customer_merge_stream"),
    (records.posts_upsert_stream, "landed_files", "posts_upsert_stream"),
    (services.request_window_stream, "api_requests", "request_window_stream"),
    (services.failed_login_stream, "api_requests", "failed_login_stream"),
]

# The side tables of streams, and the condition for a row's key to be in one exactly once.
SIDE_TABLES = {
    "transfer_settlement_stream": ("outcomes", "true"),
    "request_window_stream": ("too_late", "received_at > ts + INTERVAL 2 HOUR"),
    "customer_merge_stream": (
        "quarantine",
        "(customer_id IS NOT NULL AND change_type IN ('save', 'delete')) IS NOT TRUE",
    ),
}


@pytest.mark.parametrize(("job", "table", "sql_name"), STREAMS)
def test_batches_and_stops_do_not_change_the_result(
    spark, tmp_path, output, stop_once, job, table, sql_name
):
    tables = generate_edge_case_rows()
    spec = get_table_spec(table)
    inputs = str(tmp_path)
    rows = tables.pop(table)
    for name, static in tables.items():
        write_table(tmp_path, get_table_spec(name), static)

    def deliver(part: int) -> None:
        write_table(
            tmp_path,
            spec,
            rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3],
            part,
        )

    deliver(0)
    job(spark, inputs, output)
    deliver(1)
    deliver(2)
    for after_publishing in (False, True):
        stop_once(after_publishing)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, inputs, output, files_per_batch=1)
        assert Output(spark, output).latest().manifest.last_batch == int(
            after_publishing
        )

    assert_matches_sql(
        job(spark, inputs, output, files_per_batch=1), load_sql(sql_name), inputs
    )
    assert Output(spark, output).latest().manifest.last_batch == 2
    if job.__name__ in SIDE_TABLES:
        name, condition = SIDE_TABLES[job.__name__]
        sql = f"SELECT DISTINCT {spec.key} FROM {table} WHERE {condition}"
        assert_matches_sql(
            Output(spark, output).read(name).select(spec.key), sql, inputs
        )


@pytest.mark.parametrize(
    ("minutes", "files_per_batch"), [((5, 5), 1), ((5, 5), 2), ((3000, 1), 1)]
)
def test_a_transfer_in_a_later_file_still_gets_its_turn(
    spark, tmp_path, output, minutes, files_per_batch
):
    accounts = [{"account_id": n, "balance": 10 * (n == 1)} for n in (1, 2, 3)]
    write_table(tmp_path, ACCOUNTS, accounts)
    for part, (key, payee) in enumerate([(2, 3), (1, 2)]):
        transfer = key, timestamp_at(), timestamp_at(minutes=minutes[part]), 1, payee, 6
        write_table(tmp_path, TRANSFERS, [transfer], part)
    balances = transfers.transfer_settlement_stream(
        spark, str(tmp_path), output, files_per_batch
    )
    assert collect_sorted_rows(balances) == [(1, 4, 1, 1), (2, 6, 0, 0), (3, 0, 0, 0)]
    outcomes = Output(spark, output).read("outcomes")
    assert collect_sorted_rows(outcomes, "transfer_id", "status") == [
        (1, "transferred"),
        (2, "insufficient"),
    ]


def test_a_stream_refuses_a_checkpoint_that_is_not_its_outputs_own(
    spark, tmp_path, output
):
    inputs = write_table(
        tmp_path, UI_EVENTS, [(1, timestamp_at(), timestamp_at(), 1, "increment")], 0
    )
    other, copy, bare = (str(tmp_path / name) for name in ("other", "copy", "bare"))
    for folder in (output, other):
        webapp.event_counter_stream(spark, inputs, folder)
    write_table(
        tmp_path, UI_EVENTS, [(2, timestamp_at(), timestamp_at(), 1, "increment")], 1
    )

    shutil.copytree(output, copy, ignore=shutil.ignore_patterns("_checkpoint"))
    with pytest.raises(ForeignCheckpointError):
        webapp.event_counter_stream(spark, inputs, copy)
    shutil.copytree(f"{other}/_checkpoint", f"{copy}/_checkpoint")
    with pytest.raises(ForeignCheckpointError):
        webapp.event_counter_stream(spark, inputs, copy)
    shutil.copytree(f"{other}/_checkpoint", f"{bare}/_checkpoint")
    with pytest.raises(StreamingQueryException, match="ForeignCheckpointError"):
        webapp.event_counter_stream(spark, inputs, bare)
    assert collect_sorted_column(
        webapp.event_counter_stream(spark, inputs, output), "counter"
    ) == [2]


@pytest.mark.parametrize(
    ("job", "spec", "values", "table"),
    [
        (webapp.ui_visit_stream, UI_EVENTS, (1, "press"), "visits"),
        (
            services.failed_login_stream,
            REQUESTS,
            ("10.0.0.1", "/authenticate"),
            "failure_counts",
        ),
    ],
)
def test_a_new_day_reads_and_rewrites_no_older_one(
    spark, tmp_path, output, monkeypatch, job, spec, values, table
):
    def deliver(part: int, *hours: int) -> dict[str, list[str]]:
        write_table(
            tmp_path,
            spec,
            [(h, timestamp_at(hours=h), timestamp_at(hours=h), *values) for h in hours],
            part,
        )
        job(spark, write_table(tmp_path, USERS, []), output)
        return Output(spark, output).latest().manifest.tables[table].days

    monkeypatch.setattr(outputs, "MAX_PENDING_MERGES", 1)
    before = deliver(0, 12, 36, 60)
    for file in Path(output).glob("*/*/day=2025-04-0[12]/*.parquet"):
        file.write_bytes(b"spoilt for the test, so that reading it would fail")
    after = deliver(1, 62, 84)
    assert [day for day in after if after[day] != before.get(day)] == [
        "2025-04-03",
        "2025-04-04",
    ]
    recent = (
        Output(spark, output).latest().read_since(table, timestamp_at(days=2).date())
    )
    assert recent.count() == (3 if table == "visits" else 6)


def test_late_events_extend_and_join_stored_visits(spark, tmp_path, output):
    def visits_after(part: int, *minutes: int) -> list[tuple]:
        presses = [
            (m, timestamp_at(minutes=m), timestamp_at(days=1), 1, "press")
            for m in minutes
        ]
        inputs = write_table(tmp_path, UI_EVENTS, presses, part)
        visits = webapp.ui_visit_stream(spark, inputs, output)
        return collect_sorted_rows(visits, "first_ts", "last_ts", "n_events")

    assert len(visits_after(0, 10, 70, 101)) == 3
    joined = [
        (timestamp_at(), timestamp_at(minutes=70), 4),
        (timestamp_at(minutes=101), timestamp_at(minutes=101), 1),
    ]
    assert visits_after(1, 0, 40, 70) == joined


def test_bounded_memory_still_counts_very_late_events_and_drops_recent_copies(
    spark, tmp_path, output
):
    recent = (1, timestamp_at(days=900), timestamp_at(days=900), 1, "decrement")
    ancient = (2, timestamp_at() - timedelta(days=900), timestamp_at(), 1, "decrement")
    for part, presses in enumerate([[recent], [recent], [ancient, recent]]):
        write_table(tmp_path, UI_EVENTS, presses, part)
    counters = webapp.event_counter_stream(
        spark, str(tmp_path), output, 1, remember="1 day"
    )
    assert collect_sorted_rows(counters) == [(1, 0, 2, -2)]


def test_posts_are_picked_up_from_a_folder_as_they_land(spark, tmp_path, output):
    landing = tmp_path / "landing"
    landing.mkdir()
    inputs = {"posts": str(landing)}
    assert collect_sorted_rows(records.posts_upsert_stream(spark, inputs, output)) == []

    (landing / "a.json").write_text('[{"id": 1, "title": "draft"}]')
    (landing / "cut.json").write_text(
        '[{"id": 1, "ti'
    )  # broken text, made up for the test
    records.posts_upsert_stream(spark, inputs, output)
    (landing / "b.json").write_text('[{"id": 1, "title": "final"}]')
    posts = records.posts_upsert_stream(spark, inputs, output)

    assert collect_sorted_rows(posts, "post_id", "title", "n_seen") == [(1, "final", 2)]
    unreadable = collect_sorted_column(
        Output(spark, output).read("unreadable_files"), "file_path"
    )
    assert [Path(path).name for path in unreadable] == ["cut.json"]


def test_with_an_interval_a_stream_keeps_running_until_stopped(spark, tmp_path, output):
    def deliver(part: int, kind: str) -> str:
        return write_table(
            tmp_path,
            UI_EVENTS,
            [(part, timestamp_at(minutes=part), timestamp_at(), 1, kind)],
            part,
        )

    def state_after(batch: int) -> list[bool]:
        deadline = time.monotonic() + 120
        while Output(spark, output).latest().manifest.last_batch < batch:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)
        return collect_sorted_column(
            Output(spark, output).read("login_states"), "logged_in"
        )

    with ThreadPoolExecutor() as pool:
        inputs = deliver(0, "login")
        running = pool.submit(
            webapp.login_state_stream, spark, inputs, output, every="1 second"
        )
        try:
            assert state_after(0) == [True]
            deliver(1, "logout")
            assert state_after(1) == [False]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_column(running.result(), "greeting") == ["Please sign up."]


def test_what_is_done_with_a_batch_runs_adaptively(spark, awkward, output):
    plans = []

    def write(batch, release) -> None:
        plans.append(get_final_plan(batch.groupBy("user_id").count()))

    events = deduplicate_stream(
        UI_EVENTS.stream(spark, awkward), "event_id", remember=None
    )
    publish_batches(events, Output(spark, output), write, every=None)
    assert [plan.startswith("AdaptiveSparkPlan") for plan in plans] == [True]
