"""Tests for physical plan properties that affect scalability, such as shuffles, pushdown and skew."""

from __future__ import annotations

import re

import pytest

from sparkledger.operators.loading import load
from sparkledger.operators.lookups import (
    lookup,
    lookup_first,
    lookup_strict,
    flag_existing_keys,
)
from sparkledger.operators.paging import sort_page
from sparkledger.plans.countries.files import LIST_ID, PROPERTIES
from sparkledger.plans.feeds import json_feeds, squads
from sparkledger.plans.loans.reminders import reminder_preview
from sparkledger.plans.payments import activity, estimates
from sparkledger.plans.rules import previews
from sparkledger.plans.services import details
from sparkledger.plans.webapp.events import counter_history
from sparkledger.session import settings
from sparkledger.sources.catalog import CUSTOMERS
from sparkledger.sources.json_arrays import parse_json_arrays
from sparkledger.sources.landed import read_feed, explode_records
from sparkledger.sources.xml_beans import parse_bean_list
from tests.support import collect_sorted_column, get_final_plan


def json_records(spark, inputs):
    files = read_feed(spark, inputs, "offices")
    return explode_records(parse_json_arrays(files, json_feeds.FEEDS["offices"]))


def xml_records(spark, inputs):
    return explode_records(
        parse_bean_list(read_feed(spark, inputs, "country_list"), LIST_ID, PROPERTIES)
    )


@pytest.fixture(autouse=True)
def large_table_settings(spark):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE skew threshold."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def skewed_requests(spark):
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr("xxhash64(id) AS request", "if(id % 3 = 0, 0, id) AS key")


@pytest.mark.parametrize(
    "view",
    [
        previews.discounted_customers,
        previews.rule_messages,
        previews.interest_compounding,
        json_records,
        squads.picked_players,
        lambda spark, inputs: load(CUSTOMERS.read(spark, inputs), CUSTOMERS).accepted,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(spark, awkward, view):
    assert not re.search("Exchange|Python|Arrow", get_final_plan(view(spark, awkward)))


def test_xml_files_are_scanned_once_and_not_shuffled(spark, awkward):
    plan_nodes = re.findall(
        r"Exchange|FileScan|\w*Python\w*", get_final_plan(xml_records(spark, awkward))
    )
    assert plan_nodes == ["ArrowEvalPython", "FileScan"]


@pytest.mark.parametrize(
    ("view", "pushed", "unread"),
    [
        (reminder_preview, "LessThanOrEqual(due_date", "loan_number"),
        (
            details.account_details,
            "StringStartsWith(request_path,/accounts/)",
            "auth_header",
        ),
        (activity.transfer_netting, "GreaterThan(amount", "received_at"),
        (json_records, "EqualTo(feed,offices)", "file_path"),
        (xml_records, "EqualTo(feed,country_list)", "file_path"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward, view, pushed, unread
):
    plan = get_final_plan(view(spark, awkward))
    assert pushed in plan
    assert unread not in plan


@pytest.mark.parametrize("view", [json_records, xml_records])
def test_each_file_is_parsed_once(spark, awkward, view):
    assert (
        len(re.findall("from_json|from_xml", get_final_plan(view(spark, awkward)))) == 1
    )


@pytest.mark.parametrize(
    "look_up",
    [
        lambda requests, lookup_df: lookup_first(requests, lookup_df, "key", ["value"]),
        lambda requests, lookup_df: lookup_strict(requests, lookup_df, "key"),
        lambda requests, lookup_df: flag_existing_keys(
            requests, lookup_df, "key", "known"
        ),
    ],
)
def test_skew_join_applies_with_aggregated_lookup_table(
    spark, skewed_requests, look_up
):
    lookup_df = spark.range(2000).selectExpr("id % 1000 AS key", "id AS value")
    assert "skew=true" in get_final_plan(look_up(skewed_requests, lookup_df))


def test_skew_is_detected_with_thousands_of_shuffle_partitions(spark, skewed_requests):
    with settings(spark, {"spark.sql.shuffle.partitions": "2400"}):
        joined = lookup(
            skewed_requests, spark.range(10).toDF("key"), "key", how="inner"
        )
        assert "skew=true" in get_final_plan(joined)


@pytest.mark.parametrize("view", [activity.top_payees, estimates.transfer_audit_sample])
def test_window_group_limit_applies_before_shuffle(spark, awkward, view):
    assert re.search("WindowGroupLimit.*Partial", get_final_plan(view(spark, awkward)))


@pytest.mark.parametrize("view", [counter_history, activity.transfer_velocity])
def test_windows_run_per_slice_or_over_slice_aggregates(spark, awkward, view):
    plan = get_final_plan(view(spark, awkward))
    windows = re.findall(r"Window \[.*", plan)
    assert len(windows) > 1
    assert all("_slice" in window for window in windows)
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_approx_quantiles_use_broadcast_join_and_partial_aggregation(spark, awkward):
    plan = get_final_plan(estimates.approx_amount_quantiles(spark, awkward))
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]
    assert plan.count("Exchange hashpartitioning") == plan.count("partial_count") == 1


def test_deep_pagination_avoids_single_task_merge(spark, scratch):
    df = spark.range(200_000).selectExpr("-id AS value")
    page = sort_page(df, ["value"], 9000, 20, scratch).rows
    assert not re.search("TakeOrdered|Limit", get_final_plan(page))
    assert collect_sorted_column(page) == list(range(-19_999, -19_979))
