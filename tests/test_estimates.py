"""Tests that sketches and samples match exact results within their stated error bounds."""

from __future__ import annotations

from datetime import timedelta
from statistics import fmean

import pytest

from sparkledger.plans.payments.estimates import (
    approx_amount_quantiles,
    transfer_audit_sample,
)
from sparkledger.plans.services.traffic import approx_active_clients, approx_hot_paths
from sparkledger.sources.catalog import REQUESTS, TRANSFERS
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    START,
    get_data_folder,
    collect_sorted_rows,
    run_sql,
    write_table,
)


@pytest.fixture(params=["awkward", "sf0.1"])
def inputs(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_data_folder(request.param)


def test_active_client_estimates_are_within_error_bounds(spark, inputs):
    query = """SELECT ts::DATE, count(DISTINCT request_id), list(client_ip)
               FROM api_requests GROUP BY 1"""
    daily_rows = sorted(run_sql(query, inputs)[1])
    clients_by_day = {
        day: set(client_ips) - {None} for day, _, client_ips in daily_rows
    }

    result = collect_sorted_rows(approx_active_clients(spark, inputs))
    assert [row[:2] for row in result] == [row[:2] for row in daily_rows]
    for day, _, daily_estimate, weekly_estimate in result:
        weekly_clients = set().union(
            *[clients_by_day.get(day - timedelta(days=lag), ()) for lag in range(7)]
        )
        assert daily_estimate == pytest.approx(len(clients_by_day[day]), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_clients), rel=0.05)


def check_hot_paths(spark, inputs: str) -> None:
    query = (
        "SELECT request_path, count(DISTINCT request_id) FROM api_requests GROUP BY 1"
    )
    exact_counts = dict(run_sql(query, inputs)[1])
    error_bound = sum(exact_counts.values()) / 1000
    estimates = dict(collect_sorted_rows(approx_hot_paths(spark, inputs)))
    assert {
        path for path, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(estimates)
    for path, estimate in estimates.items():
        assert exact_counts[path] >= error_bound
        assert estimate == pytest.approx(exact_counts[path], abs=error_bound)


def test_hot_path_estimates_are_within_error_bounds(spark, inputs):
    check_hot_paths(spark, inputs)


def test_hot_paths_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    paths = (
        ["/just-in"] * 200 + ["/hot"] * 33_000 + [f"/rare/{n}" for n in range(66_701)]
    )
    rows = [
        (n, START, START, None, path)
        for n, path in enumerate(paths + ["/just-out"] * 99)
    ]
    check_hot_paths(spark, write_table(tmp_path, REQUESTS, rows + rows[-1:] * 500))


def test_empty_log_has_no_hot_paths(spark, tmp_path):
    check_hot_paths(spark, write_table(tmp_path, REQUESTS, []))


def test_amount_quantiles_are_within_rank_error_bounds(spark, inputs):
    query = """
        SELECT date_trunc('month', requested_at)::DATE, account_type, list(amount)
        FROM (SELECT DISTINCT * FROM transfers) JOIN bank_accounts ON account_id = from_account_id
        WHERE amount > 0 GROUP BY ALL"""
    groups = {
        (month, account_type): amounts
        for month, account_type, amounts in run_sql(query, inputs)[1]
    }

    result = collect_sorted_rows(approx_amount_quantiles(spark, inputs))
    assert len(result) == len(groups)
    for month, account_type, count, *estimates in result:
        amounts = groups[month, account_type]
        assert count == len(amounts)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.002) * count
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.002) * count
            )


def test_audit_sample_is_stratified_weighted_and_uniform(spark, inputs):
    query = "SELECT requested_at::DATE, list(DISTINCT transfer_id) FROM transfers GROUP BY 1"
    sample = collect_sorted_rows(transfer_audit_sample(spark, inputs))
    relative_ranks = []
    for day, ids in run_sql(query, inputs)[1]:
        sample_size, weights = min(len(ids), 10), {
            row[0]: row[3] for row in sample if row[1] == day
        }
        assert list(weights.values()) == pytest.approx(
            [len(ids) / sample_size] * sample_size
        )
        relative_ranks += [
            (sorted(ids).index(transfer_id) + 0.5) / len(ids) for transfer_id in weights
        ]
    assert len(relative_ranks) == len(sample)
    assert fmean(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / len(relative_ranks) ** 0.5
    )


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, awkward, tmp_path
):
    deduped_inputs = write_table(
        tmp_path, TRANSFERS, sorted(set(generate_edge_case_rows()["transfers"]))
    )
    sample = collect_sorted_rows(transfer_audit_sample(spark, awkward, per_day=3))
    assert (
        collect_sorted_rows(transfer_audit_sample(spark, deduped_inputs, per_day=3))
        == sample
    )
    assert (
        collect_sorted_rows(
            transfer_audit_sample(spark, deduped_inputs, per_day=3, seed=1)
        )
        != sample
    )
