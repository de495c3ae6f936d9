"""Tests that settlement is equivalent to processing transfers sequentially."""

from __future__ import annotations

from decimal import Decimal
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkledger.errors import ControlTotalError
from sparkledger.operators.ledger import Ledger, settle, transfer_funds
from sparkledger.plans.ledger.close import month_end_close
from sparkledger.plans.ledger.transfers import (
    transfer_funds_job,
    transfer_replay,
    transfer_replay_strict,
)
from sparkledger.sources.catalog import ACCOUNTS, CUSTOMERS, LOANS, TRANSFERS
from sparkledger.storage.outputs import Output
from sparkledger.storage.scratch import Scratch
from tests.support import (
    START,
    Stopped,
    collect_sorted_column,
    collect_sorted_rows,
    write_table,
)

BALANCES_SCHEMA = "account_id bigint, balance decimal(24,8)"
TRANSFERS_SCHEMA = "transfer_id bigint, from_account_id bigint, to_account_id bigint, amount decimal(24,8)"


def settle_sequentially(
    balances: dict, transfers: list, strict: bool
) -> tuple[dict, list[bool]]:
    balances, decisions = dict(balances), []
    for source, destination, amount in transfers:
        source_balance = balances.get(source)
        can_credit = balances.get(destination) is not None
        accepted = (
            source_balance is not None
            and amount is not None
            and source_balance >= amount
        )
        if accepted and strict:
            accepted = can_credit and amount >= 0
        if accepted:
            balances[source] -= amount
            if can_credit:
                balances[destination] += amount
        decisions.append(accepted)
    return balances, decisions


def to_decimal(value: object) -> Decimal | None:
    return None if value is None else Decimal(value)


def make_accounts_df(spark, balances: dict):
    return spark.createDataFrame(
        [(k, to_decimal(v)) for k, v in balances.items()], BALANCES_SCHEMA
    )


def check_settlement(spark, balances, transfers, block_rows, strict=False) -> None:
    rows = [
        (n, src, dst, to_decimal(amount))
        for n, (src, dst, amount) in enumerate(transfers)
    ]
    closing_balances, decisions = settle_sequentially(balances, transfers, strict)
    with Scratch(spark) as scratch:
        input_dfs = make_accounts_df(spark, balances), spark.createDataFrame(
            rows[::-1], TRANSFERS_SCHEMA
        )
        ledger = settle(*input_dfs, scratch, ["transfer_id"], strict, block_rows)
        assert collect_sorted_rows(ledger.outcomes, "transfer_id", "accepted") == list(
            enumerate(decisions)
        )
        assert (
            dict(
                collect_sorted_rows(ledger.closing_accounts(), "account_id", "balance")
            )
            == closing_balances
        )


@pytest.mark.parametrize(("seed", "strict"), [(1, False), (2, False), (3, True)])
def test_settlement_with_low_balances_and_hot_key_across_blocks(spark, seed, strict):
    rng = Random(seed)
    balances = {key: rng.choice([None, -5, 0, 10, 30, 80]) for key in range(1, 25)} | {
        0: 50
    }
    account_ids = [0] * 13 + [None, *range(1, 27)]
    amounts = [None, 0, -15, -3, Decimal("0.00000001"), *range(1, 40)]
    transfers = [
        (*rng.choices(account_ids, k=2), rng.choice(amounts)) for _ in range(900)
    ]
    check_settlement(spark, balances, transfers, block_rows=200, strict=strict)


@pytest.mark.parametrize("opening", [99, 100])
def test_settles_chain_of_dependent_transfers(spark, opening):
    balances = dict.fromkeys(range(2001), 0) | {0: opening}
    check_settlement(
        spark, balances, [(n, n + 1, 100) for n in range(2000)], block_rows=1200
    )


def test_chain_over_twenty_blocks_has_bounded_write_amplification(spark, rows_written):
    balances = dict.fromkeys(range(2001), 0) | {0: 100}
    check_settlement(
        spark, balances, [(n, n + 1, 100) for n in range(2000)], block_rows=100
    )
    assert sum(rows_written) < 9 * 2000


def test_cyclic_transfers_carry_inactive_account_balances_across_ranges(spark):
    """The unscaled decimal amounts do not fit in 64 bits."""
    amount, rng = 10**15, Random(7)
    path = [0, *[rng.randrange(60) for _ in range(240)]]
    transfers = [
        transfer
        for a, b in pairwise(path)
        for transfer in ((a, b, amount), (a, b, amount))
    ]
    check_settlement(
        spark, dict.fromkeys(range(60), 1) | {0: amount}, transfers, block_rows=100
    )


ACCOUNT_ID_STRATEGY = st.none() | st.integers(0, 4)
AMOUNT_STRATEGY = st.none() | st.integers(-3, 8)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    balances=st.dictionaries(st.integers(0, 3), AMOUNT_STRATEGY, min_size=3),
    transfers=st.lists(
        st.tuples(ACCOUNT_ID_STRATEGY, ACCOUNT_ID_STRATEGY, AMOUNT_STRATEGY),
        min_size=40,
        max_size=80,
    ),
)
def test_settlement_matches_reference_for_arbitrary_transfers(
    spark, balances, transfers
):
    check_settlement(spark, balances, transfers, block_rows=30)


@pytest.mark.parametrize(
    ("transfer", "strict", "status"),
    [
        ((1, 2, 100), False, "transferred"),
        ((1, 2, 101), False, "insufficient"),
        ((3, 2, 0), False, "insufficient"),
        ((9, 2, 1), False, "source_missing"),
        ((1, 9, 40), False, "destination_missing"),
        ((1, 9, 40), True, "destination_missing"),
        ((1, 3, 40), False, "transferred"),
        ((1, 3, 40), True, "destination_without_balance"),
        ((1, 1, 40), False, "transferred"),
        ((1, 2, -40), False, "transferred"),
        ((1, 2, -40), True, "invalid_amount"),
    ],
)
def test_single_transfer_returns_expected_status_and_balances(
    spark, transfer, strict, status
):
    balances = {1: 100, 2: 20, 3: None}
    accounts_df, outcome_df = transfer_funds(
        make_accounts_df(spark, balances), *transfer, strict
    )
    assert collect_sorted_column(outcome_df, "status") == [status]
    assert (
        dict(collect_sorted_rows(accounts_df))
        == settle_sequentially(balances, [transfer], strict)[0]
    )


@pytest.fixture
def bank(tmp_path) -> str:
    balances = {1: 15000, 2: 12000, 3: 8000}
    write_table(
        tmp_path,
        ACCOUNTS,
        [(k, "", k, "Asha", "savings", v) for k, v in balances.items()],
    )
    write_table(
        tmp_path,
        CUSTOMERS,
        [(1, "Asha", 61, 9, 0, "N"), (3, "Bela", 30, 9, 50000, "N")],
    )
    write_table(tmp_path, LOANS, [{"loan_id": 1, "customer_id": 3, "due_date": START}])
    transfers = [(3, 1, 9000), (1, 3, 1000), (3, 2, 9000)]
    return write_table(
        tmp_path,
        TRANSFERS,
        [(n, START, START, *row) for n, row in enumerate(transfers)],
    )


def test_transfer_job_is_idempotent_for_same_run_id(spark, bank, output):
    transfer_funds_job(spark, bank, output, run_id="rent")
    rerun_inputs = Output(spark, output).latest().as_inputs()
    rerun_df = transfer_funds_job(spark, rerun_inputs, output, run_id="rent")
    assert collect_sorted_rows(rerun_df, "account_id", "balance") == [
        (1, 10000),
        (2, 17000),
        (3, 8000),
    ]
    log_lines = collect_sorted_column(Output(spark, output).read("log"))
    assert log_lines == ["Transferred ₹5000 from Account ID 1 to Account ID 2"]


def test_replay_publishes_outcomes_and_balances_atomically(
    spark, bank, output, stop_once
):
    stop_once()
    with pytest.raises(Stopped):
        transfer_replay(spark, bank, output)
    assert not Output(spark, output).latest().manifest.tables

    assert collect_sorted_rows(
        transfer_replay(spark, bank, output).drop("message")
    ) == [
        (0, "insufficient", 8000),
        (1, "transferred", 15000),
        (2, "transferred", 9000),
    ]
    accounts_df = Output(spark, output).read(ACCOUNTS.name)
    assert collect_sorted_rows(accounts_df, "account_id", "balance") == [
        (1, 14000),
        (2, 21000),
        (3, 0),
    ]


def test_strict_replay_reports_rejections_and_aborts_on_control_total_mismatch(
    spark, bank, output, monkeypatch
):
    transfer_replay_strict(spark, bank, output)
    rejected_df = Output(spark, output).read("rejected")
    assert collect_sorted_rows(rejected_df, "transfer_id", "reason") == [
        (0, "insufficient")
    ]

    original_movements = Ledger.movements
    monkeypatch.setattr(
        Ledger,
        "movements",
        lambda ledger: original_movements(ledger).filter("moved < 0"),
    )
    with pytest.raises(ControlTotalError):
        transfer_replay_strict(spark, bank, output)
    assert Output(spark, output).latest().manifest.number == 1


def test_month_end_close_resumes_without_reapplying_rules(
    spark, bank, output, stop_once
):
    stop_once()
    with pytest.raises(Stopped):
        month_end_close(spark, bank, output)
    for _ in range(2):
        result_df = month_end_close(spark, bank, output)
        assert collect_sorted_rows(result_df) == [
            (1, 14140, "Y", 8, 0),
            (3, 0, "N", 9, 1),
        ]

    release = Output(spark, output).latest()
    assert release.manifest.number == 1
    assert collect_sorted_column(release.read(ACCOUNTS.name), "balance") == [
        0,
        14140,
        21210,
    ]
    assert collect_sorted_column(release.read("reminders"), "loan_id") == [1]
    changes_df = release.read("change_log").filter("row_id = 1")
    assert collect_sorted_rows(changes_df, "rule_name", "old_value", "new_value") == [
        ("monthly_interest", "14000", "14140"),
        ("senior_discount", "9", "8"),
        ("settlement", "15000", "14000"),
        ("vip_promotion", "N", "Y"),
    ]
