"""Tests that customer consolidation merges duplicates and preserves referential integrity."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from sparkledger.errors import ControlTotalError
from sparkledger.operators.similarity import groups_within_one_edit
from sparkledger.plans.customers import consolidation
from sparkledger.plans.customers.consolidation import customer_consolidation_job
from sparkledger.sources.catalog import ACCOUNTS, CUSTOMERS, LOANS, USERS
from sparkledger.storage.outputs import Output
from tests.support import collect_sorted_column, collect_sorted_rows, write_table

REGISTRATIONS = [
    (3, " Asha Rao", 61, None, 10, "y", "IND"),
    (5, "ASHA RAI", 61, 7, None, "Y", "IND"),
    (4, "asha rain", 61, 9, "0.5", "N", "IND"),
    (6, "Asha Rao", 60, 8, None, None, "IND"),
    (7, "Asha Rao", 61, 8, 1, "N", "ind"),
    (8, " ", 61, None, None, "N", "IND"),
    (9, "", 61, None, None, "Y", "IND"),
]


def bank(folder, customers: list[tuple]) -> str:
    account_owners = enumerate([3, 4, 5, 6, 99, None])
    write_table(
        folder,
        ACCOUNTS,
        [{"account_id": n, "customer_id": c} for n, c in account_owners],
    )
    write_table(
        folder, LOANS, [{"loan_id": 1, "customer_id": 5, "customer_name": "ASHA RAI"}]
    )
    write_table(
        folder, USERS, [{"username": "asha", "customer_id": 4}, {"username": "staff"}]
    )
    return write_table(folder, CUSTOMERS, customers)


def is_one_edit_apart(left: str, right: str) -> bool:
    return any(
        left[:pos] == right[:pos]
        and left[pos + left_skip :] == right[pos + right_skip :]
        for pos in range(len(left) + 1)
        for left_skip, right_skip in ((0, 1), (1, 0), (1, 1))
    )


def test_consolidation_merges_transitive_matches_and_is_idempotent(
    spark, tmp_path, output
):
    merged_df = customer_consolidation_job(spark, bank(tmp_path, REGISTRATIONS), output)
    assert collect_sorted_rows(merged_df) == [
        (3, " Asha Rao", 61, 9, Decimal("10.5"), "Y", "IND", 3, 3, 1, 1),
        (6, "Asha Rao", 60, 8, None, None, "IND", 1, 1, 0, 0),
        *[(*unmerged_row, 1, 0, 0, 0) for unmerged_row in REGISTRATIONS[4:]],
    ]
    release = Output(spark, output).latest()
    assert collect_sorted_rows(release.read("retired_ids")) == [(4, 3), (5, 3)]
    assert collect_sorted_column(release.read("bank_accounts"), "customer_id") == [
        None,
        3,
        3,
        3,
        6,
        99,
    ]
    assert collect_sorted_rows(
        release.read("loans"), "customer_id", "customer_name"
    ) == [(3, "ASHA RAI")]
    assert collect_sorted_column(release.read("app_users"), "customer_id") == [None, 3]
    stored_df = CUSTOMERS.read(spark, release.as_inputs())
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        merged_df, *CUSTOMERS.columns
    )

    rerun_df = customer_consolidation_job(spark, release.as_inputs(), output)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        merged_df.withColumn("n_records", F.lit(1))
    )
    assert Output(spark, output).read("retired_ids").isEmpty()


def test_merged_balance_can_exceed_declared_precision(spark, tmp_path, output, caplog):
    max_balance = Decimal("9999999999999999.99999999")
    inputs = bank(
        tmp_path, [(n, "Croesus", 70, 1, max_balance, "Y", "TUR") for n in (1, 2)]
    )
    assert collect_sorted_column(
        customer_consolidation_job(spark, inputs, output), "balance"
    ) == [2 * max_balance]
    assert collect_sorted_column(
        Output(spark, output).read("bank_customers"), "balance"
    ) == [2 * max_balance]
    assert "1 balances exceed" in caplog.text


@pytest.mark.parametrize(
    ("column", "spoil", "complaint"),
    [
        ("loan_id", lambda df: df.limit(0), "read 1 rows of loans, but wrote 0"),
        (
            "username",
            lambda df: df.withColumn("customer_id", F.lit(4)),
            "still pointed to",
        ),
        ("is_vip", lambda df: df.filter("member_id != 4"), "the balances came to"),
    ],
)
def test_nothing_is_published_if_a_check_fails(
    spark, tmp_path, output, monkeypatch, column, spoil, complaint
):
    original_repoint = consolidation.repoint

    def faulty_repoint(df, retired_ids_df):
        remapped_df = original_repoint(df, retired_ids_df)
        return spoil(remapped_df) if column in df.columns else remapped_df

    id_mapping_df = spark.sql(
        "SELECT explode(array(4L, 5L)) AS retired_id, 3L AS surviving_id"
    )
    monkeypatch.setattr(consolidation, "retired_ids", lambda *_: id_mapping_df)
    monkeypatch.setattr(consolidation, "repoint", faulty_repoint)
    with pytest.raises(ControlTotalError, match=complaint):
        customer_consolidation_job(spark, bank(tmp_path, REGISTRATIONS), output)
    assert not Output(spark, output).latest().manifest.tables


def test_fuzzy_groups_match_brute_force_without_materializing_all_pairs(
    spark, scratch, rows_written
):
    rng = Random(0)
    names = ["".join(rng.choices("aaab😀é", k=rng.randint(1, 9))) for _ in range(400)]
    # A Thue-Morse word and its complement collide under any polynomial hash modulo 2 ** 64.
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(1024))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    names += [
        f"{complement}x",
        f"{thue_morse}y",
        f"{thue_morse}z",
        "z" * 500,
        "z" * 501,
    ]
    rows = [(key, name, key % 2 if key < 400 else 0) for key, name in enumerate(names)]

    group_ids = list(range(len(rows)))
    for (left_id, left, left_age), (right_id, right, right_age) in combinations(
        rows, 2
    ):
        if (
            left_age == right_age
            and abs(len(left) - len(right)) < 2
            and is_one_edit_apart(left, right)
        ):
            surviving_id, merged_id = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = [surviving_id if key == merged_id else key for key in group_ids]
    skewed_rows = [(1000 + n, f"li {chr(0x4E00 + n)}", 5) for n in range(3000)]

    names_df = spark.createDataFrame(
        rows + skewed_rows, "id bigint, name string, age int"
    )
    groups_df = groups_within_one_edit(names_df, "id", "name", ["age"], scratch)
    assert collect_sorted_rows(groups_df) == [
        *enumerate(group_ids),
        *[(key, 1000) for key, *_ in skewed_rows],
    ]
    assert max(rows_written) < 2 * len(rows + skewed_rows)
