"""Tests for model accuracy on held-out data and for reloading saved models."""

from __future__ import annotations

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from sparkledger.models.anomalies import transfer_anomaly_scores
from sparkledger.models.forecast import transfer_volume_forecast
from sparkledger.models.fraud import transfer_fraud_model
from sparkledger.models.loans import (
    emi_estimate_model,
    loan_default_model,
    loans_with_customers,
)
from sparkledger.models.segments import FEATURE_COLUMNS, customer_segments
from sparkledger.sources.catalog import ACCOUNTS, CUSTOMERS, LOANS, REVIEWS, TRANSFERS
from sparkledger.storage.outputs import Output
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_data_folder,
    collect_sorted_rows,
    run_sql,
    write_table,
)


@pytest.fixture
def inputs() -> str:
    return get_data_folder("sf0.01")


def load_saved_model(spark, output: str) -> PipelineModel:
    return PipelineModel.load(Output(spark, output).latest().paths("model")[0])


def test_default_model(spark, inputs, output):
    scores = loan_default_model(spark, inputs, output)
    rows = collect_sorted_rows(scores)
    positives, negatives = [
        np.array([p for _, label, p in rows if label is target])
        for target in (True, False)
    ]
    auc = (positives[:, None] > negatives).mean()
    assert auc >= 0.65
    assert np.r_[positives, negatives].mean() == pytest.approx(
        len(positives) / (len(positives) + len(negatives)), abs=0.03
    )
    metrics = Output(spark, output).read("quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)

    unlabelled = (
        loans_with_customers(spark, inputs)
        .filter("defaulted is null")
        .drop("defaulted")
    )
    rescored = load_saved_model(spark, output).transform(unlabelled)
    expected = [(key, p) for key, label, p in rows if label is None]
    assert_same_rows(collect_sorted_rows(rescored, "loan_id", "probability"), expected)


def test_instalment_model(spark, inputs, output):
    rows = collect_sorted_rows(emi_estimate_model(spark, inputs, output))
    error = np.median([abs(estimate - emi) / emi for _, emi, estimate in rows if emi])
    assert error <= 0.05
    metrics = Output(spark, output).read("quality").first()
    assert metrics.median_relative_error == pytest.approx(error, abs=0.001)

    new_loan = spark.createDataFrame(
        [(120000, 12, "boat")], "loan bigint, tenure int, loan_type string"
    )
    assert (
        10000
        < load_saved_model(spark, output).transform(new_loan).first().estimated_emi
        < 12000
    )


def test_loan_label_does_not_leak_into_its_own_estimate(spark, tmp_path):
    def estimate_emis(first_emi: int) -> list[float]:
        emis = [first_emi, *[1100 + n for n in range(40)]]
        rows = [
            {"loan_id": n, "loan": 12000, "tenure": 12, "emi": e}
            for n, e in enumerate(emis)
        ]
        folder = write_table(tmp_path / str(first_emi), LOANS, rows)
        return [
            row[2] for row in collect_sorted_rows(emi_estimate_model(spark, folder))
        ]

    baseline = estimate_emis(1100)
    perturbed = estimate_emis(10**6)
    assert perturbed[0] == pytest.approx(baseline[0])
    assert perturbed != pytest.approx(baseline)


def test_instalment_model_is_robust_to_label_outliers(spark, tmp_path):
    true_emis = [round(1000 * (1.08 + 0.0001 * n)) for n in range(400)]
    noisy_emis = [emi * 100 if n % 15 == 0 else emi for n, emi in enumerate(true_emis)]
    rows = [
        {"loan_id": n, "loan": 12000, "tenure": 12, "emi": emi}
        for n, emi in enumerate(noisy_emis)
    ]
    scores = collect_sorted_rows(
        emi_estimate_model(spark, write_table(tmp_path, LOANS, rows))
    )
    assert [estimate for _, _, estimate in scores] == pytest.approx(true_emis, rel=0.03)


def test_loan_models_handle_high_cardinality_loan_type(spark, tmp_path):
    write_table(tmp_path, CUSTOMERS, [])
    rows = [
        {"loan_id": n, "loan": 12000, "tenure": 12, "loan_type": f"type {n % 100}"}
        | {"emi": 1000 + 5 * (n % 100), "defaulted": n % 100 % 3 == 0}
        for n in range(3000)
    ]
    inputs = write_table(tmp_path, LOANS, rows)
    errors = [
        abs(estimate / emi - 1)
        for _, emi, estimate in collect_sorted_rows(emi_estimate_model(spark, inputs))
    ]
    assert np.quantile(errors, 0.9) < 0.01
    assert all(
        (p > 0.5) == defaulted
        for _, defaulted, p in collect_sorted_rows(loan_default_model(spark, inputs))
    )


def test_loan_models_score_all_eligible_edge_case_rows(spark, awkward):
    probabilities = [
        row[2] for row in collect_sorted_rows(loan_default_model(spark, awkward))
    ]
    estimates = [
        row[2] for row in collect_sorted_rows(emi_estimate_model(spark, awkward))
    ]
    count_query = (
        "SELECT count(*), count(*) FILTER (loan > 0 AND tenure > 0) FROM loans"
    )
    assert [(len(probabilities), len(estimates))] == run_sql(count_query, awkward)[1]
    assert all(0 <= probability <= 1 for probability in probabilities)
    assert all(0 < estimate < math.inf for estimate in estimates)


@pytest.mark.parametrize("label", [None, False])
def test_default_model_handles_no_labels_or_no_defaults(spark, tmp_path, label):
    write_table(tmp_path, CUSTOMERS, [])
    rows = [{"loan_id": n, "loan": 1000 + n, "defaulted": label} for n in range(20)]
    scores = collect_sorted_rows(
        loan_default_model(spark, write_table(tmp_path, LOANS, rows))
    )
    assert len(scores) == 20
    assert all(0 <= probability <= 0.5 for _, _, probability in scores)


@pytest.mark.parametrize("size", [0, 6])
def test_default_model_handles_empty_input_or_constant_features(spark, tmp_path, size):
    write_table(tmp_path, CUSTOMERS, [])
    rows = [{"loan_id": n, "loan": 1000, "defaulted": n % 2 == 0} for n in range(size)]
    scores = collect_sorted_rows(
        loan_default_model(spark, write_table(tmp_path, LOANS, rows))
    )
    assert [0 <= probability <= 1 for _, _, probability in scores] == [True] * size


def test_segments(spark, inputs, output):
    segments = dict(collect_sorted_rows(customer_segments(spark, inputs, output)))
    customers = run_sql(
        f"SELECT customer_id, {', '.join(FEATURE_COLUMNS)} FROM bank_customers", inputs
    )[1]
    complete_rows = [row for row in customers if None not in row]
    assert len(segments) == len(customers)
    assert all(segments[row[0]] is None for row in customers if None in row)

    features = np.array(
        [(age, rate, math.log1p(max(b, 0))) for _, age, rate, b in complete_rows], float
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([segments[row[0]] for row in complete_rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()

    customers_df = CUSTOMERS.read(spark, inputs).dropna(subset=FEATURE_COLUMNS)
    rescored = load_saved_model(spark, output).transform(customers_df)
    assert (
        set(collect_sorted_rows(rescored, "customer_id", "segment")) <= segments.items()
    )


def test_customers_with_identical_features_share_one_segment(spark, tmp_path):
    rows = [(key, "Asha", age, 9, 100) for key, age in enumerate([None, 40, 40, 40])]
    segments = customer_segments(spark, write_table(tmp_path, CUSTOMERS, rows))
    assert collect_sorted_rows(segments) == [(0, None), (1, 0), (2, 0), (3, 0)]


def test_forecast_outperforms_mean_baseline(spark, inputs):
    rows = collect_sorted_rows(transfer_volume_forecast(spark, inputs))
    query = "SELECT requested_at::DATE, count(DISTINCT transfer_id) FROM transfers GROUP BY 1"
    counts = dict(run_sql(query, inputs)[1])
    days = [date(2025, 6, 17) + timedelta(days=n) for n in range(14)]
    assert [row[:2] for row in rows] == [(day, counts[day]) for day in days]

    average = np.mean([count for day, count in counts.items() if day < days[0]])
    error = sum(abs(actual - predicted) for _, actual, predicted in rows)
    assert error <= 0.7 * sum(abs(actual - average) for _, actual, _ in rows)


def test_forecast_ignores_volume_spike_and_holdout_period(spark, tmp_path):
    days = [day for day in range(77) for _ in range(day % 7)] + [30] * 200 + [80] * 50
    rows = [
        (n, timestamp_at(days=day), timestamp_at(days=day))
        for n, day in enumerate(days)
    ]
    forecast = collect_sorted_rows(
        transfer_volume_forecast(spark, write_table(tmp_path, TRANSFERS, rows))
    )
    assert [predicted for _, _, predicted in forecast] == [
        day % 7 for day in range(77, 91)
    ]
    assert [actual for _, actual, _ in forecast] == [
        50 * (day == 80) for day in range(77, 91)
    ]


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng = Random(7)
    payer_days = [(payer, day) for payer in range(1, 9) for day in range(40)]
    normal_transfers = [
        (timestamp_at(days=d, hours=10), p, p + 1, p * rng.randint(90, 110))
        for p, d in payer_days
    ]
    anomalies = {
        "amount": (timestamp_at(hours=10), 1, 2, 90000),
        "hour": (timestamp_at(hours=3), 2, 3, 200),
        "payee": (timestamp_at(hours=10), 3, 9, 300),
        "validity": (timestamp_at(hours=10), None, 5, None),
    }
    rows = [
        (n, time, time, *rest)
        for n, (time, *rest) in enumerate([*anomalies.values(), *normal_transfers])
    ]
    write_table(tmp_path, ACCOUNTS, [(key,) for key in range(1, 10)])
    scores = transfer_anomaly_scores(
        spark, write_table(tmp_path, TRANSFERS, rows + rows[:1] * 99)
    )

    scored = collect_sorted_rows(scores, "transfer_id", "score", "main_reason")
    assert len(scored) == len(rows)
    assert [reason for _, _, reason in scored[:4]] == list(anomalies)
    assert min(score for _, score, _ in scored[:4]) > 3 * max(
        score for _, score, _ in scored[4:]
    )


def test_fraud_model_has_higher_auc_than_anomaly_score(spark, inputs, output):
    scores = transfer_fraud_model(spark, inputs, output, folds=2)
    rows = collect_sorted_rows(scores, "fraudulent", "fraud_score")
    assert [(len(rows),)] == run_sql(
        "SELECT count(DISTINCT transfer_id) FROM transfers", inputs
    )[1]
    positives, negatives = [
        np.array([s for label, s in rows if label is target])
        for target in (True, False)
    ]
    metrics = Output(spark, output).read("quality").first()
    auc = metrics.fraud_score_area_under_roc
    assert auc == pytest.approx((positives[:, None] > negatives).mean(), abs=0.005)
    assert auc > metrics.anomaly_score_area_under_roc > 0.7


def test_fraud_scores_are_equal_without_labelled_transfers(spark, tmp_path):
    write_table(tmp_path, ACCOUNTS, [(1,), (2,)])
    write_table(
        tmp_path,
        TRANSFERS,
        [
            (1, timestamp_at(), timestamp_at(), 1, 2, 5),
            (2, timestamp_at(), timestamp_at(), None, 2, None),
        ],
    )
    scores = transfer_fraud_model(
        spark, write_table(tmp_path, REVIEWS, [(1, None), (9, True)])
    )
    assert collect_sorted_rows(scores, "transfer_id", "fraud_score") == [
        (1, 0.5),
        (2, 0.5),
    ]
