"""Tests for PII detection, redaction and false positives. All values are synthetic."""

from __future__ import annotations

import re
import time
from pydoc_data.topics import topics
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkledger.llm.pii.boosting import fit_boosted_trees, fit_platt_scaling, sigmoid
from sparkledger.llm.pii.candidates import find_spans
from sparkledger.llm.pii.examples import generate_synthetic_examples
from sparkledger.llm.pii.redaction import (
    SpanModel,
    fit_span_model,
    redact_personal_data,
    replace_with_placeholders,
)
from tests.llm.corpora import Doc, documents, make_edge_case_docs, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *"0159 .-+@()a_é😀\n",
    *[
        "255",
        "256",
        "007.",
        "1.2.3.4",
        "a@b.c",
        "+49 30 ",
        "4111111111111111",
        "4111 1111-",
    ],
]


def reference_pii_matches(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    def passes_luhn_check(value: str) -> bool:
        doubled = (
            digit << i % 2 for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn_check),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model() -> SpanModel:
    return fit_span_model()


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_strict_spans_match_reference_regexes(text):
    assert find_spans(text)[0] == reference_pii_matches(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("😀 write to ann.lee@mail.example.org.", "😀 write to <EMAIL>."),
        ("or to ann [at] example [dot] org today", "or to <EMAIL> today"),
        ("from 192.0.2.7 and 2001:db8::8a2e:7334", "from <IP> and <IP>"),
        ("paid by 4111.1111.1111.1111 twice", "paid by <CARD> twice"),
        ("at 4111111111111111 192.0.2.7", "at <CARD> <IP>"),
        ("call (212) 555-0142 or +1 212 555 0143", "call <PHONE> or <PHONE>"),
        ("phone: 2125550142", "phone: <PHONE>"),
        ("order: 2125550142", "order: 2125550142"),
        ("SSN 900-12-3456", "SSN <SSN>"),
        ("send it to DE89370400440532013000 soon", "send it to <IBAN> soon"),
        ('token = "9f86d081884c7d659a2feaa0c55ad015"', 'token = "<SECRET>"'),
        (
            "commit 9f86d081884c7d659a2feaa0c55ad015",
            "commit 9f86d081884c7d659a2feaa0c55ad015",
        ),
        ("serial 4111111111111112", "serial 4111111111111112"),
        ("version 1.2.900.4", "version 1.2.900.4"),
        ("The key: consistency matters most.", "The key: consistency matters most."),
        ("Key takeaway: practice daily.", "Key takeaway: practice daily."),
        ("The secret: patience and time.", "The secret: patience and time."),
        ("Primary key: customer_id", "Primary key: customer_id"),
    ],
)
def test_redaction_depends_on_format_and_context(model, text, redacted):
    assert replace_with_placeholders(text, model.detect(text)[1]) == redacted


def test_high_precision_and_recall_on_held_out_examples(model):
    true_positives = false_positives = false_negatives = 0
    for text, true_spans in generate_synthetic_examples(2000, seed=1):
        base_spans, detected = map(set, model.detect(text))
        assert base_spans <= detected
        true_positives = true_positives + len(detected & set(true_spans))
        false_negatives = false_negatives + len(set(true_spans) - detected)
        false_positives += len(detected - base_spans - set(true_spans))
    assert true_positives / (true_positives + false_positives) > 0.97
    assert true_positives / (true_positives + false_negatives) > 0.95


def test_model_adds_at_most_one_false_positive_on_python_docs(model):
    base_spans, spans = model.detect("\n".join(topics.values()))
    assert len(spans) - len(base_spans) <= 1


def test_preserves_edge_case_rows_and_scans_long_texts_fully(spark, model):
    long_text = generate_text(Random(0), 60_000, "de")
    docs = [Doc(1, f"{long_text} ann@example.org"), *make_edge_case_docs()]
    email_spans = [
        {"kind": "email", "start": len(long_text) + 1, "end": len(long_text) + 16}
    ]
    expected = [(1, email_spans, email_spans, f"{long_text} <EMAIL>")]
    expected += [(doc.doc_id, [], [], doc.text) for doc in docs[1:]]
    redacted_df = redact_personal_data(documents(spark, docs), model)
    assert_same_rows(
        collect_sorted_rows(
            redacted_df, "doc_id", "base_spans", "spans", "redacted_text"
        ),
        expected,
    )
    assert redact_personal_data(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "a.b", "+1 ", "+1(((", "a-", "=", "f:"]
)
def test_patterns_avoid_catastrophic_backtracking(unit):
    start_time = time.process_time()
    find_spans(unit * (200_000 // len(unit)) + " 1")
    assert time.process_time() - start_time < 20


def test_boosted_trees_learn_xor_and_platt_scaling_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, 4))
    targets = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.3)
    trees = fit_boosted_trees(features[:3000], targets[:3000])
    assert np.mean((trees.margins(features[3000:]) > 0) == targets[3000:]) > 0.93

    margins = rng.normal(0, 4, 20_000)
    outcomes = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, outcomes) == pytest.approx((0.5, -1), abs=0.06)
