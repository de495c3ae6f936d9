"""PII redaction: generate candidate spans, score them with boosted trees and apply thresholds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparkledger.llm.common.arrays import struct_array
from sparkledger.llm.common.frames import annotate
from sparkledger.llm.pii.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    fit_platt_scaling,
    sigmoid,
)
from sparkledger.llm.pii.candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_spans,
    sort_spans,
)
from sparkledger.llm.pii.examples import Example, generate_synthetic_examples
from sparkledger.llm.pii.features import features

MAX_EXAMPLES = 8_000

_CANDIDATE_BATCH_SIZE = 4096
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with Platt scaling and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def detect(self, text: str) -> tuple[list[Span], list[Span]]:
        """Return a tuple of (strict matches, strict matches plus accepted candidates).

        Overlaps between accepted candidates are resolved by longest span, then highest probability.
        """
        base_spans, candidates = find_spans(text)
        accepted = []
        for offset in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            batch = candidates[offset : offset + _CANDIDATE_BATCH_SIZE]
            margins = self.trees.margins(
                np.array([features(text, span) for span in batch])
            )
            for span, probability in zip(
                batch, sigmoid(self.slope * margins + self.intercept)
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted.append((span.start - span.end, -probability, span))
        coverage_mask = bytearray(len(text) if accepted else 0)
        model_spans = []
        for _, _, span in sorted(accepted):
            if 1 not in coverage_mask[span.start : span.end]:
                coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                model_spans.append(span)
        return base_spans, sort_spans(base_spans + model_spans)


def fit_span_model(
    examples: Iterable[Example] | None = None,
    max_examples: int = MAX_EXAMPLES,
    target_precision: float = 0.97,
) -> SpanModel:
    """Fit a span model on the first `max_examples` labelled texts (synthetic by default).

    A quarter of the examples is held out to calibrate scores and tune thresholds. Each kind gets
    the lowest threshold from 0.5 to `target_precision` that reaches `target_precision` on the
    holdout set, or the top of that range if none does.
    """
    examples = (
        generate_synthetic_examples(max_examples) if examples is None else examples
    )
    samples = [
        (features(text, span), span in true_spans, span.kind, index % 4 == 3)
        for index, (text, true_spans) in enumerate(islice(examples, max_examples))
        for span in find_spans(text)[1]
    ]
    if len({label for _, label, _, held_out in samples if not held_out}) < 2:
        raise ValueError(
            "the examples must hold both personal data and harmless look-alikes"
        )
    feature_matrix, labels, kinds, held_out = map(np.array, zip(*samples))
    trees = fit_boosted_trees(feature_matrix[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(feature_matrix[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)

    def tune_threshold(kind: str) -> float:
        for threshold in np.linspace(0.5, target_precision, 20).tolist():
            accepted_labels = labels[(kinds == kind) & (probabilities >= threshold)]
            if accepted_labels.sum() >= target_precision * len(accepted_labels):
                break
        return threshold

    return SpanModel(
        trees, slope, intercept, {kind: tune_threshold(kind) for kind in KINDS}
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add `base_spans` (strict matches), `spans` (strict and model matches) and `redacted_text`.

    Each span has a `kind` and `start` and `end` code point offsets. Spans are sorted by kind and
    start. In the redacted text, overlapping spans merge into one placeholder, such as `<EMAIL>`.

    Each text is scanned in full and independently, so duplicate rows get identical results and
    empty input gives empty output. Null or empty texts have no spans and are returned unchanged.
    Existing columns with the output names are overwritten; all other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        base_spans = [[]] * len(texts)
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN)
        for i in pc.indices_nonzero(prefilter_mask).to_pylist():
            text = texts[i].as_py()
            base_spans[i], spans[i] = model.detect(text)
            redacted[i] = replace_with_placeholders(text, spans[i])
        return struct_array(
            base_spans=pa.array(base_spans, _SPANS_ARROW_TYPE),
            spans=pa.array(spans, _SPANS_ARROW_TYPE),
            redacted_text=pc.coalesce(pa.array(redacted, texts.type), texts),
        )

    schema = f"base_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}, redacted_text string"
    return annotate(docs, text_col, redact_batch, schema)


def replace_with_placeholders(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
