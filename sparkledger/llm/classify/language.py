"""Language identification with rejection of low-confidence predictions."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.classify.model import (
    SubwordClassifier,
    TrainingConfig,
    softmax,
    train,
)
from sparkledger.llm.classify.subwords import SubwordFeaturizer
from sparkledger.llm.common.arrays import struct_array
from sparkledger.llm.common.frames import annotate
from sparkledger.llm.common.sampling import SampleLimits, collect_labelled_sample

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=3_000, size=4_500_000, passages=True)
DEFAULT_TRAINING_CONFIG = TrainingConfig(
    dimensions=14, steps=5_000, rate=10.0, least_rate=3.0
)
FEATURIZER = SubwordFeaturizer(1, 4, bucket_bits=17, padding=4)

# Hold out every Nth example per language for calibration (none if it has fewer than N).
_CALIBRATION_STEP = 5
_TEMPERATURES = np.geomspace(0.25, 16, 73)

# Regardless of calibration, a language must be clearly more probable than all others combined.
_MIN_THRESHOLD = 0.6


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with its calibration `temperature` and minimum accepted score."""

    languages: tuple[str, ...] = ()
    classifier: SubwordClassifier | None = None
    temperature: float = 1.0
    threshold: float = _MIN_THRESHOLD

    def predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = np.array(
            [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
        )
        if self.classifier:
            probabilities = softmax(self.classifier.logits(texts) / self.temperature)[
                has_letters
            ]
            predictions[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters] = probabilities.max(axis=1).round(9)
        rejected = scores < self.threshold if self.classifier else ~has_letters
        return struct_array(
            lang_pred=pa.array(predictions, "string"), score=scores, rejected=rejected
        )


def fit_languages(
    docs: DataFrame,
    precision: float = 0.95,
    sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on passages sampled from any position in the labelled texts.

    Part of the sample is held out to calibrate the temperature and find the lowest score threshold
    that achieves the target `precision`.
    """
    labelled_df = docs.select(text_col, F.col(lang_col).cast("string")).toDF(
        "text", "lang"
    )
    examples = collect_labelled_sample(labelled_df, "lang", sample_limits)
    if not len(examples):
        logger.warning(
            "no text has a language to learn from, so none will be told or rejected"
        )
        return LanguageModel()
    texts = examples["text"].combine_chunks()
    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]
        ] = True

    classifier = train(
        texts.filter(~is_holdout),
        labels[~is_holdout],
        len(languages),
        FEATURIZER,
        config,
    )
    if not is_holdout.any():
        return LanguageModel(tuple(languages), classifier)
    calibration = calibrate(
        classifier.logits(texts.filter(is_holdout)), labels[is_holdout], precision
    )
    return LanguageModel(tuple(languages), classifier, *calibration)


def calibrate(
    logits: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, float]:
    """Return the temperature that minimizes cross-entropy (Guo et al., 2017) and a score threshold.

    Targets use Laplace smoothing; otherwise an error-free sample would make the model
    overconfident. A calibrated score equal to `precision` already meets the target, so the threshold
    is capped there before the `_MIN_THRESHOLD` floor is applied.
    """
    num_examples, num_classes = logits.shape
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )
    losses = [
        -(targets * np.log(softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    temperature = float(_TEMPERATURES[np.argmin(losses)])

    scores = softmax(logits / temperature).max(axis=1)
    descending_order = np.argsort(-scores)
    precision_at_k = np.cumsum(
        (logits.argmax(axis=1) == labels)[descending_order]
    ) / np.arange(1, num_examples + 1)
    num_accepted = np.flatnonzero(precision_at_k >= precision).max(initial=-1) + 1
    max_rejected_score = np.append(scores[descending_order], 0.0)[num_accepted]
    return temperature, max(
        min(np.nextafter(max_rejected_score, 1), precision), _MIN_THRESHOLD
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Predict the language of each full text, adding `lang_pred`, `score` and `rejected` columns.

    Texts that are null or contain no letters are labelled `und`, scored 0 and rejected. If the model
    had no training data, all other texts are also `und` but are not rejected. Ties resolve to the
    first language in code point order. Rows are scored independently, so duplicates get the same
    result and empty input produces empty output. Existing columns with the three output names are
    overwritten; all others pass through.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return annotate(docs, text_col, model.predict, schema)
