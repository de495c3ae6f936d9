"""Toxicity scoring. Unseen obfuscated spellings share n-gram embeddings with the original word."""

from __future__ import annotations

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

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=4_000, size=5_000_000)
DEFAULT_TRAINING_CONFIG = TrainingConfig(
    dimensions=4, steps=6_000, rate=500.0, least_rate=0.03
)

# Treat digits and `@` as word characters, since they replace letters in obfuscated words.
FEATURIZER = SubwordFeaturizer(
    3, 6, bucket_bits=20, also_in_words="0123456789@", padding=600
)


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SubwordClassifier:
    """Train a toxicity classifier on a sample of the documents labelled 0 or 1 in `labels_df`.

    Null labels and IDs are ignored, and a text with conflicting labels is treated as toxic. The empty
    string is always added as a negative example, so without any labels every score is near 0.
    """
    binary_labels_df = labels_df.select(
        id_col, (F.col(label_col).cast("int") > 0).cast("int").alias(label_col)
    )
    examples = collect_labelled_sample(
        docs, label_col, sample_limits, text_col, binary_labels_df, id_col
    )
    texts = pa.concat_arrays(
        [examples["text"].combine_chunks().cast("string"), pa.array([""])]
    )
    return train(
        texts, np.append(examples["label"].to_numpy(), 0), 2, FEATURIZER, config
    )


def score_toxicity(
    docs: DataFrame,
    model: SubwordClassifier,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Score each full text, adding `score` (0 to 1) and `predicted` (1 at or above the threshold).

    A null or empty text has no n-grams and gets the model's baseline score. Rows are scored
    independently, so duplicates get the same result and empty input produces empty output. Existing
    columns with the two output names are overwritten; all others pass through.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return struct_array(score=softmax(model.logits(texts))[:, 1].round(9))

    scored_df = annotate(docs, text_col, score_batch, "score double")
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
