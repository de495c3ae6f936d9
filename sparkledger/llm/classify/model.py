"""Linear softmax classifier over mean-pooled subword embeddings (Joulin et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from sparkledger.llm.classify.subwords import NgramBags, SubwordFeaturizer
from sparkledger.llm.common.arrays import concat_ranges

# Confidence (as a z-score) required of an n-gram's class association to raise its learning rate.
_WILSON_Z_SCORE = 3.0
_MAX_WEIGHT_PER_TEXT = 4.0
_TEXT_BATCH_SIZE = 256

# Learning rates for the softmax layer.
_WEIGHT_RATE, _BIAS_RATE = 0.01, 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for SGD with one text per step and a per-embedding AdaGrad learning rate.

    The initial learning rate is `least_rate`, plus up to `rate` for the most discriminative n-grams.
    """

    dimensions: int = 8
    steps: int = 6_000
    rate: float = 10.0
    least_rate: float = 3.0
    smoothing: float = 0.002
    seed: int = 0


@dataclass(frozen=True, eq=False)
class SubwordClassifier:
    """A softmax layer and `embeddings` for the buckets `seen` in training. Unseen buckets map to zero."""

    subwords: SubwordFeaturizer
    seen: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, texts: pa.Array) -> np.ndarray:
        embedding_table, projection = self._table_and_layer
        return self.subwords.average(texts, embedding_table) @ projection + self.bias

    @cached_property
    def _table_and_layer(self) -> tuple[np.ndarray, np.ndarray]:
        # Mean pooling and the linear layer commute, so pool in whichever space has fewer dimensions.
        vectors = self.embeddings
        projection = self.weights
        if len(self.bias) < len(projection):
            vectors = vectors @ projection
            projection = np.eye(len(self.bias))
        embedding_table = np.zeros((self.subwords.size, vectors.shape[1]), np.float32)
        embedding_table[self.seen] = vectors
        return embedding_table, projection


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def train(
    texts: pa.Array,
    labels: np.ndarray,
    num_classes: int,
    featurizer: SubwordFeaturizer,
    config: TrainingConfig,
) -> SubwordClassifier:
    """Fit the softmax layer and n-gram embeddings on texts with zero-based class labels.

    Each step updates only the current text's rows, so memory is bounded by the number of hash buckets.
    Mean pooling dilutes the few discriminative words in a long text, and a uniform learning rate would
    overfit the other words first. N-grams that predict a class more reliably therefore get higher rates.
    """
    rng = np.random.default_rng(config.seed)
    bags = featurizer.bags(texts)
    seen_buckets, reliability = _compute_bucket_reliability(
        bags, labels, num_classes, featurizer.size
    )
    # Each row holds an embedding, its sum of squared gradients and its learning rate, copied as one block.
    state = np.zeros((featurizer.size, config.dimensions + 2), np.float32)
    state[seen_buckets, -1] = config.least_rate + config.rate * reliability
    state_rows = state.view(f"V{state[0].nbytes}").ravel()

    weights = rng.standard_normal((config.dimensions, num_classes), np.float32)
    weights -= weights.mean(axis=1, keepdims=True)
    weights /= 2 * np.linalg.norm(weights, axis=0) + 1e-9
    bias = np.zeros(num_classes, np.float32)
    # Oversample minority classes in each epoch by the square root of their imbalance ratio.
    class_sizes = np.bincount(labels)[labels]
    epoch_indices = np.arange(len(labels)).repeat(
        np.sqrt(class_sizes.max() / class_sizes).round().astype(int)
    )
    epochs = [
        rng.permutation(epoch_indices)
        for _ in range(config.steps // len(epoch_indices) + 1)
    ]

    for step, text_index in enumerate(np.concatenate(epochs)[: config.steps]):
        bag_slice = slice(bags.bounds[text_index], bags.bounds[text_index + 1])
        bag_state = state.take(bags.buckets[bag_slice], axis=0)
        frequencies = bags.shares[bag_slice]
        hidden = (frequencies @ bag_state)[:-2]
        logit_grad = softmax(hidden @ weights + bias) - config.smoothing / num_classes
        logit_grad[labels[text_index]] -= 1 - config.smoothing

        hidden_grad = weights @ logit_grad
        lr_decay = 1 - step / config.steps
        bag_state[:, -2] += frequencies * frequencies * (hidden_grad @ hidden_grad)
        bag_state[:, :-2] -= np.outer(
            hidden_grad,
            frequencies * bag_state[:, -1] / np.sqrt(bag_state[:, -2] + 1e-9),
        ).T
        state_rows[bags.buckets[bag_slice]] = bag_state.view(state_rows.dtype).ravel()
        weights -= lr_decay * _WEIGHT_RATE * np.outer(hidden, logit_grad)
        bias -= lr_decay * _BIAS_RATE * logit_grad
    return SubwordClassifier(
        featurizer,
        seen_buckets.astype(np.int32),
        state[seen_buckets, :-2],
        weights,
        bias,
    )


def _compute_bucket_reliability(
    bags: NgramBags, labels: np.ndarray, num_classes: int, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed buckets and a score from 0 to 1 for how reliably each predicts a class.

    The score measures how far the Wilson lower bound of any class's share exceeds that class's prior.
    Texts are weighted by the n-gram's relative frequency, since long texts contain many by chance.
    """
    median_frequency = np.median(bags.shares) if len(bags.shares) else 1.0

    def compute_weighted_counts(label: int) -> tuple[np.ndarray, np.ndarray]:
        totals = np.zeros(num_buckets)
        text_indices = np.flatnonzero(labels == label)
        for batch in np.array_split(
            text_indices, len(text_indices) // _TEXT_BATCH_SIZE + 1
        ):
            entry_indices = concat_ranges(
                bags.bounds[batch], np.diff(bags.bounds)[batch]
            )
            weights = np.minimum(
                np.sqrt(bags.shares[entry_indices] / median_frequency),
                _MAX_WEIGHT_PER_TEXT,
            )
            totals += np.bincount(bags.buckets[entry_indices], weights, num_buckets)
        return np.flatnonzero(totals), totals[totals > 0]

    class_counts = list(map(compute_weighted_counts, range(num_classes)))
    bucket_totals = np.zeros(num_buckets)
    scores = np.zeros(num_buckets)
    for buckets, counts in class_counts:
        bucket_totals[buckets] += counts
    for buckets, counts in class_counts:
        share = counts / bucket_totals[buckets]
        prior = counts.sum() / (bucket_totals.sum() + 1)
        z2_over_n = _WILSON_Z_SCORE**2 / bucket_totals[buckets]
        margin = np.sqrt(z2_over_n * share * (1 - share) + z2_over_n**2 / 4)
        lower_bound = (share + z2_over_n / 2 - margin) / (1 + z2_over_n)
        scores[buckets] = np.maximum(
            scores[buckets], (lower_bound - prior) / (1 - prior)
        )
    seen_buckets = np.flatnonzero(bucket_totals)
    return seen_buckets, scores[seen_buckets] / scores.max(initial=1e-12)
