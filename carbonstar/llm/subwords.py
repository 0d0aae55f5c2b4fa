"""A linear classifier over averaged subword vectors (Joulin et al., "Bag of Tricks", 2017).

Each word and its character n-grams are hashed to rows of an embedding table. A text is represented
by the mean of all those embeddings, and a softmax over that mean predicts its class. An
out-of-vocabulary spelling still shares most n-grams, and thus embeddings, with a known one.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carbonstar.llm.batches import sizes_to_offsets, slice_by_bytes

# Fibonacci hashing: an odd multiplier (2^64 / golden ratio) that mixes input into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPELLING_BYTES = 1 << 18
# With two classes, the softmax depends only on the second logit minus the first.
_CONTRAST = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings. The embedding table has ``2 ** bucket_bits`` rows for any corpus.

    Every text also gets ``padding`` zero vectors, about thirty words' worth, so that one spurious
    n-gram cannot dominate the score of a very short text.
    """

    bucket_bits: int = 20
    gram_lengths: tuple[int, ...] = (3, 4, 5)
    padding: int = 500


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``sparsity`` is the L1 penalty on a vector, in units of its gradient noise.

    The noise is estimated as if the n-gram had occurred ``rarity`` more times, which keeps the
    model from overfitting to rare words.
    """

    dimensions: int = 4
    steps: int = 60
    vector_rate: float = 2.0
    output_rate: float = 0.3
    sparsity: float = 0.15
    rarity: int = 60
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """The nonzero rows of the embedding table, and the softmax layer's weights and bias."""

    features: FeatureConfig
    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return self._of_bags(_Bags(texts, self.features))

    def _of_bags(self, bags: _Bags) -> np.ndarray:
        # The mean and the linear layer commute, so each vector is reduced to a scalar first.
        margins = np.zeros(1 << self.features.bucket_bits, np.float32)
        margins[self.buckets] = self.vectors @ (self.weights @ _CONTRAST)
        logits = bags.means(margins).astype(np.float64) + self.bias @ _CONTRAST
        return np.exp(-np.logaddexp(0, -logits))


def train(
    texts: pa.Array,
    labels: np.ndarray,
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer with Adam on class-balanced cross-entropy.

    Class 1 must be signalled by the presence of features, as abuse is, because an embedding may
    only raise its score. If either class has no examples, training is skipped and the model
    predicts probability 0 for every text.
    """
    class_counts = np.bincount(labels, minlength=2)
    weights = np.random.default_rng(training.seed).standard_normal(
        (training.dimensions, 2), "f4"
    )
    if not class_counts.all():
        empty_vectors = np.zeros((0, training.dimensions))
        return SubwordModel(
            features, np.zeros(0, int), empty_vectors, weights, np.array([np.inf, 0])
        )

    bags = _Bags(texts, features)
    pa.default_memory_pool().release_unused()
    sample_weights = (0.5 / class_counts)[labels]
    variance = bags.slopes(sample_weights**2 / bags.sizes)
    buckets = np.flatnonzero(variance)
    prior_variance = (
        training.rarity * (sample_weights.max() / np.median(bags.sizes)) ** 2
    )
    bucket_noise = np.sqrt(variance[buckets] + np.float32(prior_variance)) / 2
    vectors = np.zeros((len(buckets), training.dimensions), "f4")
    bias = np.zeros(2, "f4")
    model = SubwordModel(features, buckets, vectors, weights, bias)

    vector_optimizer = _Adam(vectors, training.vector_rate)
    weight_optimizer = _Adam(weights, training.output_rate)
    bias_optimizer = _Adam(bias, training.output_rate)
    for _ in range(training.steps):
        errors = (model._of_bags(bags) - labels) * sample_weights
        gradients = bags.slopes(errors)[buckets]
        direction = weights @ _CONTRAST
        weight_optimizer.step(np.outer(gradients @ vectors, _CONTRAST))
        bias_optimizer.step(errors.sum() * _CONTRAST)
        gradient_noise = np.outer(bucket_noise, np.abs(direction))
        learning_rates = vector_optimizer.step(
            np.outer(gradients, direction), damping=gradient_noise
        )
        penalty = training.sparsity * gradient_noise * learning_rates
        vectors -= np.clip(vectors, -penalty, penalty)
        vectors[vectors @ direction < 0] = 0
    is_nonzero = vectors.any(axis=1)
    return SubwordModel(
        features, buckets[is_nonzero], vectors[is_nonzero], weights, bias
    )


class _Adam:
    def __init__(self, params: np.ndarray, learning_rate: float) -> None:
        self._values = params
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(
        self, gradient: np.ndarray, damping: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Update the parameters in place and return the effective learning rate of each."""
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.05 * (gradient**2 - self._square)
        learning_rates = self._rate / (
            np.sqrt(self._square / (1 - 0.95**self._steps)) + damping + 1e-15
        )
        self._values -= learning_rates * self._mean / (1 - 0.8**self._steps)
        return learning_rates


class _SparseSumMatrix:
    """A CSR-style matrix whose rows each sum the values at the next ``sizes[row]`` ``indices``."""

    def __init__(
        self, sizes: np.ndarray, indices: np.ndarray, num_columns: int
    ) -> None:
        self.sizes = sizes
        self._members = indices
        self._width = num_columns
        self._starts = sizes_to_offsets(sizes)[:-1][sizes > 0]

    def forward(self, values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self.sizes), values.dtype)
        totals[self.sizes > 0] = np.add.reduceat(values[self._members], self._starts)
        return totals

    def backward(self, gradients: np.ndarray) -> np.ndarray:
        totals = np.zeros(self._width, gradients.dtype)
        np.add.at(totals, self._members, np.repeat(gradients, self.sizes))
        return totals


class _Bags:
    """Sparse text-to-word and word-to-bucket matrices. Each distinct word is hashed only once."""

    def __init__(self, texts: pa.Array, features: FeatureConfig) -> None:
        words = pc.utf8_split_whitespace(texts)
        raw_tokens = words.flatten().dictionary_encode()
        normalized = pc.utf8_trim(
            pc.utf8_lower(raw_tokens.dictionary), punctuation
        ).dictionary_encode()
        vocab = normalized.dictionary
        word_ids = normalized.indices.take(raw_tokens.indices).to_numpy()
        self._words = _SparseSumMatrix(
            words.value_lengths().to_numpy(), word_ids, len(vocab)
        )
        parts = (
            _hash_to_buckets(vocab[part], features)
            for part in slice_by_bytes(vocab, _SPELLING_BYTES)
        )
        self._grams = _SparseSumMatrix(
            *map(np.concatenate, zip(*parts)), 1 << features.bucket_bits
        )
        self.sizes = np.maximum(
            self._words.forward(self._grams.sizes) + features.padding, 1
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text."""
        return self._words.forward(self._grams.forward(values)) / self.sizes

    def slopes(self, errors: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from the per-text means to the per-bucket values."""
        return self._grams.backward(
            self._words.backward((errors / self.sizes).astype("f4"))
        )


def _hash_to_buckets(
    words: pa.Array, features: FeatureConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's bucket count and the flattened bucket ids. Brackets delimit each word."""
    delimited = f"<{'><'.join(words.to_pylist())}>"
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy() + 2
    offsets = sizes_to_offsets(lengths)
    remaining_chars = (
        np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
    ).astype(np.uint64)

    # One row per character: the n-grams that start there and, at a word's start, the word itself.
    bucket_ids = np.zeros((len(code_points), len(features.gram_lengths) + 1), np.int32)
    is_valid = np.zeros(bucket_ids.shape, bool)
    shift = np.uint64(64 - features.bucket_bits)
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, max(features.gram_lengths) + 1):
        hashes = _mix_hashes(hashes ^ np.roll(code_points, 1 - length))
        if length in features.gram_lengths:
            column = features.gram_lengths.index(length)
            bucket_ids[:, column], is_valid[:, column] = (
                hashes >> shift,
                remaining_chars >= length,
            )
    word_hashes = np.add.reduceat(
        _mix_hashes(_mix_hashes(code_points) ^ remaining_chars), offsets[:-1]
    )
    bucket_ids[offsets[:-1], -1], is_valid[offsets[:-1], -1] = (
        word_hashes >> shift,
        lengths > 2,
    )
    return np.add.reduceat(is_valid.sum(axis=1), offsets[:-1]), bucket_ids[is_valid]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))
