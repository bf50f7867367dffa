"""A small convolutional text classifier in NumPy, based on Kim (2014).

Hashed word embeddings are convolved with filters of several widths. K-max pooling feeds each
filter's top activations across the text to a logistic output layer. A few words therefore determine
the prediction regardless of text length, and a single match can be distinguished from several.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from staylake.llm.batches import run_offsets
from staylake.llm.training import TrainingExamples, sigmoid
from staylake.llm.words import ALPHANUMERIC_CLASSES, TokenizedTexts, hash_spans, mix64

EMBEDDING_HASH_BITS = 20
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOLED_PER_FILTER = 3
# A word vector is the sum of the embeddings of the full word and of its prefixes of these byte lengths.
# Inflected forms thus share most embeddings, and a single hash collision cannot make two words identical.
STEM_BYTES = (4, 5, 6)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_DENSE_LEARNING_RATE = 0.05
_EMBEDDING_LEARNING_RATE = 0.01
# The log-likelihood ratio that a word in a large vocabulary can reach by chance.
_SHRINKAGE_THRESHOLD = 4.0


class ConvNet:
    """Binary text classifier with a fixed model size of 32 MB, almost all of it embeddings."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self._taps = (
            np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)
            < EMBEDDING_DIM * widths[:, None]
        )
        filters = rng.normal(0, 0.1, self._taps.shape)
        filters[:, ::EMBEDDING_DIM] += 1 / widths[:, None]
        self.embeddings = np.zeros((2**EMBEDDING_HASH_BITS, EMBEDDING_DIM), np.float32)
        self.filters = (filters * self._taps).astype(np.float32)
        self.filter_biases = np.full(len(widths), 0.01, np.float32)
        self.output = np.full(
            (POOLED_PER_FILTER, len(widths)), 1 / len(widths), np.float32
        )
        self.output_bias = np.full(1, -2, np.float32)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        words, indices = _embedding_indices(texts)
        return np.array(
            [
                self._forward(indices[:, start:end])[0]
                for start, end in pairwise(words.bounds)
            ]
        )

    def fit(self, examples: TrainingExamples) -> None:
        """Train by backpropagation, one example at a time, using SGD for embeddings and AdaGrad for dense weights."""
        self.embeddings[:, 0] = _log_odds_ratios(examples) / (1 + len(STEM_BYTES))
        dense_weights = [
            self.filters,
            self.filter_biases,
            self.output,
            self.output_bias,
        ]
        accumulators = [np.full_like(weights, 1e-3) for weights in dense_weights]
        for texts, labels in examples.repeatedly():
            words, indices = _embedding_indices(texts)
            for label, (start, end) in zip(labels, pairwise(words.bounds), strict=True):
                dense_grads, active_indices, embedding_grads = self.gradients(
                    indices[:, start:end], label
                )
                np.subtract.at(
                    self.embeddings,
                    active_indices,
                    _EMBEDDING_LEARNING_RATE * embedding_grads,
                )
                for weights, grad, accumulator in zip(
                    dense_weights, dense_grads, accumulators, strict=True
                ):
                    accumulator += grad**2
                    weights -= _DENSE_LEARNING_RATE * grad / np.sqrt(accumulator)

    def gradients(
        self, indices: np.ndarray, label: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return one text's log-loss gradients as (dense gradients, embedding indices, embedding gradients)."""
        probability, pooled, positions, windows = self._forward(indices)
        error = np.float32(probability - label)
        activation_grads = error * self.output * (pooled > 0)
        filter_grads = (activation_grads[..., None] * windows).sum(axis=0) * self._taps
        word_grads = (activation_grads[..., None] * self.filters).reshape(
            -1, EMBEDDING_DIM
        )
        word_positions = (positions[..., None] + np.arange(_MAX_FILTER_WIDTH)).ravel()
        in_bounds = word_positions < indices.shape[1]
        return (
            [filter_grads, activation_grads.sum(axis=0), error * pooled, error],
            indices[:, word_positions[in_bounds]],
            word_grads[in_bounds],
        )

    def _forward(
        self, indices: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Return one text's probability of label 1, its pooled activations, and their positions and input windows."""
        vectors = np.zeros(
            (
                max(indices.shape[1], POOLED_PER_FILTER) + _MAX_FILTER_WIDTH - 1,
                EMBEDDING_DIM,
            ),
            np.float32,
        )
        for feature_indices in indices:
            vectors[: len(feature_indices)] += self.embeddings.take(
                feature_indices, axis=0
            )
        windows = np.hstack(
            [
                vectors[offset : len(vectors) - _MAX_FILTER_WIDTH + 1 + offset]
                for offset in range(_MAX_FILTER_WIDTH)
            ]
        )
        activations = self.filters @ windows.T
        filter_indices = np.arange(len(self.filters))
        positions = np.empty(self.output.shape, int)
        top_activations = np.empty_like(self.output)
        for rank in range(POOLED_PER_FILTER):
            positions[rank] = max_positions = activations.argmax(axis=1)
            top_activations[rank] = activations[filter_indices, max_positions]
            activations[filter_indices, max_positions] = -np.inf
        pooled = np.maximum(top_activations + self.filter_biases, 0)
        probability = sigmoid(float(np.vdot(pooled, self.output) + self.output_bias[0]))
        return probability, pooled, positions, windows[positions]


def _embedding_indices(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and a matrix of embedding indices with one column per word."""
    words = TokenizedTexts(texts, ALPHANUMERIC_CLASSES, fold_case=True)
    prefix_hashes = [
        mix64(
            hash_spans(
                words.data, words.starts, np.minimum(words.ends, words.starts + size)
            )
            + np.uint64(size)
        )
        for size in STEM_BYTES
    ]
    return words, (
        np.stack([words.hashes, *prefix_hashes]) >> (64 - EMBEDDING_HASH_BITS)
    ).view(np.int64)


def _log_odds_ratios(examples: TrainingExamples) -> np.ndarray:
    """Return each embedding row's log-odds ratio for label 1, shrunk to zero if negative or not significant.

    Max pooling only propagates gradients to the words it selects. Initializing with these values
    selects informative words from the first step; random initialization overfits a small sample.
    """
    counts = np.zeros((2, 2**EMBEDDING_HASH_BITS), np.float32)
    for texts, labels in examples.once():
        words, indices = _embedding_indices(texts)
        keys = np.sort(words.owners << EMBEDDING_HASH_BITS | indices, axis=None)
        keys = keys[run_offsets(keys)[:-1]]
        np.add.at(
            counts,
            (labels[keys >> EMBEDDING_HASH_BITS], keys & (2**EMBEDDING_HASH_BITS - 1)),
            1,
        )
    prior = (
        (np.bincount(examples.labels, minlength=2) + 1) / (len(examples.labels) + 2)
    )[:, None]
    log_lift = np.log((counts + prior) / (counts.sum(axis=0) + 1) / prior)
    log_likelihood_ratio = np.maximum(
        (counts * log_lift).sum(axis=0), _SHRINKAGE_THRESHOLD
    )
    return np.maximum(log_lift[1] - log_lift[0], 0) * (
        1 - _SHRINKAGE_THRESHOLD / log_likelihood_ratio
    )
