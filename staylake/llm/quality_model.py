"""A quality classifier: logistic regression over hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013),
whose L1 penalty keeps most weights at zero. Scoring is a single pass with no shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylake.llm.batches import with_arrow_columns, broadcast, run_offsets
from staylake.llm.expressions import text_or_empty
from staylake.llm.training import TrainingBudget, sample_examples, sigmoid
from staylake.llm.words import (
    WORD_AND_PUNCTUATION_CLASSES,
    TokenizedTexts,
    build_byte_classes,
    mix64,
    rolling_hashes,
)

FEATURE_BITS = 20
_BIAS_INDEX = 0
_CHARACTER_CLASSES = np.frombuffer(
    build_byte_classes(rb"[A-Z]", rb"[a-z\x80-\xFF]", rb"[0-9]"), np.uint8
)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate ``alpha``, smoothing term ``beta``, and L1/L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized loss given the accumulated gradients."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight for each of the ``2 ** FEATURE_BITS`` hashed features."""

    weights: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using a sparse dot product."""
        text_indices, features, values = hash_ngrams(texts)
        return sigmoid(
            np.bincount(text_indices, self.weights[features] * values, len(texts))
        )


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format (text index, feature, value), sorted by text.

    Runs of punctuation count as words. Features are word unigrams, word bigrams and word-shape
    trigrams; shapes capture all-caps and repeated words even when out of vocabulary. Each value is the
    square root of the feature's length-normalized frequency. Every text has the bias feature.
    """
    words = TokenizedTexts(texts, WORD_AND_PUNCTUATION_CLASSES)
    data = np.frombuffer(words.data, np.uint8)
    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    shapes = (
        1
        + _CHARACTER_CLASSES[data[words.starts]]
        + 4 * _CHARACTER_CLASSES[data[words.ends - 1]]
        + 16 * repeats_previous
    )

    keys = [np.arange(len(texts)) << FEATURE_BITS | _BIAS_INDEX]
    for token_hashes, width in (
        (words.hashes, 1),
        (words.hashes, 2),
        (mix64(shapes), 3),
    ):
        starts = words.window_starts(width)
        features = (
            rolling_hashes(token_hashes, starts, starts + width) >> (64 - FEATURE_BITS)
        ).view(np.int64)
        keys.append(
            words.owners[starts] << FEATURE_BITS | np.maximum(features, _BIAS_INDEX + 1)
        )
    keys = np.sort(np.concatenate(keys))
    offsets = run_offsets(keys)
    unique_keys = keys[offsets[:-1]]
    text_indices = unique_keys >> FEATURE_BITS
    features = unique_keys & (2**FEATURE_BITS - 1)
    frequencies = np.diff(offsets) / np.maximum(words.counts, 1)[text_indices]
    return (
        text_indices,
        features,
        np.where(features == _BIAS_INDEX, 1.0, np.sqrt(frequencies)),
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    budget: TrainingBudget = TrainingBudget(),
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train on a sample, bounded by ``budget``, of the documents with a ``doc_id, label`` row in ``labels``.

    Null labels are ignored and duplicate documents count once. With no examples, every score is 0.5.
    """
    z, squared_grads = np.zeros((2, 2**FEATURE_BITS))
    for texts, targets in sample_examples(documents, labels, budget).repeatedly():
        text_indices, features, values = hash_ngrams(texts)
        for target, (start, end) in zip(
            targets, pairwise(run_offsets(text_indices)), strict=True
        ):
            active = features[start:end]
            inputs = values[start:end]
            old_squared = squared_grads[active]
            weights = ftrl.weights(z[active], old_squared)
            gradient = (sigmoid(weights @ inputs) - target) * inputs
            squared_grads[active] = new_squared = old_squared + gradient**2
            z[active] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared)) / ftrl.alpha * weights
            )
    return QualityModel(ftrl.weights(z, squared_grads).astype(np.float32))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each document's full text. Empty texts are scored on the bias alone."""
    broadcast_model = broadcast(documents.sparkSession, model)
    return with_arrow_columns(
        documents,
        "score double",
        lambda texts: [broadcast_model.value.predict(texts)],
        text_or_empty(),
    )
