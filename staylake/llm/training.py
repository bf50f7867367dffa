"""Shared training utilities for the text classifiers: fold assignment, bounded sampling and batching."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from staylake.llm.batches import iter_slices
from staylake.llm.expressions import text_or_empty
from staylake.scratch import ScratchDir

_MAX_TEXT_FRACTION = 1 / 8


@dataclass(frozen=True)
class TrainingBudget:
    """Limits on the training sample and training length, independent of corpus size.

    The sample is capped at ``max_examples`` untruncated texts and ``max_bytes``. Texts larger than an eighth
    of ``max_bytes`` are excluded. Training runs whole epochs until ``updates`` or ``max_passes`` is reached.
    """

    max_examples: int = 20_000
    max_bytes: int = 48 * 2**20
    updates: int = 12_000
    max_passes: int = 12


@dataclass(frozen=True)
class TrainingExamples:
    """Texts and their binary labels, shuffled deterministically."""

    texts: pa.Array
    labels: np.ndarray
    passes: int

    def once(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Iterate over the examples in batches for one epoch."""
        return (
            (self.texts[batch_slice], self.labels[batch_slice])
            for batch_slice in iter_slices(self.texts)
        )

    def repeatedly(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Iterate over the examples in batches for ``passes`` epochs."""
        return (batch for _ in range(self.passes) for batch in self.once())


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether the CRC-32 of ``doc_id``, cast to string, equals ``fold_index`` modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold_index


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one ``doc_id, label`` row per document. Only 0 and 1 are valid, and 1 wins a conflict."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_examples(
    documents: DataFrame, labels: DataFrame, budget: TrainingBudget
) -> TrainingExamples:
    """Collect the labelled documents with the lowest ``doc_id`` hashes, up to the limits in ``budget``."""
    ranked_labels = clean_labels(labels).withColumn("rank", xxhash64("doc_id"))
    sampled_labels = broadcast(
        ranked_labels.orderBy("rank", "doc_id").limit(budget.max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    with ScratchDir(documents.sparkSession) as scratch:
        sample = scratch.keep(
            texts.filter(octet_length("text") <= _MAX_TEXT_FRACTION * budget.max_bytes)
            .join(sampled_labels, "doc_id")
            .groupBy("rank", "label")
            .agg(F.min("text").alias("text"))
        )
        sizes = (
            sample.select("rank", octet_length("text").alias("size"))
            .toArrow()
            .sort_by("rank")
        )
        num_within_budget = np.searchsorted(
            np.cumsum(sizes["size"].to_numpy()), budget.max_bytes, "right"
        )
        if num_within_budget < len(sizes):
            sample = sample.filter(
                col("rank") < sizes["rank"][num_within_budget].as_py()
            )
        table = sample.toArrow().sort_by("rank")
    epochs = min(math.ceil(budget.updates / max(len(table), 1)), budget.max_passes)
    return TrainingExamples(
        table["text"].combine_chunks(), table["label"].to_numpy(), epochs
    )


def sigmoid(logits):
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
