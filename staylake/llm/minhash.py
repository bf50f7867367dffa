"""Shingle sets, their MinHash bands, and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples that
two documents share cancel in the XOR of their sketches, so its population count measures only their
difference: the more alike they are, the more precise the estimate from 64 bytes.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, bit_count, lit, zip_with

from staylake.llm.batches import with_arrow_columns, counts_to_offsets, to_list_array
from staylake.llm.expressions import text_or_empty
from staylake.llm.words import TokenizedTexts, mix64, rolling_hashes

NUM_PERMUTATIONS = 384
SKETCH_BITS = 512
_PERMUTATIONS = mix64(np.arange(1, NUM_PERMUTATIONS + 1)).astype(np.uint32) | 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are alike if they share ``percent`` of the shingles that either of them has.

    The bands and the sketches each overlook a pair exactly at the threshold with no more than
    ``miss_chance``, and a closer pair with far less.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be from 10 to 100 percent"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of bands and of samples in each: the longest bands for which the samples suffice."""
        for rows in range(16, 0, -1):
            miss = 1 - (self.percent / 100) ** rows
            for bands in range(1, NUM_PERMUTATIONS // rows + 1):
                if miss**bands <= self.miss_chance:
                    return bands, rows
        raise ValueError(
            f"{NUM_PERMUTATIONS} samples cannot keep misses below {self.miss_chance}"
        )

    @cached_property
    def max_distance(self) -> int:
        """The most bits in which the sketches of a pair at the threshold differ, but for a miss."""
        ones = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

        def flip(chances: np.ndarray) -> np.ndarray:
            return np.roll(chances * ones, -1) + np.roll(chances * (1 - ones), 1)

        agree, chances = self.percent / 100, (ones == 0).astype(float)
        for _ in range(NUM_PERMUTATIONS):
            chances = agree * chances + (1 - agree) * flip(flip(chances))
        return int(np.searchsorted(np.cumsum(chances), 1 - self.miss_chance))

    def reached(self, shared, size, other_size):
        """Whether two sets with so many ``shared`` members are alike; for columns or arrays."""
        return 100 * shared >= self.percent * (size + other_size - shared)


def estimate_similarity(distance: int) -> float:
    """The Jaccard similarity of two sets whose odd sketches differ in ``distance`` bits."""
    unsaturated = 1 - 2 * distance / SKETCH_BITS
    return (
        max(0.0, 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * math.log(unsaturated))
        if unsaturated > 0
        else 0.0
    )


def sketch_distance(sketch: Column, other: Column) -> Column:
    """The population count of the XOR of two odd sketches."""
    counts = zip_with(
        sketch, other, lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    return aggregate(counts, lit(0), lambda total, count: total + count)


def with_signatures(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """``documents`` with ``n_shingles``, a 128-bit ``fingerprint`` of their set, ``bands`` and ``sketch``."""
    schema = (
        "n_shingles long, fingerprint binary, bands array<long>, sketch array<long>"
    )
    return with_arrow_columns(
        documents, schema, partial(_compute_signatures, similarity), text_or_empty()
    )


def with_shingles(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """``documents`` with their whole set of ``shingles``, as sorted 64-bit hashes."""

    def shingle(texts: pa.Array) -> list:
        hashes, bounds = _compute_shingle_sets(texts, similarity.shingle_words)
        return [to_list_array(bounds, hashes)]

    return with_arrow_columns(
        documents, "shingles array<long>", shingle, text_or_empty()
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, fold_case=True)
    starts, ends = words.shingles(width)
    hashes = mix64(rolling_hashes(words.hashes, starts, ends)).view(np.int64)
    bounds = np.searchsorted(starts, words.bounds)
    for low, high in pairwise(bounds.tolist()):
        hashes[low:high].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[bounds] = True
    return hashes[is_new[:-1]], counts_to_offsets(is_new)[bounds]


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> list:
    hashes, bounds = _compute_shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(bounds)
    filled, firsts = sizes > 0, bounds[:-1][sizes > 0]

    fingerprints = np.zeros((len(texts), 2), np.int64)
    fingerprints[filled, 0] = np.add.reduceat(hashes, firsts)
    fingerprints[filled, 1] = np.add.reduceat(mix64(hashes).view(np.int64), firsts)

    odd = hashes.astype(np.uint32) | 1
    samples = np.zeros((len(texts), NUM_PERMUTATIONS), np.int64)
    samples[filled] = np.transpose(
        [np.minimum.reduceat(odd * factor, firsts) for factor in _PERMUTATIONS]
    )
    tagged = mix64(samples + (np.arange(NUM_PERMUTATIONS) << 32))

    bands, rows = similarity.banding
    keys = tagged[:, : bands * rows].reshape(len(texts), bands, rows).sum(axis=2)
    bits = (tagged % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(texts)
    )[:, None]
    sketches = np.packbits(
        np.bincount(bits.ravel(), minlength=len(texts) * SKETCH_BITS) & 1
    )
    return [
        sizes,
        [fingerprint.tobytes() for fingerprint in fingerprints],
        to_list_array(bands * np.arange(len(texts) + 1), keys.ravel().view(np.int64)),
        to_list_array(
            SKETCH_BITS // 64 * np.arange(len(texts) + 1), sketches.view(np.int64)
        ),
    ]
