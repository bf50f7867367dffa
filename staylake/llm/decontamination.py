"""Detect benchmark contamination in training text so the matching passages or documents can be removed.

The benchmark's n-grams are broadcast as a hash set, so the corpus is scanned without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, octet_length, pmod, size, xxhash64

from staylake.llm.batches import with_arrow_columns, broadcast, to_list_array
from staylake.llm.expressions import text_or_empty
from staylake.llm.words import (
    ALPHANUMERIC_CLASSES,
    SPANS_SCHEMA,
    TokenizedTexts,
    rolling_hashes,
)
from staylake.names import unique_column_name
from staylake.scratch import materialize

WINDOW_WORDS = 10
# The hash set uses about ten times as much memory as the items it indexes.
SHARD_BYTES = 16 * 2**20
_ITEM_BYTES = 32
_SLOTS_PER_WINDOW = 8


class BenchmarkIndex:
    """Hash index of benchmark n-grams. Matches are verified against the words to rule out collisions."""

    def __init__(self, items: pa.Table, width: int):
        self._item_ids = items["item_id"].to_pylist()
        self._words = words = TokenizedTexts(
            items["text"].combine_chunks(), ALPHANUMERIC_CLASSES, fold_case=True
        )
        starts, ends = words.shingles(width)
        hashes = rolling_hashes(words.hashes, starts, ends)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._starts = starts[order]
        self._ends = ends[order]
        self._widths = np.unique(ends - starts).tolist()
        slot_bits = (_SLOTS_PER_WINDOW * len(hashes) + 1).bit_length()
        self._shift = 64 - slot_bits
        self._occupied = np.zeros(2**slot_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the start index, exclusive end index and item IDs of each benchmark n-gram found in ``words``."""
        for width in self._widths:
            starts, hashes = words.windows(width)
            candidates = np.flatnonzero(self._occupied[hashes >> self._shift])
            entries = np.searchsorted(self._hashes, hashes[candidates]) % len(
                self._hashes
            )
            is_hash_match = self._hashes[entries] == hashes[candidates]
            ngrams_by_entry = {
                entry: self._items_by_spelling(entry)
                for entry in set(entries[is_hash_match].tolist())
            }
            for start, entry in zip(
                starts[candidates[is_hash_match]].tolist(),
                entries[is_hash_match].tolist(),
                strict=True,
            ):
                if item_ids := ngrams_by_entry[entry].get(
                    words.spelling(start, start + width)
                ):
                    yield start, start + width, item_ids

    def _items_by_spelling(self, entry: int) -> dict[bytes, frozenset]:
        hash_range = slice(
            entry, np.searchsorted(self._hashes, self._hashes[entry], "right")
        )
        ids_by_ngram = defaultdict(set)
        for start, end in zip(
            self._starts[hash_range], self._ends[hash_range], strict=True
        ):
            ids_by_ngram[self._words.spelling(start, end)].add(
                self._item_ids[self._words.owners[start]]
            )
        return {ngram: frozenset(ids) for ngram, ids in ids_by_ngram.items()}


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate ``documents`` with their n-gram overlap with the ``item_id, text`` rows of ``benchmark``.

    Words are runs of digits, letters and non-ASCII characters, compared ignoring ASCII case. An
    n-gram is ``width`` consecutive words of an item, or the whole item if it is shorter. A document
    word is a hit if it is part of a matching n-gram. The added columns are ``n_words``, ``n_hit``,
    ``contaminated``, ``item_ids`` (sorted strings), ``spans`` (code point ranges of the hits) and
    ``clean_text`` (the text with those spans removed). Texts with no words never match. Items with a
    null ID produce hits but are omitted from ``item_ids``, and duplicate items count once.

    The benchmark's size is computed first, and at most about ``shard_bytes`` is broadcast at a time.
    A larger benchmark is sharded, which costs one pass over the documents per shard but does not
    change the result.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    [total_bytes] = items_df.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)
    hits_column = unique_column_name(documents, "_hit_words")
    schema = f"{hits_column} array<int>, item_ids array<string>, n_words long, spans {SPANS_SCHEMA}, clean_text string"
    previous_matches = [array().cast("array<int>"), array().cast("array<string>")]
    for shard in range(num_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_shards) == shard
        ).distinct()
        windows = broadcast(
            documents.sparkSession, BenchmarkIndex(shard_df.toArrow(), width)
        )
        if shard:
            documents = materialize(documents.drop("spans", "clean_text"))
            previous_matches = [col(hits_column), col("item_ids")]
        documents = with_arrow_columns(
            documents,
            schema,
            partial(_match_windows, windows),
            text_or_empty(),
            *previous_matches,
        )
    n_hit = size(hits_column).cast("long")
    return documents.withColumns({"n_hit": n_hit, "contaminated": n_hit > 0}).drop(
        hits_column
    )


def _match_windows(
    windows: Broadcast, texts: pa.Array, earlier_hits: pa.Array, earlier_items: pa.Array
) -> list:
    words = TokenizedTexts(texts, ALPHANUMERIC_CLASSES, fold_case=True)
    hit_mask = np.zeros(len(words), bool)
    doc_offsets = np.repeat(words.bounds[:-1], earlier_hits.value_lengths().to_numpy())
    hit_mask[doc_offsets + earlier_hits.flatten().to_numpy()] = True
    item_sets = [{frozenset(item_ids)} for item_ids in earlier_items.to_pylist()]
    for start, end, item_ids in windows.value.occurrences(words):
        hit_mask[start:end] = True
        item_sets[words.owners[start]].add(item_ids)
    hit_indices = np.flatnonzero(hit_mask)
    return [
        to_list_array(
            np.searchsorted(hit_indices, words.bounds),
            hit_indices - words.bounds[words.owners[hit_indices]],
        ),
        [sorted(frozenset().union(*id_sets) - {None}) for id_sets in item_sets],
        words.counts,
        *words.cut(hit_mask),
    ]
