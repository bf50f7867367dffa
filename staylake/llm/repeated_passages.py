"""Deduplicate passages that already occur in an earlier document.

Every sliding window of words gets a Rabin-Karp hash. Spark shuffles the hashes into buckets of
bounded size to find duplicates, which are then joined back to their documents and merged into
maximal intervals.

There is about one window per word, so windows are shuffled in packed form, at about nine bytes each
instead of a full row. Each block of text is first deduplicated map-side, so even a passage shared by
a third of the corpus sends only one entry per block to its buckets.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from staylake.llm.batches import (
    with_arrow_columns,
    to_list_array,
    run_offsets,
    eager_shuffle_cleanup,
    iter_slices,
    sums_between,
)
from staylake.llm.expressions import text_or_empty
from staylake.llm.packed_shuffle import FAN_OUT, PACKED_SCHEMA, PackedShuffle
from staylake.llm.words import SPANS_SCHEMA, TokenizedTexts, mix64, rolling_hashes
from staylake.names import unique_column_name
from staylake.operators.joins import lookup_join
from staylake.scratch import materialize
from staylake.session import parallelism

WINDOW_WORDS = 50
# Bytes of source text per block and, on average, per bucket.
BUCKET_BYTES = 4 * 2**20
# A second, independent hash picks the bucket, so the collision probability does not grow with the corpus.
_BUCKET_HASH_BASE = 0xD6E8FEB86659FD93
# ``settled`` marks a confirmed duplicate window, which is routed to its document's bucket.
_WINDOW_DTYPE = np.dtype(
    [("hash", "i8"), ("doc_id", "i8"), ("bucket", "u4"), ("settled", "?")]
)


def remove_repeated_passages(
    documents: DataFrame,
    width: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, the removed ``spans`` and ``clean_text`` to ``documents``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a window of
    ``width`` words that also occurs in a document with a smaller ``doc_id``. Span offsets are in code
    points. Repeats within a document, or across rows with the same id, are kept. A row with a null id
    or fewer than ``width`` words is left intact and causes no removals elsewhere.

    The hash collision probability is about 1 in 10**13 per window.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts = documents.select(col("doc_id").cast("long"), "text").dropna()
    [total_bytes] = texts.agg(F.sum(octet_length("text"))).first()
    n_buckets = math.ceil((total_bytes or 0) / bucket_bytes) + parallelism(
        documents.sparkSession
    )
    shuffle = PackedShuffle(_WINDOW_DTYPE, n_buckets, fan_out)
    windows = texts.mapInArrow(
        partial(_partition_windows, shuffle, width, bucket_bytes), PACKED_SCHEMA
    )
    repeats = shuffle.reduce(windows, partial(_find_repeats, shuffle), PACKED_SCHEMA)
    repeats = shuffle.reduce(
        repeats, _group_by_document, "doc_id long, hashes array<long>"
    )
    hashes_col = unique_column_name(documents, "_repeated")
    with eager_shuffle_cleanup(documents.sparkSession):
        repeats = materialize(repeats).toDF("doc_id", hashes_col)
    joined = lookup_join(documents, repeats, ["doc_id"], "left")
    schema = f"n_words long, n_removed long, spans {SPANS_SCHEMA}, clean_text string"
    return with_arrow_columns(
        joined,
        schema,
        partial(_remove_passages, width),
        text_or_empty(),
        col(hashes_col),
    ).drop(hashes_col)


def _partition_windows(
    shuffle: PackedShuffle,
    width: int,
    block_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_slices(batch["text"], block_bytes):
            words = TokenizedTexts(batch["text"][block])
            starts, hashes = words.windows(width)
            bucket_hashes = rolling_hashes(
                words.hashes, starts, starts + width, _BUCKET_HASH_BASE
            )
            windows = np.zeros(len(starts), _WINDOW_DTYPE)
            windows["hash"] = hashes.view(np.int64)
            windows["doc_id"] = batch["doc_id"][block].to_numpy()[words.owners[starts]]
            windows["bucket"] = mix64(bucket_hashes) % shuffle.buckets
            first_occurrences, repeats = _split_first_and_repeats(windows)
            yield shuffle.pack(
                np.concatenate(
                    [first_occurrences, _route_to_documents(repeats, shuffle.buckets)]
                )
            )


def _find_repeats(shuffle: PackedShuffle, windows: np.ndarray) -> pa.RecordBatch:
    _, new_repeats = _split_first_and_repeats(windows.compress(~windows["settled"]))
    repeats = np.concatenate([new_repeats, windows.compress(windows["settled"])])
    return shuffle.pack(_route_to_documents(repeats, shuffle.buckets))


def _group_by_document(repeats: np.ndarray) -> pa.RecordBatch:
    repeats = repeats.take(np.argsort(repeats["doc_id"], kind="stable"))
    offsets = run_offsets(repeats["doc_id"])
    return pa.record_batch(
        {
            "doc_id": repeats["doc_id"][offsets[:-1]],
            "hashes": to_list_array(offsets, repeats["hash"]),
        }
    )


def _split_first_and_repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one window per hash from its earliest document, and all occurrences in later documents."""
    order = np.argsort(windows["hash"])
    hashes = windows["hash"][order]
    doc_ids = windows["doc_id"][order]
    offsets = run_offsets(hashes)
    in_first_doc = doc_ids == np.repeat(
        np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets)
    )
    first_indices = order[in_first_doc][run_offsets(hashes[in_first_doc])[:-1]]
    return windows.take(np.sort(first_indices)), windows.take(
        np.sort(order[~in_first_doc])
    )


def _route_to_documents(repeats: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each repeat to its document's bucket and deduplicate by document and hash."""
    doc_hashes = mix64(repeats["doc_id"])
    repeats["bucket"], repeats["settled"] = doc_hashes % n_buckets, True
    _, unique_indices = np.unique(
        repeats["hash"] + doc_hashes.view(np.int64), return_index=True
    )
    return repeats.take(np.sort(unique_indices))


def _remove_passages(width: int, texts: pa.Array, repeated: pa.ListArray) -> list:
    words = TokenizedTexts(texts)
    starts, hashes = words.windows(width)
    window_offsets = np.searchsorted(starts, words.bounds)
    is_repeat = np.zeros(len(starts), bool)
    for row in np.flatnonzero(repeated.is_valid()):
        row_slice = slice(window_offsets[row], window_offsets[row + 1])
        repeat_hashes = np.sort(repeated[row].values.to_numpy().view(np.uint64))
        is_repeat[row_slice] = (
            repeat_hashes[
                np.searchsorted(repeat_hashes, hashes[row_slice]) % len(repeat_hashes)
            ]
            == hashes[row_slice]
        )
    is_removed = words.covered(starts[is_repeat], starts[is_repeat] + width)
    return [
        words.counts,
        sums_between(is_removed, words.bounds),
        *words.cut(is_removed),
    ]
