"""Vectorised tokenisation of text batches into flat arrays: offsets, hashes, n-grams and token removal."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

from staylake.llm.batches import (
    counts_to_offsets,
    to_list_array,
    concat_ranges,
    strings_to_buffer,
    buffer_to_strings,
)

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# 2**64 divided by the golden ratio. Must be odd so that it is invertible modulo 2**64.
ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of the first pattern it matches, or 0 if none."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE_CLASSES = build_byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_CLASSES = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]")
WORD_AND_PUNCTUATION_CLASSES = build_byte_classes(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixing function."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading it in eight-byte blocks."""
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_block_counts)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), extra_block_counts)
    blocks = (
        uint64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(blocks ^ mix64(offsets)))
    return mix64(hashes)


def rolling_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: int = ROLLING_HASH_BASE,
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each range of ``values``, a polynomial in ``base`` modulo 2**64.

    Uses prefix sums, so each range takes constant time regardless of its length.
    """
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1]


class TokenizedTexts:
    """The tokens of a batch of texts, indexed consecutively. A token is a run of bytes of the same non-zero class.

    ``starts`` and ``ends`` are byte offsets into ``data``. The tokens of text ``i`` range from
    ``bounds[i]`` to ``bounds[i + 1]``. ``fold_case`` lowercases ASCII letters for comparison.
    """

    def __init__(
        self,
        texts: pa.Array,
        byte_classes: bytes = NON_WHITESPACE_CLASSES,
        fold_case: bool = False,
    ):
        self._original, self.byte_bounds = strings_to_buffer(texts)
        self.data = self._original.lower() if fold_case else self._original
        class_ids = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.byte_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        self.starts = boundaries[token_runs]
        self.ends = boundaries[token_runs + 1]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each token."""
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` tokens. N-grams never cross text boundaries."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` tokens within a text."""
        starts = self.window_starts(width)
        return starts, rolling_hashes(self.hashes, starts, starts + width)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's start and end token index. A text with 1 to ``width`` tokens is one shingle."""
        shingle_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        return starts, starts + np.repeat(
            np.minimum(self.counts, width), shingle_counts
        )

    def spelling(self, start: int, end: int) -> bytes:
        """Join the tokens from ``start`` to ``end`` (exclusive) with spaces."""
        spans = zip(
            self.starts[start:end].tolist(), self.ends[start:end].tolist(), strict=True
        )
        return b" ".join(
            self.data[byte_start:byte_end] for byte_start, byte_end in spans
        )

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that fall in any of the given token ranges."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    def cut(self, remove_mask: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Remove the masked tokens and return, per text, the removed spans (in code points) and the remaining text.

        Each span covers a maximal run of masked tokens. Surrounding separators are kept so neighbours do not merge.
        """
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = remove_mask[1:] & remove_mask[:-1]
        continues_run[self.bounds] = False
        first_tokens = np.flatnonzero(remove_mask & ~continues_run[:-1])
        last_tokens = np.flatnonzero(remove_mask & ~continues_run[1:])
        byte_starts = self.starts[first_tokens]
        byte_ends = self.ends[last_tokens]
        span_bounds = np.searchsorted(first_tokens, self.bounds)
        text_starts = np.repeat(
            self.code_points(self.byte_bounds[:-1]), np.diff(span_bounds)
        )
        span_fields = [
            pa.array(self.code_points(offsets) - text_starts, pa.int32())
            for offsets in (byte_starts, byte_ends)
        ]
        remaining = np.delete(
            np.frombuffer(self._original, np.uint8),
            concat_ranges(byte_starts, byte_ends - byte_starts),
        )
        return (
            to_list_array(
                span_bounds, pa.StructArray.from_arrays(span_fields, ["start", "end"])
            ),
            buffer_to_strings(
                remaining,
                self.byte_bounds
                - counts_to_offsets(byte_ends - byte_starts)[span_bounds],
            ),
        )

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)
