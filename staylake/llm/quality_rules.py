"""Heuristic quality filters: drop non-prose lines, then reject documents that lose too much text.

Each document is evaluated independently, so this is a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staylake.llm.batches import (
    with_arrow_columns,
    counts_to_offsets,
    to_list_array,
    sums_between,
)
from staylake.llm.expressions import text_or_empty
from staylake.llm.words import TokenizedTexts, mix64

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Punctuation that ends a sentence or introduces the next line, in Latin, CJK, Arabic and Indic scripts.
SENTENCE_END_PATTERN = r"""[.!?…:]["'”’»)\]]*(\s|$)|[。！？؟।]"""
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
MENU_SEPARATOR_PATTERN = r"[|›•·]|\s[>»/]\s"
# Navigation link text, matched against the whole line.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Legal notices, consent banners and placeholders.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long,
    lost_chars long, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters."""

    max_symbols_per_word: float = 0.5
    max_piled_marks_per_word: float = 0.3
    max_words_per_menu_entry: int = 4
    max_boilerplate_words: int = 30
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 30


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``clean_text``, quality metrics and a ``kept`` flag to ``documents``.

    A non-blank line is removed if it triggers any of these rules:

    - punctuation: it has no sentence-ending mark, or too many symbols or runs like ``!!`` per word;
    - navigation: it is a list of short menu entries, or only a phrase like "read more";
    - boilerplate: it is short and contains a boilerplate phrase;
    - duplicate: it equals an earlier line (``n_dup_lines``), which does not count as lost text.

    A document is ``base_failed`` if it has too few words, or too many words in repeated trigrams
    (``n_repeat_words``). It is ``kept`` unless it is ``base_failed`` or the first three rules remove
    too large a share of its ``word_chars`` (``lost_chars``). A null or empty text has no words and
    is not kept.
    """
    with_metrics = with_arrow_columns(
        documents, _METRICS_SCHEMA, partial(_compute_metrics, rules), text_or_empty()
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    exceeds_loss_limit = 100 * col("lost_chars") > rules.max_lost_percent * col(
        "word_chars"
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_loss_limit}
    )


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> list:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_offsets = line_lists.offsets.to_numpy()
    words = TokenizedTexts(texts)
    # In the batch's byte buffer, every line except the last of each text is followed by a newline.
    text_indices = np.repeat(np.arange(len(texts)), np.diff(line_offsets))
    line_starts = (
        counts_to_offsets(pc.binary_length(lines).to_numpy() + 1)[:-1] - text_indices
    )
    word_offsets = np.append(np.searchsorted(words.starts, line_starts), len(words))
    n_words = np.diff(word_offsets)
    n_spaces = np.diff(line_starts, append=len(words.data)) - sums_between(
        words.ends - words.starts, word_offsets
    )
    n_chars = (
        np.diff(words.code_points(np.append(line_starts, len(words.data)))) - n_spaces
    )
    n_symbols = _count(lines, SYMBOL_PATTERN)

    has_words = n_words > 0
    bad_punctuation = has_words & _has_bad_punctuation(rules, lines, n_words, n_symbols)
    is_navigation = has_words & _is_navigation(rules, lines, n_words)
    is_boilerplate = (n_words <= rules.max_boilerplate_words) & _contains_pattern(
        lines, _build_phrase_pattern(rules.boilerplate_phrases)
    )
    is_duplicate = has_words & _is_duplicate_line(lines, text_indices)
    is_rejected = bad_punctuation | is_navigation | is_boilerplate
    keep_mask = ~(is_rejected | is_duplicate)

    sum_per_text = partial(sums_between, bounds=line_offsets)
    return [
        words.counts,
        *map(sum_per_text, (n_chars, n_symbols, is_duplicate)),
        _count_repeated_words(words),
        *map(
            sum_per_text,
            (bad_punctuation, is_navigation, is_boilerplate, n_chars * is_rejected),
        ),
        pc.binary_join(
            to_list_array(
                counts_to_offsets(keep_mask)[line_offsets], lines.filter(keep_mask)
            ),
            pa.scalar("\n", lines.type),
        ),
    ]


def _has_bad_punctuation(
    rules: QualityRules, lines: pa.Array, n_words: np.ndarray, n_symbols: np.ndarray
) -> np.ndarray:
    return (
        ~_contains_pattern(lines, SENTENCE_END_PATTERN)
        | (n_symbols > rules.max_symbols_per_word * n_words)
        | (
            _count(lines, REPEATED_PUNCTUATION_PATTERN)
            > rules.max_piled_marks_per_word * n_words
        )
    )


def _is_navigation(
    rules: QualityRules, lines: pa.Array, n_words: np.ndarray
) -> np.ndarray:
    n_separators = _count(lines, MENU_SEPARATOR_PATTERN)
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.max_words_per_menu_entry * (n_separators + 1)
    )
    return is_menu | _contains_pattern(
        lines,
        rf"^[^\pL\pN]*{_build_phrase_pattern(rules.navigation_phrases)}[^\pL\pN]*$",
    )


def _is_duplicate_line(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(words: TokenizedTexts, width: int = 3) -> np.ndarray:
    starts, hashes = words.windows(width)
    keys = hashes + mix64(words.owners[starts])
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return sums_between(
        words.covered(repeat_starts, repeat_starts + width), words.bounds
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    never_match = r"[^\s\S]"
    return (
        "(?i:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or never_match) + ")"
    )


def _contains_pattern(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy()
