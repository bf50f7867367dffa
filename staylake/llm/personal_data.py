"""Column expressions to detect and redact PII: email addresses, IP addresses, card and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    exists,
    forall,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from staylake.llm.expressions import bind_once, running, substrings


@dataclass(frozen=True)
class EntityType:
    """An entity type, whose spans are the leftmost, non-overlapping regex matches that pass validation.

    ``identity`` normalizes different spellings of an entity to one value. ``clue`` is a cheap
    prefilter regex: a text that does not match it cannot contain the entity.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower
    clue: str = ""


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_valid_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = transform(split(reverse(_digits(match)), ""), luhn_value)
    checksum = aggregate(values, lit(0), lambda total, value: total + value)
    return when(length(_digits(match)).between(14, 19), checksum % 10 == 0).otherwise(
        False
    )


def _is_valid_phone_number(match: Column) -> Column:
    return length(_digits(match)).between(10, 15)


# Matches are anchored to the start of a run or the end of the previous match, and quantifiers are
# possessive. The results are the same, but long runs avoid quadratic backtracking and stack overflows.
PII_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ip_address,
        clue="[0-9]",
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_valid_card_number,
        _digits,
        clue="[0-9]",
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_valid_phone_number,
        _digits,
        clue="[0-9]",
    ),
)


def has_span(text: Column, entity_types: Sequence[EntityType]) -> Column:
    """Return whether ``text``, which must not be null, contains any valid match."""
    checks_by_prefilter: dict[str, list[Column]] = {}
    for entity_type in entity_types:
        matches = regexp_extract_all(text, lit(entity_type.pattern), 0)
        checks_by_prefilter.setdefault(entity_type.clue, []).append(
            exists(matches, entity_type.is_valid)
        )
    return reduce(
        or_,
        [
            text.rlike(prefilter) & reduce(or_, checks)
            for prefilter, checks in checks_by_prefilter.items()
        ],
    )


def find_spans(text: Column, entity_types: Sequence[EntityType]) -> Column:
    """Return the ``start, rank, end, kind, value`` spans in ``text``, sorted by start, then ``entity_types`` order.

    Offsets are in code points, ``end`` is exclusive, and ``value`` is the normalized match.
    """
    return sort_array(
        concat(
            *(
                _find_entity_spans(text, entity_type, rank)
                for rank, entity_type in enumerate(entity_types)
            )
        )
    )


def running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each of the sorted ``spans``, followed by the overall maximum."""
    return running(array_prepend(spans["end"], 0), greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with its ``replacement``, merging overlapping spans."""

    def gap_span(prev_end: Column, start: Column) -> Column:
        return struct(prev_end.alias("start"), greatest(prev_end, start).alias("end"))

    def rewrite(max_ends: Column) -> Column:
        gaps = substrings(
            text,
            zip_with(max_ends, array_append(spans["start"], length(text)), gap_span),
        )
        replacements = transform(
            spans,
            lambda span, i: when(
                span["start"] >= get(max_ends, i), span["replacement"]
            ),
        )
        return array_join(
            zip_with(
                gaps,
                replacements,
                lambda gap, replacement: concat_ws("", gap, replacement),
            ),
            "",
        )

    return bind_once(running_max_end(spans), rewrite)


def _find_entity_spans(text: Column, entity_type: EntityType, rank: int) -> Column:
    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "rank": lit(rank),
            "end": end,
            "kind": lit(entity_type.name),
            "value": entity_type.identity(match),
        }
        return when(
            entity_type.is_valid(match),
            struct(*(field.alias(name) for name, field in fields.items())),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, entity_type.pattern), 1, size(matches))
        ends = running(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(
            size(matches) > 0, array_compact(zip_with(matches, ends, build_span))
        )

    matches = when(
        text.rlike(entity_type.clue),
        regexp_extract_all(text, lit(entity_type.pattern), 0),
    )
    return coalesce(bind_once(matches, locate_matches), array())
