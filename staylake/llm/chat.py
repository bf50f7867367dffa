r"""Render conversations as training text, with round-trip validation against the source turns.

In the grammar below, a backslash escapes a following ``\``, ``#``, ``<`` or ``:``::

    conversation = turn*
    turn         = "### " role ": " text "</turn>" line-break

Roles and texts cannot contain an unescaped ``###`` or ``</turn>``, and roles cannot contain an
unescaped colon. The module uses only native DataFrame expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from staylake.llm.expressions import (
    bind_once,
    running,
    substrings,
    text_or_empty,
    with_struct_fields,
)

OPENING, AFTER_ROLE, CLOSING = "### ", ": ", "</turn>\n"

_CONTROL_PATTERN = r"#(?=##)|<(?=/turn>)"
_ESCAPED_PATTERN = r"\\[\\#<:]"
# All quantifiers are possessive, so the regex never backtracks or overflows the stack on long texts.
_ROLE_PATTERN = rf"(?:[^\\#<:]++|{_ESCAPED_PATTERN}|(?!{_CONTROL_PATTERN})[\\#<])*+"
_TEXT_PATTERN = rf"(?:[^\\#<]++|{_ESCAPED_PATTERN}|(?!{_CONTROL_PATTERN})[\\#<])*+"
_TURN_PATTERN = rf"\G{OPENING}({_ROLE_PATTERN}){AFTER_ROLE}({_TEXT_PATTERN}){CLOSING}"

# (role, text) patterns to escape, ordered from no escaping to full escaping, which always round-trips.
_ESCAPE_LEVELS = (
    (None, None),
    (rf"{_CONTROL_PATTERN}|:", _CONTROL_PATTERN),
    (rf"{_CONTROL_PATTERN}|[:\\]", rf"{_CONTROL_PATTERN}|\\"),
)


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as ``conv_id, part, text, loss_spans, n_escaped``.

    Each turn is first rendered unescaped, parsed back and compared with its source. On a mismatch,
    its control sequences are escaped and, if that is not enough, its backslashes too; ``n_escaped``
    counts these turns. The assembled text is parsed again, and the job fails if the turns differ.
    ``loss_spans`` are the code point ranges of the messages from ``trained_roles``.

    Long conversations are split to limit row size: ``part`` is the turn number floor-divided by
    ``turns_per_part``, and concatenating the parts in order gives the full conversation. Turns with
    a null number come last, in a null part. Ties are broken by role and text, and duplicate rows are
    kept. A null role or text is treated as empty, rows with a null ``conv_id`` form a single
    conversation, and other columns are ignored.
    """
    turn = col("turn")
    source_turn = struct(
        turn, text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    parts_df = turns.groupBy("conv_id", floor(turn / turns_per_part).alias("part")).agg(
        sort_array(collect_list(source_turn)).alias("source")
    )
    parts_df = with_struct_fields(
        parts_df, struct(transform("source", _escape_for_round_trip).alias("escaped"))
    )
    text = bind_once(
        array_join(transform("escaped", _render_turn), ""), _validate_round_trip
    )
    return parts_df.select(
        "conv_id",
        "part",
        text.alias("text"),
        _compute_loss_spans(col("escaped"), trained_roles).alias("loss_spans"),
        size(F.filter("escaped", lambda escaped_turn: escaped_turn["level"] > 0)).alias(
            "n_escaped"
        ),
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of ``role, text`` structs, stopping at the first syntax error."""
    roles, texts = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, content: _turn_struct(_unescape(role), _unescape(content)),
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped substring of the rendered text for each loss span."""
    return transform(substrings(text, loss_spans), _unescape)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _render_turn(turn: Column) -> Column:
    return concat(
        lit(OPENING), turn["role"], lit(AFTER_ROLE), turn["text"], lit(CLOSING)
    )


def _escape(value: Column, pattern: str | None) -> Column:
    return regexp_replace(value, pattern, r"\\$0") if pattern else value


def _unescape(value: Column) -> Column:
    return regexp_replace(value, r"\\([\\#<:])", "$1")


def _escape_for_round_trip(turn: Column) -> Column:
    expected = array(_turn_struct(turn["role"], turn["text"]))

    def try_escape(
        level: int, role_pattern: str | None, text_pattern: str | None
    ) -> Column:
        escaped = _turn_struct(
            _escape(turn["role"], role_pattern), _escape(turn["text"], text_pattern)
        )
        return bind_once(
            escaped.withField("level", lit(level)),
            lambda candidate: when(
                parse_turns(_render_turn(candidate)) == expected, candidate
            ),
        )

    return coalesce(
        *(try_escape(level, *patterns) for level, patterns in enumerate(_ESCAPE_LEVELS))
    )


def _validate_round_trip(text: Column) -> Column:
    expected = transform(
        "source", lambda turn: _turn_struct(turn["role"], turn["text"])
    )
    error = raise_error(
        format_string("conversation %s does not parse back into its turns", "conv_id")
    )
    return when(parse_turns(text) == expected, text).otherwise(error)


def _compute_loss_spans(escaped_turns: Column, trained_roles: Sequence[str]) -> Column:
    def to_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(CLOSING)
        content_span = struct(
            (end - length(turn["text"])).alias("start"), end.alias("end")
        )
        return when(_unescape(turn["role"]).isin(list(trained_roles)), content_span)

    turn_ends = running(
        transform(escaped_turns, lambda turn: length(_render_turn(turn)))
    )
    return array_compact(zip_with(escaped_turns, turn_ends, to_loss_span))
