"""String expressions for display formatting, name normalization and CSV field parsing."""

import re
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    substring,
    transform,
    translate,
    trim,
    url_decode,
    when,
)

from staylake.functions.parsing import empty_as_null
from staylake.schemas import MAX_NAME_LENGTH

_ELLIPSIS = "..."
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACES = " \N{NO-BREAK SPACE}"

# Non-ASCII Latin-1 letters and their unaccented equivalents.
_ACCENTED = "".join(map(chr, range(0xC0, 0x100)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def truncate_text(text: Column, width: int) -> Column:
    """Limit text to ``width`` code points, ending with an ellipsis if it was truncated."""
    truncated = concat(substring(text, 1, width - len(_ELLIPSIS)), lit(_ELLIPSIS))
    return when(length(text) > width, truncated).otherwise(text)


def exceeds_max_length(name: Column | str) -> Column:
    """Check whether a name exceeds the serving database's length limit. Never null."""
    return coalesce(length(name) > MAX_NAME_LENGTH, lit(False))


def plain_form(name: Column | str) -> Column:
    """Normalize a name by lowercasing ASCII letters and removing spaces. Accents are preserved."""
    unicode_normalized = translate(name, _UPPER_CASE + _SPACES, _UPPER_CASE.lower())
    # Fast path: translate is slow, and most names are pure ASCII and do not need it.
    ascii_normalized = replace(lower(name), lit(" "), lit(""))
    return when(octet_length(name) == length(name), ascii_normalized).otherwise(
        unicode_normalized
    )


def normalize_unaccented(name: Column | str) -> Column:
    """Strip accents from a name, then normalize it with :func:`plain_form`."""
    return plain_form(translate(name, _ACCENTED, _UNACCENTED))


def concat_flag_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none are true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def safe_folder_name(label: Column) -> Column:
    """Build a directory name valid on any storage from an ASCII slug and a hash of the original label."""
    slug = substring(lower(regexp_replace(label, "[^A-Za-z0-9]+", "-")), 1, 60)
    return concat(slug, lit("-"), substring(sha2(label, 256), 1, 16))


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded file name or URI as reported by Spark."""
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def split_record(line: Column, separator: str = ",") -> Column:
    """Split a CSV record into a variable-length array of fields, preserving their quotes."""
    escaped_sep = re.escape(separator)
    field_regex = rf'{escaped_sep}((?:"[^"]*+")*+[^{escaped_sep}]*+)'
    quote_aware_fields = regexp_extract_all(
        concat(lit(separator), line), lit(field_regex), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, escaped_sep)
    )


def unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes. Empty values become null."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return empty_as_null(when(is_quoted, unescaped).otherwise(field))


def header_names(line: Column, separator: str = ",") -> Column:
    """Parse the column names from a CSV header line."""
    return transform(split_record(line, separator), unquote)
