"""Parsers from strings to numbers and dates. Malformed values become null instead of raising errors.

Each value is validated against a regex first. Spark's casts alone would accept ``NaN``, ``1f`` or
hexadecimal floats, and would incur the cost of an exception for every malformed value.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nullif, substring_index, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

from staylake.functions.money import is_finite
from staylake.schemas import CSV_DATE_PATTERN

_DECIMAL_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]*+)? *+\z"
_FRACTION_ONLY_PATTERN = r"\A *+[+-]?\.[0-9]++ *+\z"
_FLOAT_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse a signed decimal number, truncating any fraction. Null if it overflows ``data_type``."""
    integer_part = when(text.rlike(_DECIMAL_PATTERN), substring_index(text, ".", 1))
    return integer_part.when(text.rlike(_FRACTION_ONLY_PATTERN), "0").try_cast(
        data_type
    )


def parse_real(text: Column, data_type: DataType | str = "float") -> Column:
    """Parse a signed decimal number with an optional exponent. Null if it overflows ``data_type``."""
    number = text.try_cast(data_type)
    return when(text.rlike(_FLOAT_PATTERN), when(is_finite(number), number))


def parse_date(text: Column, pattern: str = CSV_DATE_PATTERN) -> Column:
    """Parse a valid date that strictly matches ``pattern``: ``yyyy``, ``MM`` and ``dd`` with any separators."""
    fields = ("yyyy", "MM", "dd")
    if any(pattern.count(field) != 1 for field in fields):
        raise ValueError(f"a date pattern needs yyyy, MM and dd once each: {pattern!r}")
    regex = re.escape(pattern).replace("yyyy", "(?!0000)[0-9]{4}")
    regex = re.sub("MM|dd", "[0-9]{2}", regex)
    parts = [text.substr(pattern.index(field) + 1, len(field)) for field in fields]
    return when(text.rlike(rf"\A{regex}\z"), concat_ws("-", *parts).try_cast("date"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` using the parser for ``data_type``."""
    match data_type:
        case IntegralType():
            return parse_integer(text, data_type)
        case FloatType() | DoubleType():
            return parse_real(text, data_type)
        case DateType():
            return parse_date(text)
        case StringType():
            return empty_as_null(text)
    raise TypeError(f"no parser for {data_type.simpleString()}")
