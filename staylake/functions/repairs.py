"""Normalization of source values that arrive in a non-standard but unambiguous format.

Each function rewrites a string into a format that ``parsing`` accepts and leaves valid input unchanged.
Ambiguous values, such as ``1,205`` or a two-digit year, are not repaired.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, when
from pyspark.sql.types import DataType, DateType, DoubleType, FloatType, IntegralType

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_CURRENCY_PREFIX_PATTERN = r"\A *R\$"
_DECIMAL_COMMA_PATTERN = (
    r"\A *[+-]?(?:[0-9]++|[0-9]{1,3}(?:\.[0-9]{3})++),[0-9]{1,2} *\z"
)
_TIME_SUFFIX_PATTERN = r"[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?\z"
_ISO_DATE_PATTERN = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_SINGLE_DIGIT_PATTERN = r"(?<![0-9])[0-9]/"


def repair_integer(text: Column) -> Column:
    """Convert full-width digits to ASCII digits."""
    return translate(text, _FULL_WIDTH_DIGITS, "0123456789")


def repair_amount(text: Column) -> Column:
    """Normalize amounts such as ``R$ 120.50``, ``120,50`` and ``1.205,50`` to plain decimal notation."""
    amount_text = regexp_replace(text, _CURRENCY_PREFIX_PATTERN, "")
    return when(
        amount_text.rlike(_DECIMAL_COMMA_PATTERN), translate(amount_text, ",.", ".")
    ).otherwise(amount_text)


def repair_date(text: Column) -> Column:
    """Normalize ``9/6/2021`` and ``2021-09-06`` to ``09/06/2021``, stripping outer spaces and any time suffix."""
    date_text = regexp_replace(trim(text), _TIME_SUFFIX_PATTERN, "")
    return regexp_replace(
        regexp_replace(date_text, _ISO_DATE_PATTERN, "$2/$3/$1"),
        _SINGLE_DIGIT_PATTERN,
        "0$0",
    )


def repair_as(text: Column, data_type: DataType) -> Column:
    """Apply the repair for ``data_type``. String columns, such as names and places, are never changed."""
    match data_type:
        case IntegralType():
            return repair_integer(text)
        case FloatType() | DoubleType():
            return repair_amount(text)
        case DateType():
            return repair_date(text)
    return text
