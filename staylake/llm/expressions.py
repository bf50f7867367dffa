"""Column expressions that process long strings and arrays in near-linear time."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
    when,
)

from staylake.names import unique_column_name

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def text_or_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df`` as columns, overwriting any with the same names.

    The struct is wrapped in ``explode`` as an optimization barrier. Otherwise Spark would recompute
    it for every filter on one of its fields.
    """
    temp_column = unique_column_name(df, "_result")
    exploded_df = df.withColumn(temp_column, explode(F.array(struct_col)))
    field_names = exploded_df.schema[temp_column].dataType.names
    return exploded_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(F.array(value), lambda x: func(x))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the running totals of an array, using a Hillis-Steele scan that doubles its stride each step."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda x, i: when(
                i >= stride, combine(get(totals, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_step = floor(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return bind_once(values, scan)


def substrings(text: Column, spans: Column) -> Column:
    """Return the substring of ``text`` for each span. ``start`` and exclusive ``end`` are code point offsets.

    Slicing UTF-8 rescans the text from the beginning for every span; fixed-width UTF-32 avoids that.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return bind_once(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
    )
