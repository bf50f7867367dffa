"""Parse, format, filter and preview bookings."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, struct
from pyspark.sql.types import DataType

from staylake.functions.dates import day_key
from staylake.functions.instants import format_date
from staylake.functions.money import format_amount
from staylake.functions.parsing import parse_as
from staylake.functions.text import truncate_text
from staylake.schemas import (
    BOOKING_COLUMNS,
    BOOKING_SCHEMA,
    CSV_DATE_PATTERN,
    MAX_NIGHTS,
    RAW_COLUMNS,
    SERVED_PLACES,
)

PREVIEW_ROWS = 10
PREVIEW_WIDTH = 20


def parse_columns(
    df: DataFrame, columns: Mapping[str, tuple[str, DataType]], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns per the ``{name: (source column, type)}`` mapping, passing ``keep`` through.

    Unparseable values become null; no rows are dropped.
    """
    parsed_cols = [
        parse_as(col(source), dtype).alias(name)
        for name, (source, dtype) in columns.items()
    ]
    return df.select(*parsed_cols, *keep)


def parse_booking_field(name: str) -> Column:
    """Parse a raw booking field to its type in the booking schema."""
    return parse_as(col(name), BOOKING_SCHEMA[name].dataType)


def parse_bookings(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw string fields into bookings and add the ``day_key`` partition column."""
    columns = {name: (name, BOOKING_SCHEMA[name].dataType) for name in RAW_COLUMNS}
    parsed_df = parse_columns(raw_df, columns, keep).withColumn(
        "day_key", day_key("booking_date")
    )
    return parsed_df.select(*BOOKING_COLUMNS, *keep)


def with_load_metadata(
    bookings: DataFrame, load_no: int, received_at: Column
) -> DataFrame:
    """Add the ``load_no`` and ``received_at`` columns used by rollbacks and late-arrival jobs."""
    return bookings.withColumns({"load_no": lit(load_no), "received_at": received_at})


def format_bookings(bookings: DataFrame) -> DataFrame:
    """Format bookings as the string fields :func:`parse_bookings` reads, with amounts rounded to cents."""
    formatted_cols = {
        "price": format_amount(col("price")),
        "total": format_amount(col("total")),
        "booking_date": format_date(col("booking_date"), CSV_DATE_PATTERN),
    }
    return bookings.select(
        [
            formatted_cols.get(name, col(name).cast("string")).alias(name)
            for name in RAW_COLUMNS
        ]
    )


def after_day(df: DataFrame, day: int) -> DataFrame:
    """Return rows whose ``day_key`` is strictly greater than ``day``. Other partitions are pruned."""
    return df.filter(col("day_key") > day)


def filter_by_places(df: DataFrame, places: Iterable[str] = SERVED_PLACES) -> DataFrame:
    """Return rows for the given places. Case, accents and whitespace must match exactly."""
    return df.filter(col("place").isin(*places))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that support predicate pushdown."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def filter_valid_stays(bookings: DataFrame) -> DataFrame:
    """Return bookings for stays of at least one night and at most a year."""
    return bookings.filter(col("staying_days").between(1, MAX_NIGHTS))


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, max_width: int = PREVIEW_WIDTH
) -> DataFrame:
    """Return a deterministic preview, ordered by all columns (nulls last) with long strings truncated.

    Each task keeps only its own top rows, which avoids a full sort.
    """
    top_rows = df.orderBy([asc_nulls_last(name) for name in df.columns]).limit(num_rows)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return top_rows.withColumns(
        {name: truncate_text(col(name), max_width) for name in string_cols}
    )


def deduplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Deduplicate identical bookings, keeping the earliest arrival and counting occurrences in ``copies``."""
    first_arrival = F.min(struct("received_at", "load_no"))
    return bookings.groupBy(BOOKING_COLUMNS).agg(
        first_arrival["load_no"].alias("load_no"),
        first_arrival["received_at"].alias("received_at"),
        count("*").alias("copies"),
    )
