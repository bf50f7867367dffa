"""Data quality checks for raw fields, the bookings table and downstream stages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lag,
    lit,
    struct,
    when,
)

from staylake.functions.dates import day_key
from staylake.functions.instants import utc_date
from staylake.functions.money import is_finite, sum_or_zero
from staylake.functions.parsing import empty_as_null
from staylake.functions.repairs import repair_as
from staylake.functions.text import exceeds_max_length, concat_flag_names
from staylake.operators.bookings import (
    parse_bookings,
    parse_booking_field,
    filter_not_null,
)
from staylake.schemas import BOOKING_COLUMNS, BOOKING_SCHEMA, RAW_COLUMNS

_PARSED_COLUMNS = [name for name in RAW_COLUMNS if name not in ("hotel_name", "place")]


def validate_raw_rows(raw_df: DataFrame, repair: bool = False) -> DataFrame:
    """Classify raw rows as valid or rejected, parsing each field once.

    Valid rows are returned in the ``booking`` struct. Invalid rows are returned in the ``rejected``
    struct, with their original values and the names of the invalid fields in ``failed_columns``.
    With ``repair``, values in unambiguous alternative formats are also parsed, and the affected
    fields are listed in the booking's ``repaired_columns``.
    """
    fields_df = raw_df.withColumn("raw", struct(raw_df.columns))
    booking = struct(BOOKING_COLUMNS)
    if repair:
        fields_df = fields_df.withColumns(
            {n: repair_as(col(n), BOOKING_SCHEMA[n].dataType) for n in RAW_COLUMNS}
        )
        booking = booking.withField("repaired_columns", empty_as_null(col("changed")))
    changed_columns = concat_flag_names(
        {name: col(name) != col("raw")[name] for name in _PARSED_COLUMNS}
    )
    parsed_df = parse_bookings(
        fields_df.withColumn("changed", changed_columns), keep=["raw", "changed"]
    )
    failure_conditions = {name: col(name).isNull() for name in RAW_COLUMNS}
    failure_conditions["hotel_name"] |= exceeds_max_length("hotel_name")
    is_valid = col("failed") == ""
    return parsed_df.withColumn("failed", concat_flag_names(failure_conditions)).select(
        when(is_valid, booking).alias("booking"),
        when(~is_valid, col("raw").withField("failed_columns", col("failed"))).alias(
            "rejected"
        ),
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count missing, unparseable and parseable values per numeric or date column in a single pass."""
    parsed_df = raw_df.withColumns(
        {f"{name}_value": parse_booking_field(name) for name in _PARSED_COLUMNS}
    )
    parsed_df = parsed_df.withColumn(
        "booking_date_value", day_key("booking_date_value")
    )
    profiles = []
    for name in _PARSED_COLUMNS:
        non_empty_count = count(empty_as_null(col(name)))
        value = col(f"{name}_value")
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                (count("*") - non_empty_count).alias("missing"),
                (non_empty_count - count(value)).alias("unreadable"),
                count(value).alias("readable"),
                F.min(value).cast("double").alias("min_value"),
                F.max(value).cast("double").alias("max_value"),
            )
        )
    return parsed_df.agg(array(profiles).alias("profiles")).select(inline("profiles"))


def find_date_gaps(bookings: DataFrame, places: DataFrame) -> DataFrame:
    """Return the date ranges with no bookings between each known place's first and last booking date."""
    dates_df = (
        filter_not_null(bookings, "booking_date")
        .select("place", "booking_date")
        .distinct()
    )
    previous_date = lag("booking_date").over(
        Window.partitionBy("place").orderBy("booking_date")
    )
    gaps_df = dates_df.select(
        "place",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("booking_date", 1).alias("gap_end"),
        (datediff("booking_date", previous_date) - 1).alias("missing_days"),
    )
    return gaps_df.filter(col("missing_days") > 0).join(places, "place", "left_semi")


def summarize_arrival_lags(bookings: DataFrame) -> DataFrame:
    """Aggregate row count, affected partitions and revenue per load and arrival lag bucket.

    The lag is the number of days from the booking date to the UTC date the record was received.
    """
    lag_days = datediff(utc_date("received_at"), "booking_date")
    lag_bucket = (
        when(lag_days.isNull(), "unknown")
        .when(lag_days < 0, "early")
        .when(lag_days <= 1, "0-1")
        .when(lag_days <= 7, "2-7")
        .when(lag_days <= 30, "8-30")
        .otherwise("31+")
    )
    return bookings.groupBy("load_no", lag_bucket.alias("lag_band")).agg(
        count("*").alias("row_count"),
        count_distinct("day_key").alias("days_touched"),
        F.sum("total").alias("total"),
    )


def find_total_mismatches(bookings: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return bookings whose total differs from price times nights, with the likely cause."""
    nights = col("staying_days")
    price = col("price")
    total = col("total")
    expected_total = price.cast("double") * nights
    difference = total - expected_total
    finding = (
        when(nights < 1, "bad_nights")
        .when(total < 0, "refund")
        .when(difference < 0, "under")
        .otherwise("over")
    )
    mismatches_df = bookings.filter(
        is_finite(price) & is_finite(total) & (F.abs(difference) > tolerance)
    )
    return mismatches_df.select(
        *[
            "travel_code",
            "hotel_name",
            "booking_date",
            "staying_days",
            "price",
            "total",
        ],
        expected_total.alias("expected_total"),
        difference.alias("difference"),
        finding.alias("finding"),
    )


def reconcile(
    source: DataFrame, filtered: DataFrame, revenue: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Check, for each day, whether the filtered and revenue tables are in sync with ``source``."""

    def tag_stage(df: DataFrame, stage_name: str) -> DataFrame:
        return df.select("day_key", "total", lit(stage_name).alias("stage"))

    is_source = col("stage") == "source"
    total = col("total")
    daily_df = (
        tag_stage(source, "source")
        .unionByName(tag_stage(filtered, "filtered"))
        .unionByName(tag_stage(revenue, "revenue"))
        .groupBy("day_key")
        .agg(
            count_if(is_source).alias("source_rows"),
            count_if(col("stage") == "filtered").alias("filtered_rows"),
            sum_or_zero(when(is_source, total)).alias("source_total"),
            sum_or_zero(when(col("stage") == "revenue", total)).alias("revenue_total"),
        )
    )
    status = (
        when(col("source_rows") != col("filtered_rows"), "filter_behind")
        # Check equality first: matching infinities and NaNs compare equal, but their difference is NaN.
        .when(col("source_total") == col("revenue_total"), "ok")
        .when(
            F.abs(col("source_total") - col("revenue_total")) > tolerance,
            "revenue_behind",
        )
        .otherwise("ok")
    )
    return daily_df.filter(col("source_rows") > 0).withColumn("status", status)
