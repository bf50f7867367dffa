"""Fixed-size, mergeable sketches for distinct guest counts and frequent items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    struct,
    when,
)

from staylake.functions.dates import month_start
from staylake.operators.bookings import filter_not_null

SKETCH_KEY = ["place", "booking_date"]

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def guest_sketches(bookings: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of guests per place, day and load."""
    return (
        filter_not_null(bookings, "user_code", "booking_date")
        .groupBy(*SKETCH_KEY, "load_no")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("user_code", SKETCH_BITS).alias("sketch"),
        )
    )


def merge_guest_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge sketches by ``group_cols``. A guest present in multiple sketches is counted once."""
    return sketches.groupBy(*group_cols).agg(
        F.max("load_no").alias("load_no"),
        F.sum("row_count").alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    )


def estimate_monthly_guests(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per place and month using only the daily sketches."""
    daily_df = sketches.withColumn("month_start", month_start("booking_date"))
    monthly_df = merge_guest_sketches(daily_df, "place", "month_start")
    guest_estimate = least(hll_sketch_estimate("sketch"), "row_count")
    return monthly_df.withColumn("guests", guest_estimate).drop("load_no", "sketch")


def estimate_frequent_items(
    weighted_df: DataFrame, column: str, num_counters: int
) -> DataFrame:
    """Build a Misra-Gries summary of at most ``num_counters`` values from rows with a ``weight``.

    Weights are never overestimated, and are underestimated by at most ``1 / (num_counters + 1)`` of
    the total. The bound still holds when a summary is merged with additional rows (Agarwal et al.,
    "Mergeable Summaries", 2012).
    """
    top_items_df = (
        weighted_df.groupBy(column)
        .agg(F.sum("weight").alias("weight"))
        .orderBy(desc("weight"), column)
        .limit(num_counters + 1)
    )
    decrement = when(count("*") > num_counters, F.min("weight")).otherwise(0)
    return (
        top_items_df.agg(
            collect_list(struct(column, "weight")).alias("kept"),
            decrement.alias("toll"),
        )
        .select(inline("kept"), "toll")
        .select(column, (col("weight") - col("toll")).alias("weight"))
        .filter(col("weight") > 0)
    )
