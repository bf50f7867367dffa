"""Reconcile booking tables, find conflicting rows per travel code, and detect drift between loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from staylake.functions.instants import utc_date
from staylake.functions.text import exceeds_max_length, concat_flag_names
from staylake.operators.bookings import filter_not_null
from staylake.operators.joins import lookup_join
from staylake.schemas import MAX_NIGHTS, RAW_COLUMNS
from staylake.scratch import materialize

LATE_AFTER_DAYS = 7

# Hashes below this bound can be summed over trillions of rows without overflowing 64 bits.
_COLUMN_HASH_RANGE = 2**20


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns`` that, unlike Spark's built-in hash, is sensitive to null position."""
    return xxhash64(*columns, *map(isnull, columns))


def compare_days(
    source: DataFrame, target: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Report per ``day_key`` whether two tables match, including duplicate counts, and which columns differ.

    Hashes are added for one table and subtracted for the other, so no sort or join is needed and
    each task shuffles one row per day. ``differing_columns`` compares each column independently,
    so it is empty if values have only moved between rows.
    """
    sign = col("sign")
    combined = source.select("day_key", *columns, lit(1).alias("sign")).union(
        target.select("day_key", *columns, lit(-1))
    )
    checksum_diffs = {
        name: F.sum(sign * pmod(xxhash64(name), _COLUMN_HASH_RANGE)) for name in columns
    }
    return combined.groupBy("day_key").agg(
        count_if(sign > 0).alias("source_rows"),
        count_if(sign < 0).alias("copy_rows"),
        (F.sum(sign * row_hash(columns).cast("decimal(19,0)")) == 0).alias("identical"),
        concat_flag_names(
            {name: diff != 0 for name, diff in checksum_diffs.items()}
        ).alias("differing_columns"),
    )


def find_conflicting_codes(bookings: DataFrame) -> DataFrame:
    """Return travel codes shared by non-identical bookings, along with the columns that differ.

    Most codes have no conflict, so a first pass filters them out by shuffling only a hash per row.
    """
    payload_cols = [name for name in RAW_COLUMNS if name != "travel_code"]
    conflicting_codes = (
        filter_not_null(bookings, "travel_code")
        .select("travel_code", row_hash(payload_cols).alias("digest"))
        .groupBy("travel_code")
        .agg((F.min("digest") != F.max("digest")).alias("varies"))
        .filter("varies")
        .select("travel_code")
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    return (
        lookup_join(
            bookings, materialize(conflicting_codes), ["travel_code"], "left_semi"
        )
        .groupBy("travel_code")
        .agg(
            count("*").alias("row_count"),
            concat_flag_names(
                {name: has_conflict(name) for name in payload_cols}
            ).alias("differing_columns"),
        )
    )


def detect_load_drift(
    bookings: DataFrame, rate_factor: float = 2, num_stddevs: float = 4
) -> DataFrame:
    """Compare each load's failure rate per data quality check with the rate across all earlier loads.

    A load has ``drifted`` if its failures exceed ``rate_factor`` times the expected count by more than
    ``num_stddevs`` standard deviations. This keeps a few bad rows in a small load from raising an alert.
    """
    checks = {
        "missing_value": greatest(*map(isnull, RAW_COLUMNS)),
        "overlong_name": exceeds_max_length("hotel_name"),
        "impossible_nights": ~col("staying_days").between(1, MAX_NIGHTS),
        "total_not_positive": col("total") <= 0,
        "late_arrival": datediff(utc_date("received_at"), "booking_date")
        > LATE_AFTER_DAYS,
    }
    failure_counts = (
        bookings.groupBy("load_no")
        .agg(
            count("*").alias("row_count"),
            *[count_if(failed).alias(name) for name, failed in checks.items()]
        )
        .unpivot(["load_no", "row_count"], list(checks), "flaw", "flawed_rows")
    )
    prior_loads = (
        Window.partitionBy("flaw")
        .orderBy("load_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = col("earlier_share") * col("row_count")
    exceeds_threshold = col(
        "flawed_rows"
    ) > rate_factor * expected + num_stddevs * sqrt(expected + 1)
    return (
        failure_counts.withColumn("share", col("flawed_rows") / col("row_count"))
        .withColumn(
            "earlier_share",
            F.sum("flawed_rows").over(prior_loads)
            / F.sum("row_count").over(prior_loads),
        )
        .withColumn("drifted", coalesce(exceeds_threshold, lit(False)))
    )
