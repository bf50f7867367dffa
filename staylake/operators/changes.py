"""Process corrections, cancellations, rebookings and erasure requests.

Changes are delivered at least once and in any order; results are unaffected by duplicates or ordering.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
)

from staylake.functions.dates import day_key
from staylake.functions.instants import epoch_millis
from staylake.operators.bookings import filter_not_null
from staylake.operators.graphs import find_roots
from staylake.schemas import BOOKING_COLUMNS, RAW_COLUMNS

UPSERT = "upsert"
DELETE = "delete"
FORGET = "forget"

SUPERSEDED = "superseded"

CODE_BUCKET = "code_bucket"
CODE_BUCKETS = 32

# Codes increase over time and recent bookings change most, so this many consecutive codes share a bucket.
_CODE_RANGE_SIZE = 1024


def with_code_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add ``code_bucket``, the partition column for tables that are looked up by travel code."""
    code_range = call_function("div", col("travel_code"), lit(_CODE_RANGE_SIZE))
    return df.withColumn(CODE_BUCKET, pmod(F.hash(code_range), num_buckets))


def filter_by_change_type(changes: DataFrame, *change_types: str) -> DataFrame:
    """Return changes of the given types. Matching is exact; any other spelling is an unknown type."""
    return changes.filter(col("change_type").isin(*change_types))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the most recently sent upsert or delete for each travel code.

    Changes without a timestamp sort first, and ties go to the highest change ID. The result
    is itself a set of changes, so it can be combined with further changes.
    """
    payload_cols = [name for name in RAW_COLUMNS if name != "travel_code"]
    change = struct("change_id", "change_type", "sent_epoch", *payload_cols)
    return (
        filter_not_null(filter_by_change_type(changes, UPSERT, DELETE), "travel_code")
        .groupBy("travel_code")
        .agg(max_by(change, _change_sort_key()).alias("change"))
        .select("travel_code", "change.*")
    )


def find_conflicting_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``existing`` changes for the codes in ``incoming``, flagging whether each is ``superseded``.

    Both inputs come from :func:`get_latest_changes`. A redelivery of the same change ID supersedes nothing.
    """
    incoming_keys = incoming.select(
        "travel_code", _change_sort_key().alias("challenger")
    )
    is_redelivery = coalesce(
        col("challenger.change_id") == col("change_id"), lit(False)
    )
    is_superseded = (col("challenger") > _change_sort_key()) & ~is_redelivery
    return (
        existing.join(incoming_keys, "travel_code")
        .withColumn(SUPERSEDED, is_superseded)
        .drop("challenger")
    )


def _change_sort_key() -> Column:
    return struct(epoch_millis(col("sent_epoch")), "change_id")


def get_upserted_bookings(changes: DataFrame) -> DataFrame:
    """Extract the booking records from the upserts in ``changes``."""
    upserts = filter_by_change_type(changes, UPSERT).withColumn(
        "day_key", day_key("booking_date")
    )
    return upserts.select(BOOKING_COLUMNS)


def get_forgotten_guests(changes: DataFrame) -> DataFrame:
    """Return the distinct user codes of guests who requested erasure."""
    return (
        filter_not_null(filter_by_change_type(changes, FORGET), "user_code")
        .select("user_code")
        .distinct()
    )


def get_cancelled_codes(changes: DataFrame) -> DataFrame:
    """Return the distinct travel codes that were ever cancelled, regardless of later changes."""
    return (
        filter_not_null(filter_by_change_type(changes, DELETE), "travel_code")
        .select("travel_code")
        .distinct()
    )


def find_rebooking_roots(changes: DataFrame) -> DataFrame:
    """Return each rebooking's original booking and hop count; both are null if the chain has a cycle."""
    edges = (
        filter_not_null(
            filter_by_change_type(changes, UPSERT), "travel_code", "replaces_code"
        )
        .groupBy(col("travel_code").alias("node"))
        .agg(max_by("replaces_code", "change_id").alias("parent"))
    )
    return find_roots(edges).select(
        col("node").alias("travel_code"),
        col("root").alias("root_code"),
        "hops",
        col("root").isNull().alias("in_loop"),
    )
