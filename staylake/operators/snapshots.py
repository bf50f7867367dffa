"""Operators for a series of full revenue snapshots: ``update_ms, hotel_name, booking_date, total``.

A snapshot consists of all rows with the same ``update_ms``. Keys (hotel and date) duplicated within
a snapshot by a replay are deduplicated to their maximum total. Snapshots are compared per key, never
as a whole.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    zeroifnull,
)

from staylake.functions.dates import day_key
from staylake.functions.instants import DAY_MS, utc_date
from staylake.functions.text import exceeds_max_length
from staylake.operators.bookings import filter_not_null
from staylake.operators.joins import lookup_join
from staylake.schemas import REVENUE_KEY
from staylake.scratch import materialize
from staylake.sources.scans import create_local_df

SERVING_COLUMNS = ["update_time", "hotel_name", "booking_date", "total"]


def with_update_time(revenue: DataFrame, update_ms: Column | int) -> DataFrame:
    """Add the snapshot's ``update_time`` to revenue rows and select the serving columns."""
    timestamped_df = revenue.withColumn("update_time", timestamp_millis(lit(update_ms)))
    return timestamped_df.select(SERVING_COLUMNS)


def create_empty_snapshot(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the serving schema."""
    return with_update_time(
        create_local_df(
            spark, [], "hotel_name string, booking_date date, total double"
        ),
        0,
    )


def with_update_day(serving_df: DataFrame) -> DataFrame:
    """Add the ``update_day`` partition column, derived from the snapshot's UTC date."""
    return serving_df.withColumn("update_day", day_key(utc_date("update_time")))


def normalize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Ensure ``update_ms`` exists, deriving it for snapshots stored in the serving schema."""
    if "update_ms" in snapshots.columns:
        return snapshots
    return snapshots.withColumn("update_ms", unix_millis("update_time"))


def build_snapshot_timeline(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot with its 1-based ``position``, ``previous_ms`` and ``next_ms``.

    A feed produces hundreds of thousands of snapshots a day, so they are sorted within daily
    partitions. Only the summary rows that link the days (one per day) are sorted globally.
    """
    timestamps_df = snapshots.select("update_ms").distinct()
    timestamps_df = timestamps_df.withColumn("day", floor(col("update_ms") / DAY_MS))
    global_window = Window.orderBy("day")
    day_window = Window.partitionBy("day").orderBy("update_ms")
    day_boundaries_df = (
        timestamps_df.groupBy("day")
        .agg(
            count("*").alias("size"),
            F.min("update_ms").alias("first_ms"),
            F.max("update_ms").alias("last_ms"),
        )
        .select(
            "day",
            (F.sum("size").over(global_window) - col("size")).alias("earlier"),
            lag("last_ms").over(global_window).alias("before_day"),
            lead("first_ms").over(global_window).alias("after_day"),
        )
    )
    return materialize(
        timestamps_df.join(day_boundaries_df, "day").select(
            "update_ms",
            (col("earlier") + row_number().over(day_window)).alias("position"),
            coalesce(lag("update_ms").over(day_window), "before_day").alias(
                "previous_ms"
            ),
            coalesce(lead("update_ms").over(day_window), "after_day").alias("next_ms"),
        )
    )


def _with_adjacent_snapshots(snapshots: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return one row per snapshot and key, with its previous total and presence in adjacent snapshots."""
    deduplicated_df = snapshots.groupBy("update_ms", *REVENUE_KEY).agg(
        F.max("total").alias("total"), count("*").alias("rows")
    )
    key_window = Window.partitionBy(REVENUE_KEY).orderBy("update_ms")
    in_previous_snapshot = (
        lag("position").over(key_window).eqNullSafe(col("position") - 1)
    )
    return lookup_join(
        deduplicated_df, timeline, ["update_ms"], distributed_like=snapshots
    ).withColumns(
        {
            "was_there": in_previous_snapshot,
            "old_total": when(in_previous_snapshot, lag("total").over(key_window)),
            "stays": lead("position").over(key_window).eqNullSafe(col("position") + 1),
        }
    )


def _is_new_or_changed() -> Column:
    return ~col("was_there") | ~col("total").eqNullSafe(col("old_total"))


def change_feed(snapshots: DataFrame) -> DataFrame:
    """Return the rows added, changed or removed in each snapshot relative to the previous one."""

    def build_change_event(
        time_col: str, change_kind: Column, old_total: Column, new_total: Column
    ) -> Column:
        return struct(
            col(time_col).alias("update_ms"),
            *REVENUE_KEY,
            change_kind.alias("change_kind"),
            old_total.alias("old_total"),
            new_total.alias("new_total"),
        )

    total = col("total")
    upsert_kind = when(col("was_there"), "changed").otherwise("added")
    upsert_event = build_change_event("update_ms", upsert_kind, col("old_total"), total)
    delete_event = build_change_event(
        "next_ms", lit("removed"), total, lit(None).cast("double")
    )
    is_removed = ~col("stays") & col("next_ms").isNotNull()
    events = array(
        when(_is_new_or_changed(), upsert_event), when(is_removed, delete_event)
    )
    return (
        _with_adjacent_snapshots(snapshots, build_snapshot_timeline(snapshots))
        .filter(_is_new_or_changed() | is_removed)
        .select(inline(events))
        .filter(col("change_kind").isNotNull())
    )


def validity_intervals(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals: one row per key and run of consecutive snapshots with the same total."""
    history_df = _with_adjacent_snapshots(
        snapshots, build_snapshot_timeline(snapshots)
    ).withColumn("opens", _is_new_or_changed())
    # Keep only boundary rows: those that start an interval or whose key is absent from the next
    # snapshot. An interval ends at the next boundary.
    boundaries_df = history_df.filter(col("opens") | ~col("stays"))
    current_snapshot = struct(
        col("update_ms").alias("ms"), col("position").alias("position")
    )
    next_snapshot = struct(
        col("next_ms").alias("ms"), (col("position") + 1).alias("position")
    )
    next_boundary = lead(
        when(col("opens"), current_snapshot).otherwise(next_snapshot)
    ).over(Window.partitionBy(REVENUE_KEY).orderBy("update_ms"))
    return (
        boundaries_df.withColumn(
            "end", when(col("stays"), next_boundary).otherwise(next_snapshot)
        )
        .filter("opens")
        .select(
            *REVENUE_KEY,
            col("update_ms").alias("valid_from_ms"),
            col("end.ms").alias("valid_to_ms"),
            "total",
            (col("end.position") - col("position")).alias("snapshots"),
        )
    )


def compute_snapshot_health(snapshots: DataFrame) -> DataFrame:
    """Report each snapshot's time since the previous one, duplicates, dropped keys and overlong names."""
    history_df = _with_adjacent_snapshots(snapshots, build_snapshot_timeline(snapshots))
    counts_df = materialize(
        history_df.groupBy("update_ms", "previous_ms").agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("group_count"),
            count_if("was_there").alias("kept_groups"),
            F.sum(col("rows") * exceeds_max_length("hotel_name").cast("int")).alias(
                "long_name_rows"
            ),
        )
    )
    previous_counts_df = counts_df.select("update_ms", "group_count").toDF(
        "previous_ms", "groups_before"
    )
    return counts_df.join(previous_counts_df, "previous_ms", "left").select(
        "update_ms",
        (col("update_ms") - col("previous_ms")).alias("gap_ms"),
        "row_count",
        "group_count",
        (col("row_count") - col("group_count")).alias("surplus_rows"),
        (zeroifnull("groups_before") - col("kept_groups")).alias("lost_groups"),
        "long_name_rows",
    )


def get_latest_revenue(snapshots: DataFrame, num_dates: int = 7) -> DataFrame:
    """Return each hotel's revenue for its ``num_dates`` most recent dates in the latest snapshot."""
    # Filter on a literal timestamp so predicate pushdown can skip the files of older snapshots.
    [latest_ms] = snapshots.agg(F.max("update_ms")).first()
    latest_ms_lit = lit(latest_ms).cast("bigint")
    recency = row_number().over(
        Window.partitionBy("hotel_name").orderBy(desc("booking_date"))
    )
    return (
        filter_not_null(
            snapshots.filter(col("update_ms") == latest_ms_lit), *REVENUE_KEY
        )
        .groupBy(REVENUE_KEY)
        .agg(F.max("total").alias("total"))
        .select(*REVENUE_KEY, recency.alias("recency"), "total")
        .filter(col("recency") <= num_dates)
        .withColumn("update_time", timestamp_millis(latest_ms_lit))
    )
