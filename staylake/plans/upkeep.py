"""Maintenance plans that deduplicate, correct, compact and archive a stored booking table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from staylake.jobs import upkeep
from staylake.operators.bookings import deduplicate_bookings
from staylake.operators.changes import CODE_BUCKET
from staylake.operators.joins import left_join
from staylake.operators.revenue import compute_partition_totals
from staylake.plans.shared_sql import (
    BOOKING_COLUMNS_SQL,
    CORRECTED_BOOKINGS_QUERY,
    RECEIVED_UTC_SQL,
    SUM_TOTAL_SQL,
)
from staylake.plans.workspace import Workspace, split_at_midpoint, split_by_load
from staylake.schemas import BOOKING_COLUMNS
from staylake.streaming import finish
from staylake.streaming.corrections import start_change_merge
from staylake.tables import Table
from staylake.tables.manifest import list_data_files
from staylake.tables.rewrites import compact

BAD_LOAD_NO = 5
ARCHIVE_CUTOFF_DAY = 20210101

DEDUPLICATED_BOOKINGS_SQL = f"""
SELECT {BOOKING_COLUMNS_SQL}, first(load_no ORDER BY received_at, load_no) AS load_no,
       min({RECEIVED_UTC_SQL}) AS received_at, count(*) AS copies
FROM bookings GROUP BY {BOOKING_COLUMNS_SQL}
"""


def dedupe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bookings without the duplicates introduced by repeated loads.

    Rows are duplicates only if all booking columns match; a shared travel code is not enough. Returns
    the stored bookings, each with its earliest arrival and its occurrence count in ``copies``.
    """
    with Workspace(spark, data_dir) as ws:
        table = ws.folder("bookings")
        deduplicated_df = deduplicate_bookings(ws.extract("bookings"))
        table.overwrite(deduplicated_df)
        return table.read().select(deduplicated_df.columns)


CORRECTED_BOOKINGS_SQL = CORRECTED_BOOKINGS_QUERY


def merge_booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge upserts (corrections and new bookings) and deletes (cancellations) into the booking table.

    The latest change by send time is applied for each travel code, so duplicate and out-of-order changes
    are safe. Only the affected day partitions are rewritten. Returns the table.
    """
    with Workspace(spark, data_dir) as ws:
        table = ws.holding_bookings(ws.table("bookings"))
        upkeep.merge_changes(table, ws.extract("booking_changes"))
        return ws.result(table)


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes into the booking table as they stream in, instead of in a nightly batch.

    The changes arrive in two batches with a restart in between. Returns the table, which matches the
    result of a single batch merge.
    """
    with Workspace(spark, data_dir) as ws:
        table = ws.holding_bookings(ws.table("bookings"))
        change_log = ws.folder("change_log", CODE_BUCKET)
        for subscription in ws.arrivals(
            split_at_midpoint(ws.extract("booking_changes"), "change_id")
        ):
            finish(start_change_merge(subscription, change_log, table))
        return ws.result(table)


BOOKINGS_AFTER_ERASURE_SQL = f"""
SELECT {BOOKING_COLUMNS_SQL} FROM bookings
ANTI JOIN (SELECT user_code FROM booking_changes WHERE change_type = 'forget') USING (user_code)
"""


def erase_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply guests' right-to-be-forgotten requests to a published booking table.

    Their rows must be physically deleted, not just hidden, so the affected day partitions and the
    manifest are rewritten. Returns the table.
    """
    with Workspace(spark, data_dir) as ws:
        table = ws.holding_bookings(ws.table("bookings"))
        table.set_auto_manifest(True)
        upkeep.erase_forgotten_guests(table, ws.extract("booking_changes"))
        return ws.result(table)


def _append_each_load(bookings: DataFrame, table: Table) -> None:
    for load_df in split_by_load(bookings) or [bookings]:
        table.append(load_df.select(*BOOKING_COLUMNS, "load_no"))


def compact_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files that appends create in each day partition, since they slow down reads.

    The table is built one load at a time and then compacted. Returns, per day, the file counts before
    and after compaction, plus the row count and revenue, which must be unchanged.
    """
    with Workspace(spark, data_dir) as ws:
        table = ws.folder("bookings")

        def count_files(alias: str) -> DataFrame:
            return ws.keep(
                list_data_files(table).groupBy("day_key").agg(count("*").alias(alias))
            )

        _append_each_load(ws.extract("bookings"), table)
        counts_before = count_files("files_before")
        compact(table)
        file_counts = left_join(counts_before, count_files("files_after"), ["day_key"])
        return left_join(
            file_counts, compute_partition_totals(table.read(), "day_key"), ["day_key"]
        )


BOOKINGS_WITHOUT_BAD_LOAD_SQL = (
    f"SELECT {BOOKING_COLUMNS_SQL} FROM bookings WHERE load_no <> {BAD_LOAD_NO}"
)


def roll_back_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back load ``BAD_LOAD_NO``, preserving earlier and later loads.

    Only the affected day partitions are rewritten, and the rollback is recorded in the table history.
    Returns the table.
    """
    with Workspace(spark, data_dir) as ws:
        table = ws.table("bookings")
        _append_each_load(ws.extract("bookings"), table)
        upkeep.roll_back(table, BAD_LOAD_NO)
        return ws.result(table).select(BOOKING_COLUMNS)


TIER_TOTALS_SQL = f"""
SELECT CASE WHEN day_key <= {ARCHIVE_CUTOFF_DAY} THEN 'archive' ELSE 'live' END AS tier,
       CASE WHEN day_key <= {ARCHIVE_CUTOFF_DAY} THEN day_key // 100 ELSE day_key END AS partition_key,
       count(*) AS row_count, {SUM_TOTAL_SQL} AS total
FROM bookings GROUP BY tier, partition_key
"""


def archive_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move day partitions up to and including ``ARCHIVE_CUTOFF_DAY`` to an archive partitioned by month.

    This keeps the live table small. An interrupted move is safe to rerun. Returns the row count and
    revenue of every partition in both tiers.
    """

    def compute_tier_totals(tier: str, table: Table) -> DataFrame:
        totals = compute_partition_totals(table.read(), table.partition_column)
        return totals.select(lit(tier), "*").toDF(
            "tier", "partition_key", "row_count", "total"
        )

    with Workspace(spark, data_dir) as ws:
        live = ws.table("bookings")
        archive = ws.table("archive", "month_key")
        upkeep.archive_days(ws.holding_bookings(live), archive, ARCHIVE_CUTOFF_DAY)
        return compute_tier_totals("live", live).union(
            compute_tier_totals("archive", archive)
        )
