"""Maintenance jobs for the bookings table. Each job rewrites only the affected day partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staylake.functions.dates import day_key_to_month_key
from staylake.operators.bookings import deduplicate_bookings
from staylake.operators.changes import (
    get_forgotten_guests,
    get_latest_changes,
    get_upserted_bookings,
)
from staylake.operators.revenue import daily_revenue
from staylake.scratch import ScratchDir
from staylake.tables import CatalogTable, Table
from staylake.tables.base import WriteResult
from staylake.tables.manifest import has_manifest, write_manifest
from staylake.tables.partitions import (
    PartitionValue,
    get_partition_values,
    build_partition_filter,
    rebalance_by_partition,
)
from staylake.tables.rewrites import delete_codes, delete_where, replace_codes

_LINEAGE_COLUMNS = ["day_key", "source_file", "source_row"]


def merge_changes(table: CatalogTable, changes_df: DataFrame) -> None:
    """Apply the latest change to each booking, upserting corrections and deleting cancellations."""
    with ScratchDir(table.spark) as scratch:
        latest_df = scratch.keep(get_latest_changes(changes_df))
        replace_codes(
            table,
            latest_df.select("travel_code"),
            get_upserted_bookings(latest_df),
            "MERGE",
        )


def erase_forgotten_guests(table: CatalogTable, changes_df: DataFrame) -> int:
    """Delete all bookings of guests who requested erasure and return the number of deleted rows.

    An existing manifest is regenerated even if automatic manifest updates are disabled, or if an
    interrupted run has already deleted the rows.
    """
    with ScratchDir(table.spark) as scratch:
        deleted_count = delete_codes(
            table, scratch.keep(get_forgotten_guests(changes_df)), "ERASE"
        )
    if has_manifest(table) and not (deleted_count and table.auto_manifest()):
        write_manifest(table)
    return deleted_count


def write_deduplicated(source: Table, target: Table) -> WriteResult:
    """Overwrite ``target`` with the deduplicated bookings of ``source`` and their occurrence counts."""
    target.require_other_than(source)
    return target.overwrite(deduplicate_bookings(source.read()))


def roll_back(table: CatalogTable, load_id: int | str, column: str = "load_no") -> int:
    """Delete the rows ingested by a given load and return the number of deleted rows."""
    return delete_where(table, col(column) == load_id, "ROLLBACK")


def refresh_revenue(
    bookings_df: DataFrame, revenue_table: Table, load_df: DataFrame
) -> set[PartitionValue]:
    """Recompute the revenue partitions for the days present in ``load_df`` and return their day keys."""
    if day_keys := get_partition_values(load_df, "day_key"):
        revenue_df = daily_revenue(
            bookings_df.filter(build_partition_filter("day_key", day_keys))
        )
        revenue_table.replace_partitions(revenue_df, "REFRESH")
    return day_keys


def archive_days(
    live_table: CatalogTable, archive_table: Table, through_day: int
) -> None:
    """Move day partitions up to and including ``through_day`` to a table partitioned by ``month_key``.

    The archive records each booking's source file and row index. This lineage lets a rerun after an
    interruption distinguish rows that are already archived from identical rows that arrived later.
    """
    live_table.require_managed()
    live_table.sync_partitions()
    day_keys = {
        day
        for day in live_table.partition_keys()
        if day is not None and day <= through_day
    }
    to_archive_df = live_table.read_partitions(day_keys).withColumns(
        {
            "source_file": col("_metadata.file_name"),
            "source_row": col("_metadata.row_index"),
            "month_key": day_key_to_month_key(col("day_key")),
        }
    )
    if archive_table.exists():
        if not day_keys:
            return
        archive_table.refresh()
        month_keys = {int(day / 100) for day in day_keys}
        archived_df = archive_table.read_partitions(month_keys).filter(
            build_partition_filter("day_key", day_keys)
        )
        if not archived_df.isEmpty():
            to_archive_df = rebalance_by_partition(
                to_archive_df.join(archived_df, _LINEAGE_COLUMNS, "left_anti"),
                "month_key",
            )
    # Each source file belongs to a single day, and therefore a single month, so no repartition is needed.
    archive_table.append(to_archive_df, regroup=False)
    live_table.drop_partitions(day_keys, "ARCHIVE")
