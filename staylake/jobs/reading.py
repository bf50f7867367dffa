"""Jobs for previewing tables and copying a filtered subset of a table."""

from pyspark.sql import DataFrame, SparkSession

from staylake.operators.bookings import PREVIEW_ROWS, after_day
from staylake.sources.scans import read_storage_table
from staylake.tables import Table
from staylake.tables.base import WriteResult


def show_after_day(table: Table, day: int, with_history: bool = False) -> DataFrame:
    """Preview the rows after ``day``, optionally with recent write history, and return all matching rows."""
    if with_history:
        table.history.read().show(PREVIEW_ROWS, truncate=False)
    df = after_day(table.read(), day)
    df.show(PREVIEW_ROWS)
    return df


def show_stored(
    spark: SparkSession, root: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Preview the table ``name`` under a storage root and return the full DataFrame."""
    df = read_storage_table(spark, root, name, file_format)
    df.show(PREVIEW_ROWS)
    return df


def copy_after_day(source: Table, target: Table, day: int) -> WriteResult:
    """Overwrite ``target`` with the rows of ``source`` after ``day``.

    No shuffle is needed when both tables have the same partition column.
    """
    target.require_other_than(source)
    same_partitioning = source.stored_partition_column() == target.partition_column
    return target.overwrite(
        after_day(source.read(), day), regroup=not same_partitioning
    )
