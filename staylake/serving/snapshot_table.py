"""Revenue snapshots stored in a lake table partitioned by UTC day."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from staylake.functions.text import exceeds_max_length
from staylake.operators.snapshots import (
    create_empty_snapshot,
    with_update_time,
    with_update_day,
)
from staylake.schemas import REVENUE_KEY
from staylake.serving.days import RETENTION_HOURS, get_last_expired_day
from staylake.sources.scans import has_rows
from staylake.tables import CatalogTable
from staylake.tables.base import LOAD_ID


class SnapshotSize(NamedTuple):
    """A snapshot's row count, and the number of rows whose hotel name is too long for the serving database."""

    rows: int
    overlong: int

    @staticmethod
    def measures() -> list[Column]:
        """Return the aggregate expressions for these counts, so they can be computed in one pass with other metrics."""
        return [count("*"), count_if(exceeds_max_length("hotel_name"))]


class SnapshotTable:
    """Lake table of revenue snapshots, with no limit on hotel name length or snapshot size."""

    def __init__(
        self, spark: SparkSession, name: str, retention_hours: int = RETENTION_HOURS
    ):
        self.table = CatalogTable(spark, name, "update_day")
        self.retention_hours = retention_hours

    def publish(
        self, revenue_df: DataFrame, update_ms: int, size: SnapshotSize | None = None
    ) -> int:
        """Append a snapshot idempotently, writing only missing rows, and return the number of rows added.

        An empty snapshot is a no-op. Pass ``size``, if known, to avoid running a job to check for rows.
        """
        if not (size.rows if size else has_rows(revenue_df)):
            return 0
        snapshot_df = with_update_day(with_update_time(revenue_df, update_ms))
        # A snapshot falls in a single day, so repartitioning by day could only reduce write parallelism.
        return self.table.append_once(
            snapshot_df, str(update_ms), key=REVENUE_KEY, regroup=False
        ).rows

    def load(self, snapshots_df: DataFrame) -> int:
        """Append historical snapshots that have their own ``update_ms`` column, and return the number of rows added."""
        timestamped_df = with_update_day(
            with_update_time(snapshots_df, snapshots_df["update_ms"])
        )
        return self.table.append(timestamped_df).rows

    def expire(self, now_ms: int) -> None:
        """Drop expired daily partitions without modifying the others."""
        if self.table.exists():
            last_expired_day = get_last_expired_day(now_ms, self.retention_hours)
            expired_days = {
                day for day in self.table.partition_keys() if day <= last_expired_day
            }
            self.table.drop_partitions(expired_days, "EXPIRE")

    def read(self) -> DataFrame:
        """Return the rows of all retained snapshots, including ``update_day``."""
        if not self.table.exists():
            return with_update_day(create_empty_snapshot(self.table.spark))
        return self.table.read().drop(LOAD_ID)
