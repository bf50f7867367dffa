"""Daily partitioning and retention for revenue snapshots."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, format_string, lit

from staylake.functions.instants import HOUR_MS, day_bounds, format_iso, utc_date

# The table that dashboards query, and its snapshot retention period.
SERVING_TABLE = "total_revenue_per_hotel"
RETENTION_HOURS = 24


@dataclass(frozen=True)
class DayPartition:
    """The partition of ``table`` for one UTC day, given as yyyyMMdd."""

    table: str
    day: int

    @classmethod
    def holding(cls, table: str, epoch_ms: int) -> "DayPartition":
        """Return the partition that contains the given timestamp."""
        return cls(table, to_utc_day_key(epoch_ms))

    @property
    def name(self) -> str:
        """The partition name, formatted as ``<table>_<yyyyMMdd>``."""
        return f"{self.table}_{self.day:08d}"

    @property
    def start(self) -> datetime:
        """The inclusive lower bound: midnight UTC at the start of the day."""
        return datetime.strptime(f"{self.day:08d}", "%Y%m%d").replace(tzinfo=UTC)

    @property
    def end(self) -> datetime:
        """The exclusive upper bound: midnight UTC at the start of the next day."""
        return self.start + timedelta(days=1)


def to_utc_day_key(epoch_ms: int) -> int:
    """Convert epoch milliseconds to a UTC day key in yyyyMMdd format."""
    timestamp = datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)
    return timestamp.year * 10_000 + timestamp.month * 100 + timestamp.day


def get_last_expired_day(now_ms: int, retention_hours: int = RETENTION_HOURS) -> int:
    """Return the UTC day of the retention cutoff. That entire day and all earlier days are expired."""
    return to_utc_day_key(now_ms - retention_hours * HOUR_MS)


def describe_partitions(
    snapshots_df: DataFrame, table: str = SERVING_TABLE
) -> DataFrame:
    """Return the partition name, time range, row count and snapshot count for each ``update_day``."""
    daily_stats_df = snapshots_df.groupBy("update_day").agg(
        utc_date(F.min("update_time")).alias("date"),
        count("*").alias("row_count"),
        count_distinct("update_time").alias("snapshots"),
    )
    start, end = day_bounds(col("date"))
    return daily_stats_df.select(
        format_string("%s_%08d", lit(table), "update_day").alias("partition_name"),
        format_iso(start).alias("range_from"),
        format_iso(end).alias("range_to"),
        "row_count",
        "snapshots",
    )
