"""Reports on the history of revenue snapshots."""

from pyspark.sql import DataFrame, SparkSession

from staylake.operators import snapshots
from staylake.plans.shared_sql import NAME_WITHIN_LIMIT_SQL
from staylake.sources.scans import read_extract

_SNAPSHOT_CTES = """
times AS (
    SELECT update_ms, row_number() OVER in_order AS position,
           lag(update_ms) OVER in_order AS previous_ms, lead(update_ms) OVER in_order AS next_ms
    FROM (SELECT DISTINCT update_ms FROM revenue_snapshots) WINDOW in_order AS (ORDER BY update_ms)),
figures AS (
    SELECT update_ms, position, next_ms, hotel_name, booking_date, max(total) AS total
    FROM revenue_snapshots JOIN times USING (update_ms) GROUP BY ALL)
"""

LATEST_REVENUE_SQL = """
SELECT hotel_name, booking_date,
       (row_number() OVER (PARTITION BY hotel_name ORDER BY booking_date DESC))::INTEGER AS recency,
       max(total) AS total, epoch_ms(update_ms) AS update_time
FROM revenue_snapshots
WHERE update_ms = (SELECT max(update_ms) FROM revenue_snapshots)
    AND hotel_name IS NOT NULL AND booking_date IS NOT NULL
GROUP BY hotel_name, booking_date, update_ms QUALIFY recency <= 7
"""


def latest_served_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's revenue: each hotel's seven most recent dates in the latest snapshot.

    Returns one row per hotel and date, with ``recency`` 1 for the latest date.
    """
    return snapshots.get_latest_revenue(
        read_extract(spark, data_dir, "revenue_snapshots")
    )


CHANGE_FEED_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT coalesce(n.update_ms, o.next_ms) AS update_ms,
       coalesce(n.hotel_name, o.hotel_name) AS hotel_name,
       coalesce(n.booking_date, o.booking_date) AS booking_date,
       CASE WHEN o.update_ms IS NULL THEN 'added' WHEN n.update_ms IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.total AS old_total, n.total AS new_total
FROM figures n FULL JOIN (SELECT * FROM figures WHERE next_ms IS NOT NULL) o
    ON n.update_ms = o.next_ms AND n.hotel_name IS NOT DISTINCT FROM o.hotel_name
    AND n.booking_date IS NOT DISTINCT FROM o.booking_date
WHERE change_kind <> 'changed' OR o.total IS DISTINCT FROM n.total
"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full snapshots to produce a change data feed.

    This lets consumers process only the rows that changed. Returns one row per snapshot and
    (hotel, date) key that was added, changed or removed, with its old and new total.
    """
    return snapshots.change_feed(read_extract(spark, data_dir, "revenue_snapshots"))


VALIDITY_INTERVALS_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT hotel_name, booking_date, min(update_ms) AS valid_from_ms,
       last(next_ms ORDER BY position) AS valid_to_ms, total, count(*) AS snapshots
FROM (SELECT *, position - row_number() OVER (
                    PARTITION BY hotel_name, booking_date, total ORDER BY position) AS run
      FROM figures)
GROUP BY hotel_name, booking_date, total, run
"""


def snapshot_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the snapshots into SCD Type 2 validity intervals for point-in-time queries.

    Returns one row per (hotel, date) key and run of consecutive snapshots with the same total.
    ``valid_to_ms`` is exclusive, and null for current records.
    """
    return snapshots.validity_intervals(
        read_extract(spark, data_dir, "revenue_snapshots")
    )


SNAPSHOT_HEALTH_SQL = f"""
WITH lost AS (
    SELECT update_ms, count(*) AS lost FROM ({CHANGE_FEED_SQL})
    WHERE change_kind = 'removed' GROUP BY update_ms)
SELECT update_ms, update_ms - lag(update_ms) OVER (ORDER BY update_ms) AS gap_ms,
       count(*) AS row_count, count(DISTINCT (hotel_name, booking_date)) AS group_count,
       row_count - group_count AS surplus_rows, coalesce(max(lost), 0) AS lost_groups,
       count(*) FILTER (NOT {NAME_WITHIN_LIMIT_SQL}) AS long_name_rows
FROM revenue_snapshots LEFT JOIN lost USING (update_ms) GROUP BY update_ms
"""


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each snapshot to detect a faulty feed.

    Returns one row per snapshot: the time since the previous one, and counts of duplicate rows,
    dropped keys and rows whose name exceeds the database's length limit.
    """
    return snapshots.compute_snapshot_health(
        read_extract(spark, data_dir, "revenue_snapshots")
    )
