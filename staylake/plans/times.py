"""Plans that convert epoch values and timestamps to UTC and local time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylake.functions import instants
from staylake.operators.places import count_arrivals_per_local_day, with_time_zone
from staylake.plans.shared_sql import SENT_MS_SQL
from staylake.sources.scans import read_extract

_SENT_AT_SQL = f"""
epoch_ms(CASE WHEN {SENT_MS_SQL} BETWEEN epoch_ms(TIMESTAMP '0001-01-01')
                                 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
              THEN {SENT_MS_SQL} END)
"""
_TIME_ZONE_SQL = "CASE WHEN time_zone IN (SELECT name FROM pg_timezone_names()) THEN time_zone ELSE 'UTC' END"

SENT_TIMESTAMPS_SQL = f"""
SELECT change_id, sent_epoch,
       CASE WHEN length(sent_epoch::VARCHAR) > 10 THEN 'ms'
            WHEN sent_epoch IS NOT NULL THEN 's' END AS epoch_unit,
       {_SENT_AT_SQL} AS sent_at
FROM booking_changes
"""


def normalize_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the send times of changes, a mix of epoch seconds and milliseconds, to timestamps.

    Comparing the raw values would order the changes incorrectly. Returns each change with the detected
    unit and ``sent_at``, which is null outside the years 1 to 9999.
    """
    epoch = col("sent_epoch")
    return read_extract(spark, data_dir, "booking_changes").select(
        "change_id",
        epoch,
        instants.epoch_unit(epoch).alias("epoch_unit"),
        instants.normalize_epoch(epoch).alias("sent_at"),
    )


FORMATTED_SENT_TIMES_SQL = f"""
WITH clocks AS (
    SELECT change_id, zone, utc, timezone(zone, timezone('UTC', utc)) AS wall,
           trunc((epoch_ms(wall) - epoch_ms(utc)) / 60000)::INTEGER AS minutes
    FROM (SELECT change_id, {_TIME_ZONE_SQL} AS zone, {_SENT_AT_SQL} AS utc
          FROM booking_changes LEFT JOIN places USING (place)))
SELECT change_id, zone AS time_zone, strftime(utc, '%Y-%m-%dT%H:%M:%S.%g+0000') AS utc_text,
       strftime(wall, '%Y-%m-%dT%H:%M:%S.%g') || CASE WHEN minutes < 0 THEN '-' ELSE '+' END
           || printf('%02d%02d', abs(minutes) // 60, abs(minutes) % 60) AS local_text,
       strftime(wall, '%Y%m%d') AS local_day
FROM clocks
"""


def format_epoch_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the send times of changes as ISO 8601 strings for logs and downstream systems.

    Returns each change with its timestamp in UTC and in its place's time zone, and the local date as
    yyyyMMdd. Unknown places default to UTC.
    """
    changes = read_extract(spark, data_dir, "booking_changes")
    sent_at = col("sent_at")
    time_zone = col("time_zone")
    return (
        with_time_zone(changes, read_extract(spark, data_dir, "places"))
        .withColumn("sent_at", instants.normalize_epoch(col("sent_epoch")))
        .select(
            "change_id",
            time_zone,
            instants.format_iso(sent_at).alias("utc_text"),
            instants.format_iso(sent_at, time_zone).alias("local_text"),
            instants.format_instant(sent_at, "yyyyMMdd", time_zone).alias("local_day"),
        )
    )


ARRIVALS_PER_LOCAL_DAY_SQL = f"""
SELECT time_zone, local_date,
       timezone('UTC', timezone(time_zone, local_date::TIMESTAMP)) AS day_start,
       timezone('UTC', timezone(time_zone, (local_date + 1)::TIMESTAMP)) AS next_day_start,
       count(*) AS row_count
FROM (SELECT zone AS time_zone, timezone(zone, received_at)::DATE AS local_date
      FROM (SELECT {_TIME_ZONE_SQL} AS zone, received_at FROM bookings LEFT JOIN places USING (place)))
GROUP BY time_zone, local_date
"""


def local_day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings received per local day in each place's time zone.

    A local day does not always last 24 hours or start at midnight. Returns one row per time zone and
    date, with the start timestamps of that day and the next.
    """
    bookings, places = (
        read_extract(spark, data_dir, name) for name in ("bookings", "places")
    )
    return count_arrivals_per_local_day(bookings, places)
