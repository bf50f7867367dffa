"""Reports on guests and their bookings over time."""

from pyspark.sql import DataFrame, SparkSession

from staylake.jobs.summaries import extend_guest_sketches
from staylake.operators import guests
from staylake.operators.changes import find_rebooking_roots
from staylake.operators.sketches import estimate_monthly_guests
from staylake.plans.shared_sql import MONTH_START_SQL, SUM_TOTAL_SQL
from staylake.plans.workspace import Workspace, split_historical_and_new
from staylake.sources.scans import read_extract

COHORTS_SQL = f"""
WITH dated AS (
    SELECT *, min({MONTH_START_SQL}) OVER (PARTITION BY user_code) AS cohort_month FROM bookings
    WHERE user_code IS NOT NULL AND booking_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT user_code) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, booking_date)::INTEGER AS months_since,
       count(DISTINCT user_code) AS guests, cohort_size, {SUM_TOTAL_SQL} AS total
FROM dated JOIN sizes USING (cohort_month) GROUP BY ALL
"""


def guest_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of new guests.

    Returns one row per cohort and month since its start, with active guests, cohort size and
    revenue.
    """
    return guests.compute_cohorts(read_extract(spark, data_dir, "bookings"))


TRIPS_SQL = f"""
WITH stays AS (
    SELECT *, booking_date + staying_days AS checkout FROM bookings
    WHERE user_code IS NOT NULL AND booking_date IS NOT NULL AND staying_days BETWEEN 1 AND 365),
starts AS (
    SELECT DISTINCT user_code, booking_date AS trip_start FROM stays s
    WHERE NOT EXISTS (
        SELECT 1 FROM stays e WHERE e.user_code = s.user_code
            AND e.booking_date < s.booking_date AND e.checkout >= s.booking_date))
SELECT s.user_code, trip_start, max(checkout) AS trip_end, count(*) AS stays,
       count(DISTINCT place) AS place_count, {SUM_TOTAL_SQL} AS total
FROM stays s ASOF JOIN starts t ON s.user_code = t.user_code AND s.booking_date >= t.trip_start
GROUP BY ALL
"""


def guest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each guest's overlapping and consecutive stays into trips.

    For example, back-to-back bookings in three towns count as one trip. Returns one row per trip, with
    its dates, stay count, place count and total spend.
    """
    return guests.merge_stays_into_trips(read_extract(spark, data_dir, "bookings"))


def approx_monthly_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests per place and month from daily HyperLogLog sketches.

    Each load updates the sketches incrementally, so historical bookings are never rescanned. Returns
    the exact row count and estimated guest count per place and month.
    """
    with Workspace(spark, data_dir) as workspace:
        sketch_table = workspace.table("guest_sketches", "month_key")
        for batch_df in split_historical_and_new(workspace.extract("bookings")):
            extend_guest_sketches(sketch_table, batch_df)
        return estimate_monthly_guests(sketch_table.read())


REBOOKING_ROOTS_SQL = """
WITH RECURSIVE links AS (
    SELECT travel_code, arg_max(replaces_code, change_id) AS parent FROM booking_changes
    WHERE change_type = 'upsert' AND travel_code IS NOT NULL AND replaces_code IS NOT NULL
    GROUP BY travel_code),
traced AS (
    SELECT travel_code, parent AS root_code, 1::BIGINT AS hops FROM links
    WHERE parent NOT IN (SELECT travel_code FROM links)
    UNION ALL
    SELECT l.travel_code, root_code, hops + 1 FROM links l JOIN traced t ON l.parent = t.travel_code)
SELECT travel_code, root_code, hops, root_code IS NULL AS in_loop
FROM links LEFT JOIN traced USING (travel_code)
"""


def rebooking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rebooking to its original booking to avoid double-counting stays.

    Returns one row per rebooking, with its ``root_code`` and the number of hops to the root, or an
    ``in_loop`` flag if the chain leads to a cycle.
    """
    return find_rebooking_roots(read_extract(spark, data_dir, "booking_changes"))
