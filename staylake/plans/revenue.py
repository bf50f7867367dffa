"""Reports on revenue and prices."""

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.text import exceeds_max_length
from staylake.operators import prices, revenue
from staylake.operators.bookings import filter_by_places, parse_bookings
from staylake.operators.hotel_names import revenue_by_canonical_name
from staylake.plans.shared_sql import (
    TOTAL_CENTS_SQL,
    EXPORTED_BOOKINGS_QUERY,
    IS_SERVED_SQL,
    MONTH_START_SQL,
    NAME_WITHIN_LIMIT_SQL,
    SUM_TOTAL_SQL,
)
from staylake.plans.workspace import LAST_HISTORICAL_LOAD
from staylake.sources.scans import read_extract

_IS_BILLABLE_SQL = (
    "hotel_name IS NOT NULL AND booking_date IS NOT NULL AND isfinite(total)"
)

SERVED_EXPORT_REVENUE_SQL = f"""
SELECT hotel_name, booking_date, day_key, {SUM_TOTAL_SQL} AS total
FROM ({EXPORTED_BOOKINGS_QUERY}) WHERE {IS_SERVED_SQL} GROUP BY ALL
"""


def csv_revenue_four_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per hotel in the served places directly from a raw export.

    Runs the whole pipeline as one batch with no intermediate tables, for ad hoc analysis or to
    validate the streaming output. Returns one row per hotel and date.
    """
    raw_df = read_extract(spark, data_dir, "bookings_raw")
    return revenue.daily_revenue(parse_bookings(filter_by_places(raw_df)))


DAILY_REVENUE_SQL = f"""
SELECT hotel_name, booking_date, day_key, {SUM_TOTAL_SQL} AS total FROM bookings GROUP BY ALL
"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per hotel and day across all places.

    This matches the streaming aggregation, so it can be used to rebuild or validate that table. A
    chain's locations are aggregated together, and null keys form their own groups.
    """
    return revenue.daily_revenue(read_extract(spark, data_dir, "bookings"))


SERVING_REVENUE_SQL = f"""
SELECT hotel_name, booking_date, {SUM_TOTAL_SQL} AS total, {NAME_WITHIN_LIMIT_SQL} AS in_database
FROM bookings WHERE {IS_SERVED_SQL} GROUP BY hotel_name, booking_date, day_key
"""


def serving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in batch the expected output of the snapshot feed once it has caught up.

    Returns revenue per hotel and date in the served places. Rows flagged ``in_database`` match the
    latest snapshot exactly; the rest exceed the database's name length limit and go to the reject table.
    """
    revenue_df = revenue.compute_serving_revenue(
        filter_by_places(read_extract(spark, data_dir, "bookings"))
    )
    return revenue_df.withColumn("in_database", ~exceeds_max_length("hotel_name"))


RESTATEMENTS_SQL = f"""
SELECT hotel_name, booking_date, count(*) FILTER (load_no > {LAST_HISTORICAL_LOAD}) AS late_rows,
       {SUM_TOTAL_SQL} FILTER (load_no <= {LAST_HISTORICAL_LOAD}) AS total_before, {SUM_TOTAL_SQL} AS total_after
FROM bookings GROUP BY hotel_name, booking_date HAVING late_rows BETWEEN 1 AND count(*) - 1
"""


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the revenue totals affected by late-arriving bookings after ``LAST_HISTORICAL_LOAD``.

    Earlier reports may show stale values for these totals. Returns one row per hotel and date, with
    the late row count and the total before and after.
    """
    return revenue.find_restatements(
        read_extract(spark, data_dir, "bookings"), LAST_HISTORICAL_LOAD
    )


ROLLUP_SQL = f"""
SELECT CASE grouping(place, hotel_name, month_start)
            WHEN 0 THEN 'month' WHEN 1 THEN 'hotel' WHEN 3 THEN 'place' ELSE 'all' END AS grain,
       place, hotel_name, month_start, count(*) AS row_count, count(DISTINCT user_code) AS guests,
       {SUM_TOTAL_SQL} AS total
FROM (SELECT *, {MONTH_START_SQL} AS month_start FROM bookings)
GROUP BY ROLLUP (place, hotel_name, month_start)
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by place, hotel and month, with subtotals and a grand total.

    Distinct guest counts are not additive, so they are computed at each level. Returns the rows of
    all four levels, labeled by ``grain``.
    """
    return revenue.rollup(read_extract(spark, data_dir, "bookings"))


def canonical_hotel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per hotel, mapping misspelled names to their canonical name.

    Returns one row per place, ``canonical_name`` and month. ``misspelt_total`` is the revenue that
    reports grouped by exact name attribute to the misspelled variants.
    """
    return revenue_by_canonical_name(read_extract(spark, data_dir, "bookings"))


TOP_HOTELS_SQL = f"""
WITH hotels AS (
    SELECT place, {MONTH_START_SQL} AS month_start, hotel_name, sum({TOTAL_CENTS_SQL})::BIGINT AS revenue_cents
    FROM bookings WHERE {_IS_BILLABLE_SQL} AND place IS NOT NULL GROUP BY ALL)
SELECT place, month_start,
       (row_number() OVER (market ORDER BY revenue_cents DESC, hotel_name))::INTEGER AS position,
       hotel_name, revenue_cents,
       revenue_cents / nullif(greatest(sum(revenue_cents) OVER market, 0), 0) AS share
FROM hotels WINDOW market AS (PARTITION BY place, month_start) QUALIFY position <= 3
"""


def top_hotels_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three hotels by revenue in each place and month.

    Revenue is summed in integer cents so that floating-point error cannot affect the ranking. Returns
    each hotel with its rank and market share.
    """
    return revenue.rank_top_hotels(read_extract(spark, data_dir, "bookings"))


ROLLING_REVENUE_SQL = f"""
WITH days AS (
    SELECT hotel_name, booking_date, {SUM_TOTAL_SQL} AS total FROM bookings WHERE {_IS_BILLABLE_SQL} GROUP BY ALL)
SELECT *,
       sum(total) OVER (hotel RANGE INTERVAL 6 DAYS PRECEDING) AS last_7_days,
       coalesce(sum(total) OVER (
           hotel RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING), 0)
           AS prior_7_days,
       sum(total) OVER (PARTITION BY hotel_name, {MONTH_START_SQL} ORDER BY booking_date)
           AS month_to_date
FROM days WINDOW hotel AS (PARTITION BY hotel_name ORDER BY booking_date)
"""


def rolling_hotel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's daily revenue with trailing 7-day, prior 7-day and month-to-date totals.

    Full-week windows smooth out day-of-week seasonality that would mask a trend. Returns one row per
    hotel and date with bookings; window frames are based on date ranges, not row counts.
    """
    return revenue.compute_rolling_revenue(read_extract(spark, data_dir, "bookings"))


OCCUPANCY_SQL = f"""
WITH nights AS (
    SELECT hotel_name, booking_date, staying_days, coalesce({TOTAL_CENTS_SQL}, 0) AS cents,
           unnest(range(staying_days))::INTEGER AS nights_in
    FROM bookings
    WHERE hotel_name IS NOT NULL AND booking_date IS NOT NULL AND staying_days BETWEEN 1 AND 365)
SELECT hotel_name, booking_date + nights_in AS night, count(*) AS rooms,
       count(*) FILTER (nights_in = 0) AS arrivals,
       sum(cents // staying_days + (nights_in = 0)::INTEGER * (cents % staying_days))::BIGINT
           AS earned_cents
FROM nights GROUP BY hotel_name, night
"""


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stay into nights and aggregate occupancy and earned revenue.

    Daily revenue attributes a whole stay to its first night, whereas this prorates it across nights.
    Returns the occupied rooms, arrivals and earned revenue in cents per hotel and night.
    """
    return revenue.compute_nightly_occupancy(read_extract(spark, data_dir, "bookings"))


ANOMALIES_SQL = f"""
WITH days AS (
    SELECT hotel_name, booking_date, sum({TOTAL_CENTS_SQL})::BIGINT AS revenue_cents
    FROM bookings WHERE {_IS_BILLABLE_SQL} GROUP BY ALL),
centred AS (
    SELECT *, median(revenue_cents::DOUBLE) OVER hotel AS median_cents
    FROM days WINDOW hotel AS (PARTITION BY hotel_name) QUALIFY count(*) OVER hotel >= 20)
SELECT *, median(abs(revenue_cents - median_cents)) OVER (PARTITION BY hotel_name) AS spread_cents
FROM centred QUALIFY spread_cents > 0 AND abs(revenue_cents - median_cents) > 6 * spread_cents
"""


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each hotel's daily revenue.

    Uses the median and median absolute deviation (MAD), which are robust to outliers. Returns each
    anomalous day with its revenue and the hotel's median and MAD, in cents.
    """
    return revenue.detect_revenue_anomalies(read_extract(spark, data_dir, "bookings"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the nightly price in each place.

    Exact quantiles would require all of a place's prices in a single task. Returns the row count and
    the p50, p90 and p99 prices per place.
    """
    return prices.compute_price_quantiles(read_extract(spark, data_dir, "bookings"))


_ITERATION_CTES = ", ".join(f"""
    sweep_{n} AS (
        SELECT month_start, count(*) AS row_count, avg(y - own) AS effect
        FROM (SELECT *, avg(y - effect) OVER (PARTITION BY hotel_name, place) AS own
              FROM priced JOIN sweep_{n - 1} USING (month_start))
        GROUP BY month_start)
    """ for n in range(1, 11))
PRICE_INDEX_SQL = f"""
WITH priced AS (
    SELECT hotel_name, place, {MONTH_START_SQL} AS month_start, ln(price::DOUBLE) AS y FROM bookings
    WHERE hotel_name IS NOT NULL AND place IS NOT NULL AND isfinite(price) AND price > 0),
sweep_0 AS (SELECT DISTINCT month_start, 0::DOUBLE AS effect FROM priced), {_ITERATION_CTES}
SELECT month_start, row_count, 100 * exp(effect) AS price_index FROM sweep_10
"""


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for the mix of hotels booked.

    A simple mean would also rise when guests shift to more expensive hotels. Returns one row per
    month, where 100 is the hotels' baseline price level.
    """
    return prices.price_index(read_extract(spark, data_dir, "bookings"))
