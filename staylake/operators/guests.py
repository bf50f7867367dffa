"""Analyse guest behaviour over time: cohorts and trips.

Bookings are pre-aggregated per guest and period before any window function runs. This avoids skew:
even for an agency account with a third of all rows, window size is bounded by the number of periods.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_add, when

from staylake.functions.dates import month_number, month_start
from staylake.operators.bookings import filter_valid_stays, filter_not_null
from staylake.session import estimate_task_count


def compute_cohorts(bookings: DataFrame) -> DataFrame:
    """Compute monthly active guests and spend for each cohort, defined by first booking month."""
    active_months = (
        filter_not_null(bookings, "user_code", "booking_date")
        .groupBy("user_code", month_start("booking_date").alias("month"))
        .agg(F.sum("total").alias("total"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_code"))
        )
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = active_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("guests"), F.sum("total").alias("total")
    )
    cohort_size = (
        F.max("guests").over(Window.partitionBy("cohort_month")).alias("cohort_size")
    )
    return cohort_activity.select(
        "cohort_month", "months_since", "guests", cohort_size, "total"
    )


def merge_stays_into_trips(bookings: DataFrame) -> DataFrame:
    """Merge each guest's overlapping or back-to-back stays into trips.

    Bookings are counted first so that larger inputs produce more tasks rather than larger ones.
    """
    checkins = (
        filter_not_null(filter_valid_stays(bookings), "user_code", "booking_date")
        .groupBy("user_code", "booking_date", "place")
        .agg(
            F.max(date_add("booking_date", "staying_days")).alias("checkout"),
            count("*").alias("stays"),
            F.sum("total").alias("total"),
        )
    )
    guest_window = Window.partitionBy("user_code").orderBy("booking_date")
    max_prior_checkout = F.max("checkout").over(
        guest_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_trip = max_prior_checkout.isNull() | (
        col("booking_date") > max_prior_checkout
    )
    return (
        checkins.repartition(
            estimate_task_count(bookings.sparkSession, bookings.count()), "user_code"
        )
        .withColumn("departure", when(is_new_trip, col("booking_date")))
        .withColumn("trip_start", F.max("departure").over(guest_window))
        .groupBy("user_code", "trip_start")
        .agg(
            F.max("checkout").alias("trip_end"),
            F.sum("stays").alias("stays"),
            count_distinct("place").alias("place_count"),
            F.sum("total").alias("total"),
        )
    )
