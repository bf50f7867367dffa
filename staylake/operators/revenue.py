"""Revenue aggregations.

All operators pre-aggregate before shuffling, and window functions run only on daily or monthly
totals. This avoids data skew when one hotel chain accounts for most of the bookings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    lit,
    median,
    row_number,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from staylake.functions.dates import month_start, week_start
from staylake.functions.instants import utc_date
from staylake.functions.money import cents, is_finite, sum_or_zero
from staylake.operators.bookings import filter_valid_stays, filter_not_null
from staylake.schemas import REVENUE_KEY
from staylake.session import estimate_task_count
from staylake.sources.scans import has_rows

WEEK_GRACE_PERIOD_DAYS = 14


def daily_revenue(bookings: DataFrame) -> DataFrame:
    """Sum ``total`` per hotel and day for batch or streaming input. Null keys form their own groups."""
    return bookings.groupBy(*REVENUE_KEY, "day_key").agg(F.sum("total").alias("total"))


def compute_serving_revenue(bookings: DataFrame) -> DataFrame:
    """Return daily revenue in the serving database's schema, without the partition key."""
    return daily_revenue(bookings).drop("day_key")


def aggregate_revenue_with_count(
    bookings: DataFrame, count_col: str = "row_count"
) -> DataFrame:
    """Aggregate row count and revenue per hotel and date."""
    return bookings.groupBy(REVENUE_KEY).agg(
        count("*").alias(count_col), F.sum("total").alias("total")
    )


def compute_partition_totals(bookings: DataFrame, partition_col: str) -> DataFrame:
    """Compute per-partition row count and revenue, which file moves and rewrites must preserve."""
    return bookings.groupBy(partition_col).agg(
        count("*").alias("row_count"), F.sum("total").alias("total")
    )


def is_late_arrival(grace_period_days: int = WEEK_GRACE_PERIOD_DAYS) -> Column:
    """Return whether a booking was received after its week's cutoff.

    The cutoff is midnight UTC, ``grace_period_days`` after the start of the week.
    """
    return (
        datediff(utc_date("received_at"), week_start("booking_date"))
        >= grace_period_days
    )


def weekly_revenue(
    bookings: DataFrame, grace_period_days: int = WEEK_GRACE_PERIOD_DAYS
) -> DataFrame:
    """Aggregate row count and revenue per place and week, split into on-time and late bookings."""
    is_late = is_late_arrival(grace_period_days)
    total = col("total")
    return (
        filter_not_null(bookings, "booking_date")
        .groupBy("place", week_start("booking_date").alias("week_start"))
        .agg(
            count_if(~is_late).alias("on_time_rows"),
            sum_or_zero(when(~is_late, total)).alias("on_time_total"),
            count_if(is_late).alias("late_rows"),
            sum_or_zero(when(is_late, total)).alias("late_total"),
        )
    )


def find_restatements(bookings: DataFrame, as_of_load: int) -> DataFrame:
    """Return the daily hotel totals that existed at load ``as_of_load`` and have since gained rows."""
    in_baseline = col("load_no") <= as_of_load
    totals_df = bookings.groupBy(REVENUE_KEY).agg(
        count_if(~in_baseline).alias("late_rows"),
        F.sum(when(in_baseline, col("total"))).alias("total_before"),
        F.sum("total").alias("total_after"),
        bool_or(in_baseline).alias("existed"),
    )
    return totals_df.filter(col("existed") & (col("late_rows") > 0)).drop("existed")


def rollup(bookings: DataFrame) -> DataFrame:
    """Roll up row count, distinct guests and revenue by place, hotel and month, with all subtotals."""
    dimensions = ["place", "hotel_name", "month_start"]
    grain_by_grouping_id = {0: "month", 1: "hotel", 3: "place", 7: "all"}
    grain_map = create_map(
        [lit(item) for pair in grain_by_grouping_id.items() for item in pair]
    )
    rollup_df = (
        bookings.withColumn("month_start", month_start("booking_date"))
        .rollup(dimensions)
        .agg(
            grain_map[grouping_id()].alias("grain"),
            count("*").alias("row_count"),
            count_distinct("user_code").alias("guests"),
            F.sum("total").alias("total"),
        )
        .select("grain", *dimensions, "row_count", "guests", "total")
    )
    if has_rows(bookings):
        return rollup_df
    # Spark's rollup omits the grand total row when the input is empty.
    grand_total_df = bookings.sparkSession.sql(
        "SELECT 'all' AS grain, 0L AS row_count, 0L AS guests"
    )
    return rollup_df.unionByName(grand_total_df, allowMissingColumns=True)


def _filter_billable(bookings: DataFrame) -> DataFrame:
    return filter_not_null(bookings, *REVENUE_KEY).filter(is_finite(col("total")))


def rank_top_hotels(bookings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` hotels by revenue in each place and month, with their market share."""
    market_key = ["place", "month_start"]
    hotel_totals_df = (
        filter_not_null(_filter_billable(bookings), "place")
        .withColumn("month_start", month_start("booking_date"))
        .groupBy(*market_key, "hotel_name")
        .agg(F.sum(cents(col("total"))).alias("revenue_cents"))
    )
    # Join the market totals instead of using a window sum, so each task can prune to its top N
    # hotels before the final ranking, regardless of how many hotels a place has.
    market_totals_df = hotel_totals_df.groupBy(market_key).agg(
        F.sum("revenue_cents").alias("market_cents")
    )
    rank_window = Window.partitionBy(market_key).orderBy(
        desc("revenue_cents"), "hotel_name"
    )
    ranked_df = hotel_totals_df.withColumn("position", row_number().over(rank_window))
    share = when(col("market_cents") > 0, col("revenue_cents") / col("market_cents"))
    return (
        ranked_df.filter(col("position") <= top_n)
        .join(market_totals_df, market_key)
        .select(
            *market_key, "position", "hotel_name", "revenue_cents", share.alias("share")
        )
    )


def compute_rolling_revenue(bookings: DataFrame) -> DataFrame:
    """Compute daily revenue per hotel with trailing 7-day, prior 7-day and month-to-date totals."""
    daily_df = (
        _filter_billable(bookings)
        .groupBy(REVENUE_KEY)
        .agg(F.sum("total").alias("total"))
    )
    date_window = Window.partitionBy("hotel_name").orderBy(unix_date("booking_date"))
    month_window = Window.partitionBy(
        "hotel_name", month_start("booking_date")
    ).orderBy("booking_date")
    rolling_df = daily_df.select(
        "*",
        F.sum("total").over(date_window.rangeBetween(-6, 0)).alias("last_7_days"),
        zeroifnull(F.sum("total").over(date_window.rangeBetween(-13, -7))).alias(
            "prior_7_days"
        ),
    )
    return rolling_df.withColumn("month_to_date", F.sum("total").over(month_window))


def detect_revenue_anomalies(
    bookings: DataFrame, mad_threshold: float = 6, min_days: int = 20
) -> DataFrame:
    """Return days with revenue over ``mad_threshold`` median absolute deviations from the hotel's median."""
    hotel_window = Window.partitionBy("hotel_name")
    abs_deviation = F.abs(col("revenue_cents") - col("median_cents"))
    mad = col("spread_cents")
    return (
        _filter_billable(bookings)
        .groupBy(REVENUE_KEY)
        .agg(F.sum(cents(col("total"))).alias("revenue_cents"))
        .withColumns(
            {
                "days": count("*").over(hotel_window),
                "median_cents": median("revenue_cents").over(hotel_window),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn("spread_cents", median(abs_deviation).over(hotel_window))
        .filter((mad > 0) & (abs_deviation > mad_threshold * mad))
        .drop("days")
    )


def compute_nightly_occupancy(bookings: DataFrame) -> DataFrame:
    """Compute occupied rooms, arrivals and earned revenue per hotel and night.

    Each stay's total is split evenly across its nights in whole cents, with the remainder allocated
    to the first night. Stays are pre-aggregated by hotel, date and length, then exploded into nights
    after the last shuffle, with the partition count scaled to the total number of nights.
    """
    billed_cents = zeroifnull(cents(col("total")))
    nights = col("staying_days")
    stays_df = (
        filter_not_null(filter_valid_stays(bookings), *REVENUE_KEY)
        .groupBy(*REVENUE_KEY, "staying_days")
        .agg(
            count("*").alias("rooms"),
            F.sum(call_function("div", billed_cents, nights)).alias("nightly_cents"),
            F.sum(billed_cents % nights).alias("rest_cents"),
        )
    )
    first_night_flag = (col("offset") == 0).cast("int")
    [night_count] = filter_valid_stays(bookings).agg(zeroifnull(F.sum(nights))).first()
    return (
        stays_df.repartition(
            estimate_task_count(bookings.sparkSession, night_count), "hotel_name"
        )
        .withColumn("offset", explode(sequence(lit(0), nights - 1)))
        .groupBy("hotel_name", date_add("booking_date", "offset").alias("night"))
        .agg(
            F.sum("rooms").alias("rooms"),
            F.sum(col("rooms") * first_night_flag).alias("arrivals"),
            F.sum(col("nightly_cents") + col("rest_cents") * first_night_flag).alias(
                "earned_cents"
            ),
        )
    )
