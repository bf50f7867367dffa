"""Streaming plans that read from an append-only table.

In each plan, the rows arrive in two appends. The stream processes the first, stops, and resumes from
its checkpoint to process the second.
"""

from pyspark.sql import DataFrame, SparkSession

from staylake.operators.bookings import filter_by_places
from staylake.operators.changes import CODE_BUCKET
from staylake.plans.shared_sql import (
    BOOKING_COLUMNS_SQL,
    TOTAL_CENTS_SQL,
    CORRECTED_BOOKINGS_QUERY,
    IS_SERVED_SQL,
    RECEIVED_UTC_SQL,
    SUM_TOTAL_SQL,
)
from staylake.plans.workspace import (
    LAST_HISTORICAL_LOAD,
    Workspace,
    split_at_midpoint,
    split_historical_and_new,
)
from staylake.schemas import BOOKING_COLUMNS, REVENUE_COLUMNS, REVENUE_KEY
from staylake.streaming import corrections, finish, revenue, routing, watching
from staylake.streaming.cancellations import start_cancellation_matching
from staylake.streaming.revenue import DATE, MONTH

SERVED_BOOKINGS_SQL = (
    f"SELECT {BOOKING_COLUMNS_SQL} FROM bookings WHERE {IS_SERVED_SQL}"
)


def stream_filter_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking table, filter it to the served places and append the result to a target table.

    The revenue streams read the target table, so they never see other places. Returns the target table.
    """
    with Workspace(spark, data_dir) as ws:
        target = ws.table("served_bookings")
        for subscription in ws.two_arrivals(ws.extract("bookings"), BOOKING_COLUMNS):
            finish(routing.start_place_filter(subscription, target))
        return target.read()


SERVED_DAILY_REVENUE_SQL = f"""
SELECT hotel_name, booking_date, day_key, {SUM_TOTAL_SQL} AS total
FROM bookings WHERE {IS_SERVED_SQL} GROUP BY ALL
"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of revenue per hotel and day from the stream of served bookings.

    Each micro-batch overwrites the table with the complete aggregate, which includes late-arriving
    bookings regardless of their date. Returns the revenue table.
    """
    with Workspace(spark, data_dir) as ws:
        target = ws.table("daily_revenue")
        for subscription in ws.two_arrivals(
            filter_by_places(ws.extract("bookings")), REVENUE_COLUMNS
        ):
            finish(revenue.start_daily_revenue(subscription, target))
        return ws.result(target).select(REVENUE_COLUMNS)


DEDUPLICATED_REVENUE_SQL = f"""
SELECT hotel_name, booking_date, count(*) AS booking_count, {SUM_TOTAL_SQL} AS total
FROM (SELECT DISTINCT {BOOKING_COLUMNS_SQL} FROM bookings) GROUP BY ALL
"""


def stream_dedupe_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running revenue over deduplicated bookings.

    Producers resend rows, sometimes weeks later, which would otherwise inflate the sums. Returns the
    distinct booking count and revenue per hotel and date.
    """
    with Workspace(spark, data_dir) as ws:
        dedupe_state = ws.folder("seen", DATE)
        target = ws.table("revenue", MONTH)
        for subscription in ws.two_arrivals(ws.extract("bookings"), BOOKING_COLUMNS):
            finish(revenue.start_distinct_revenue(subscription, dedupe_state, target))
        return target.read().select(*REVENUE_KEY, "booking_count", "total")


NET_REVENUE_SQL = f"""
SELECT hotel_name, booking_date, count(*) AS row_count, {SUM_TOTAL_SQL} AS total
FROM ({CORRECTED_BOOKINGS_QUERY}) GROUP BY ALL
"""


def stream_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain net revenue from a stream of corrections and cancellations that may be out of order.

    The booking table is not modified, so other streams can continue to read it. Returns the row count
    and revenue for each hotel and date that still has bookings.
    """
    with Workspace(spark, data_dir) as ws:
        bookings = ws.extract("bookings")
        change_log = ws.folder("change_log", CODE_BUCKET)
        target = ws.table("net_revenue", MONTH)
        for subscription in ws.arrivals(
            split_at_midpoint(ws.extract("booking_changes"), "change_id")
        ):
            finish(
                corrections.start_net_revenue(
                    subscription, bookings, change_log, target
                )
            )
        return target.read().select(*REVENUE_KEY, "row_count", "total")


WEEKLY_REVENUE_SQL = f"""
SELECT place, week_start,
       count(*) FILTER (NOT late) AS on_time_rows,
       coalesce({SUM_TOTAL_SQL} FILTER (NOT late), 0) AS on_time_total,
       count(*) FILTER (late) AS late_rows, coalesce({SUM_TOTAL_SQL} FILTER (late), 0) AS late_total
FROM (SELECT *, date_trunc('week', booking_date)::DATE AS week_start,
             {RECEIVED_UTC_SQL} >= week_start + 14 AS late
      FROM bookings WHERE booking_date IS NOT NULL)
GROUP BY place, week_start
"""


def stream_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue per place and week, closing each weekly window after a grace period.

    Late bookings do not change a closed week's reported total and are copied to a side table.
    Returns the on-time and late row counts and revenue per place and week.
    """
    with Workspace(spark, data_dir) as ws:
        target = ws.table("weekly_revenue", MONTH)
        late_table = ws.table("late_bookings", None)
        for subscription in ws.arrivals(
            split_historical_and_new(ws.extract("bookings"))
        ):
            finish(*revenue.start_weekly_revenue(subscription, target, late_table))
        return target.read().drop(MONTH)


BOOKINGS_BY_AREA_SQL = f"""
SELECT coalesce(area_name, 'unrouted') AS area_name, {BOOKING_COLUMNS_SQL}
FROM bookings LEFT JOIN places USING (place)
"""


def stream_route_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the booking stream to one output per sales area.

    The places lookup table drives the routing, so a new place needs no code change; unknown places go
    to "unrouted". Returns the bookings from all outputs, each with its ``area_name``.
    """
    with Workspace(spark, data_dir) as ws:
        places = ws.extract("places")
        target = ws.folder("areas", routing.AREA_PARTITION)
        for subscription in ws.two_arrivals(ws.extract("bookings"), BOOKING_COLUMNS):
            finish(routing.start_area_routing(subscription, places, target))
        return target.read().select("area_name", *BOOKING_COLUMNS)


MILESTONES_SQL = f"""
WITH running AS (
    SELECT hotel_name, load_no,
           (sum(sum({TOTAL_CENTS_SQL})) OVER (PARTITION BY hotel_name ORDER BY load_no))::BIGINT AS cents
    FROM bookings WHERE hotel_name IS NOT NULL AND isfinite(total) GROUP BY hotel_name, load_no)
SELECT hotel_name, milestone_cents, min(load_no) AS load_no, arg_min(cents, load_no) AS running_cents
FROM (SELECT *, unnest({list(watching.MILESTONES_CENTS)})::BIGINT AS milestone_cents FROM running)
WHERE cents >= milestone_cents GROUP BY hotel_name, milestone_cents
"""


def stream_revenue_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notification when a hotel's cumulative revenue first reaches each milestone.

    Notifications are written to an outbox table for a queue or mailer to consume. Refunds and restarts
    do not produce duplicates. Returns the outbox table.
    """
    with Workspace(spark, data_dir) as ws:
        outbox = ws.table("outbox", None)
        for subscription in ws.two_arrivals(
            ws.extract("bookings"), ["hotel_name", "total", "load_no"]
        ):
            finish(watching.start_milestone_notifications(subscription, outbox))
        return outbox.read().select(
            "hotel_name", "milestone_cents", "load_no", "running_cents"
        )


REVENUE_BY_PHASE_SQL = f"""
SELECT hotel_name, booking_date, count(*) FILTER (load_no <= {LAST_HISTORICAL_LOAD}) AS backfilled_rows,
       count(*) FILTER (load_no > {LAST_HISTORICAL_LOAD}) AS streamed_rows, {SUM_TOTAL_SQL} AS total
FROM bookings GROUP BY ALL
"""


def stream_backfill_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical revenue in a batch job, then process later loads with a stream.

    This way a new stream does not have to replay years of history or hold it in state. Returns the row
    count of each phase and the combined revenue per hotel and date.
    """
    with Workspace(spark, data_dir) as ws:
        target = ws.folder("revenue", MONTH)
        historical, new = split_historical_and_new(
            ws.extract("bookings").select(*REVENUE_KEY, "total", "load_no")
        )
        subscriptions = ws.arrivals([historical, *split_at_midpoint(new, "load_no")])
        revenue.backfill_revenue(next(subscriptions), target)
        for subscription in subscriptions:
            finish(revenue.start_after_backfill(subscription, target))
        return target.read().select(
            *REVENUE_KEY, "backfilled_rows", "streamed_rows", "total"
        )


def approx_heavy_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy hitters, the hotels with at least 1% of the bookings, in bounded memory.

    These hot keys cause data skew in other jobs, and one that appears suddenly indicates a faulty
    producer. Returns each hotel with its estimated row count and the exact total row count.
    """
    with Workspace(spark, data_dir) as ws:
        report = ws.folder("heavy_hotels", None)
        for subscription in ws.two_arrivals(ws.extract("bookings"), ["hotel_name"]):
            finish(watching.start_hotel_heavy_hitters(subscription, report))
        return report.read()


MATCHED_CANCELLATIONS_SQL = f"""
WITH cancelled AS (
    SELECT travel_code, count(DISTINCT change_id) AS cancellations FROM booking_changes
    WHERE change_type = 'delete' AND travel_code IS NOT NULL GROUP BY travel_code)
SELECT travel_code, CASE WHEN count(load_no) > 0 THEN 'matched' ELSE 'waiting' END AS status, cancellations,
       count(load_no) AS matched_rows, min(received_at) AS first_received_at, {SUM_TOTAL_SQL} AS total
FROM cancelled LEFT JOIN bookings USING (travel_code)
GROUP BY travel_code, cancellations
"""


def stream_match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming cancellations to streaming bookings, regardless of which arrives first.

    Both inputs arrive in two batches with a restart in between. Returns the matched row count and amount
    per cancelled travel code, with status ``waiting`` if its booking has not arrived yet.
    """
    with Workspace(spark, data_dir) as ws:
        bookings = ws.table("bookings", None)
        matches = ws.table("matches", CODE_BUCKET)
        subscriptions = ws.arrivals(
            split_at_midpoint(ws.extract("booking_changes"), "change_id")
        )
        for changes, batch_df in zip(
            subscriptions, split_historical_and_new(ws.extract("bookings")), strict=True
        ):
            bookings.append(batch_df.select("travel_code", "received_at", "total"))
            finish(start_cancellation_matching(changes, bookings, matches))
        return ws.result(matches).drop(CODE_BUCKET)
