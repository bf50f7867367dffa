"""Streaming jobs that monitor hotels for revenue milestones and heavy hitters by booking count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from staylake.functions.money import cents, fits_in_cents, is_finite
from staylake.operators.bookings import filter_not_null
from staylake.operators.sketches import estimate_frequent_items
from staylake.sources.scans import has_rows, create_local_df
from staylake.streaming.carried import DoubleBufferedState
from staylake.streaming.subscription import Subscription, cached
from staylake.tables import FolderTable, Table

MILESTONES_CENTS = (1_000_000, 10_000_000, 100_000_000)


def start_milestone_notifications(
    bookings: Subscription,
    outbox: Table,
    milestones: Sequence[int] = MILESTONES_CENTS,
    rejects: Table | None = None,
) -> StreamingQuery:
    """Append one notification when a hotel's running revenue first reaches each milestone.

    Revenue is checked after each load, so loads must arrive complete and in order; a batch may contain
    any number of them. Rows whose total would overflow when converted to cents go to ``rejects``,
    which defaults to the directory of that name under the checkpoint.
    """
    if bookings.files_per_batch:
        raise ValueError("a limit on files per batch would cut loads in two")
    state = DoubleBufferedState(
        bookings, "hotel_name string, cents bigint, peak_cents bigint"
    )
    running_cents = col("running_cents")
    milestone_cents = col("milestone_cents")
    peak_cents = coalesce("peak_cents", running_cents)
    total = col("total")
    rejects = rejects or FolderTable(
        bookings.spark, bookings.branch("rejects").checkpoint, None
    )

    def emit_notifications(batch_df: DataFrame, batch_id: int) -> None:
        if has_rows(overflow_df := batch_df.filter(~fits_in_cents(total))):
            rejects.append_once(overflow_df, bookings.load_id(batch_id))
        by_load = batch_df.filter(fits_in_cents(total)).groupBy("hotel_name", "load_no")
        load_totals_df = by_load.agg(F.sum(cents(total)).alias("cents"))
        # The state row has a null load number, so it sorts before the hotel's new loads.
        hotel_window = Window.partitionBy("hotel_name").orderBy(
            asc_nulls_first("load_no")
        )
        preceding_window = hotel_window.rowsBetween(Window.unboundedPreceding, -1)
        running_totals_df = (
            load_totals_df.unionByName(state.before(batch_id), allowMissingColumns=True)
            .withColumn("running_cents", F.sum("cents").over(hotel_window))
            .withColumn("peak_before", F.max(peak_cents).over(preceding_window))
        )
        with cached(running_totals_df):
            is_new_milestone = col("peak_before").isNull() | (
                col("peak_before") < milestone_cents
            )
            thresholds = lit(list(milestones)).cast("array<bigint>")
            notifications_df = (
                filter_not_null(running_totals_df, "load_no")
                .withColumn("milestone_cents", explode(thresholds))
                .filter((running_cents >= milestone_cents) & is_new_milestone)
                .select("hotel_name", milestone_cents, "load_no", running_cents)
            )
            outbox.append_once(notifications_df, bookings.load_id(batch_id))
            state_aggs = [
                F.sum("cents").alias("cents"),
                F.max(peak_cents).alias("peak_cents"),
            ]
            state.save(
                batch_id, running_totals_df.groupBy("hotel_name").agg(*state_aggs)
            )

    valid_df = filter_not_null(bookings.rows(), "hotel_name").filter(is_finite(total))
    return bookings.for_each_batch(
        valid_df.select("hotel_name", "load_no", total), emit_notifications
    )


def start_hotel_heavy_hitters(
    bookings: Subscription,
    report: Table,
    min_share: float = 0.01,
    max_error: float = 0.001,
) -> StreamingQuery:
    """Maintain a report of hotels with at least ``min_share`` of all rows, using ``1 / max_error`` counters.

    ``est_rows`` underestimates by at most ``max_error * all_rows``. Every hotel at or above
    ``min_share`` is reported, and none below ``min_share - max_error``.
    """
    state = DoubleBufferedState(bookings, "hotel_name string, weight bigint")
    is_total_row = col("hotel_name").isNull()

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        # The state row with a null hotel name holds the cumulative row count.
        prev_state_df = state.before(batch_id)
        with cached(
            batch_df.groupBy("hotel_name").agg(count("*").alias("weight"))
        ) as batch_counts_df:
            [total_rows] = (
                batch_counts_df.union(prev_state_df.filter(is_total_row))
                .agg(F.sum("weight"))
                .first()
            )
            weighted_df = batch_counts_df.union(prev_state_df.filter(~is_total_row))
            sketch_df = estimate_frequent_items(
                weighted_df, "hotel_name", math.ceil(1 / max_error)
            )
            total_df = create_local_df(
                bookings.spark, [(None, total_rows)], sketch_df.schema.toDDL()
            )
            state_df = state.save(batch_id, sketch_df.union(total_df))
        heavy_hitters_df = state_df.filter(
            ~is_total_row
            & (col("weight") >= (min_share - max_error) * (total_rows or 0))
        )
        report.overwrite(
            heavy_hitters_df.withColumnRenamed("weight", "est_rows").withColumn(
                "all_rows", lit(total_rows).cast("bigint")
            )
        )

    hotel_names_df = filter_not_null(bookings.rows(), "hotel_name").select("hotel_name")
    return bookings.for_each_batch(hotel_names_df, update_report)
