"""Match a stream of cancellations against the stream of bookings by travel code."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when
from pyspark.sql.streaming import StreamingQuery

from staylake.operators.bookings import filter_not_null
from staylake.operators.changes import (
    CODE_BUCKET,
    CODE_BUCKETS,
    DELETE,
    filter_by_change_type,
    with_code_bucket,
)
from staylake.scratch import ScratchDir
from staylake.session import get_large_state_defaults, settings
from staylake.streaming.subscription import Source, Subscription, cached
from staylake.tables import CatalogTable
from staylake.tables.rewrites import upsert


def match_cancellations(changes_df: DataFrame, bookings_df: DataFrame) -> DataFrame:
    """Return the cancellation count, booking count and booked total for each cancelled travel code.

    Supports batch and streaming inputs. The inputs are unioned and aggregated by code instead of joined.
    This allows map-side partial aggregation and limits state to one row per code and per cancellation,
    regardless of arrival order or the delay between the two sides.
    """
    cancellations_df = (
        filter_not_null(filter_by_change_type(changes_df, DELETE), "travel_code")
        .select("travel_code", "change_id")
        .distinct()
    )
    keyed_bookings_df = filter_not_null(bookings_df, "travel_code").select(
        "travel_code", "received_at", "total"
    )
    is_booking = isnull("change_id")
    return (
        cancellations_df.unionByName(keyed_bookings_df, allowMissingColumns=True)
        .groupBy("travel_code")
        .agg(
            when(count_if(is_booking) > 0, "matched")
            .otherwise("waiting")
            .alias("status"),
            count("change_id").alias("cancellations"),
            count_if(is_booking).alias("matched_rows"),
            F.min("received_at").alias("first_received_at"),
            F.sum("total").alias("total"),
        )
        .filter(col("cancellations") > 0)
    )


def start_cancellation_matching(
    changes: Subscription,
    bookings: Source,
    target: CatalogTable,
    num_buckets: int = CODE_BUCKETS,
) -> StreamingQuery:
    """Upsert the output of :func:`match_cancellations` into ``target``, rewriting only each batch's buckets.

    The checkpoint of ``changes`` tracks the offsets of both sources. State is never evicted.
    """
    if target.partition_column != CODE_BUCKET:
        raise ValueError(f"{target.address} has to be partitioned by {CODE_BUCKET}")
    num_buckets = changes.remember("code_buckets", lambda: num_buckets)
    bookings_subscription = replace(
        changes.branch("bookings"), source=bookings, counted=False
    )
    matches_df = with_code_bucket(
        match_cancellations(changes.rows(), bookings_subscription.rows()), num_buckets
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df), ScratchDir(changes.spark) as scratch:
            # Materialize the keys: a plan that references the batch twice hits the cache only once and updates state again.
            keys_df = scratch.keep(batch_df.select("travel_code", CODE_BUCKET))
            upsert(target, batch_df, ["travel_code"], replacing=keys_df)

    target.create(matches_df.schema)
    target.refresh()
    with settings(
        changes.spark,
        get_large_state_defaults(
            changes.spark, keeps_running=changes.every_ms is not None
        ),
    ):
        return changes.for_each_batch(matches_df, upsert_batch, "update")
