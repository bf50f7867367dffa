"""Commands that run streaming queries into lake tables and the serving database."""

import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from staylake.cli.options import (
    StreamOptions,
    ServingOptions,
    resolve_table,
    emit,
    resolve_catalog_table,
)
from staylake.jobs.chain import RevenueChain
from staylake.operators.changes import CODE_BUCKET, CODE_BUCKETS
from staylake.schemas import SERVED_PLACES
from staylake.serving import restore
from staylake.serving.current_revenue import CurrentRevenue
from staylake.serving.days import RETENTION_HOURS
from staylake.serving.snapshot_database import SnapshotDatabase
from staylake.serving.snapshot_table import SnapshotTable
from staylake.sources.csv_files import CsvDialect
from staylake.sources.scans import run_sql_over_view
from staylake.streaming import (
    cancellations,
    corrections,
    feeds,
    finish,
    ingest,
    revenue,
    routing,
    watching,
)
from staylake.streaming.progress import ProgressLog
from staylake.streaming.revenue import DATE, MONTH
from staylake.tables import ensure_database


def stream_csv(
    spark: SparkSession,
    landing: str,
    target: str,
    schedule: StreamOptions,
    dialect: CsvDialect,
    first_load_no: int | None = None,
) -> None:
    """Ingest each CSV file from a landing directory exactly once."""
    subscription = schedule.follow(ingest.LandingFolder(spark, landing))
    finish(
        ingest.start_csv_ingest(
            subscription, resolve_table(spark, target), dialect, first_load_no
        )
    )


def stream_filter(
    spark: SparkSession,
    source: str,
    target: str,
    schedule: StreamOptions,
    places: Sequence[str] = SERVED_PLACES,
) -> None:
    """Filter bookings by place and append them to the target table."""
    subscription = schedule.follow(resolve_table(spark, source))
    finish(
        routing.start_place_filter(
            subscription, resolve_catalog_table(spark, target), places
        )
    )


def stream_sql(
    spark: SparkSession,
    source: str,
    query: str,
    target: str,
    schedule: StreamOptions,
    view: str = "bookings",
    partition_by: str | None = None,
    aggregate: bool = False,
) -> None:
    """Run a streaming SQL query over the source table and write the result to the target table."""
    subscription = schedule.follow(resolve_table(spark, source))
    result_df = run_sql_over_view(subscription.rows(), view, query)
    if aggregate:
        finish(
            revenue.start_replacing(
                subscription, result_df, resolve_table(spark, target, partition_by)
            )
        )
    else:
        finish(
            subscription.append_to(
                result_df, resolve_catalog_table(spark, target, partition_by)
            )
        )


def stream_areas(
    spark: SparkSession, source: str, places: str, target: str, schedule: StreamOptions
) -> None:
    """Route each booking to its sales area partition, using the places lookup table."""
    subscription = schedule.follow(resolve_table(spark, source))
    places_df = resolve_table(spark, places).read()
    finish(
        routing.start_area_routing(
            subscription,
            places_df,
            resolve_table(spark, target, routing.AREA_PARTITION),
        )
    )


def stream_revenue(
    spark: SparkSession,
    source: str,
    target: str,
    schedule: StreamOptions,
    changed_days_only: bool = False,
) -> None:
    """Maintain daily revenue per hotel, overwriting the whole table or only the changed day partitions."""
    subscription = schedule.follow(resolve_table(spark, source))
    if changed_days_only:
        finish(
            revenue.start_daily_revenue_updates(
                subscription, resolve_catalog_table(spark, target)
            )
        )
    else:
        finish(revenue.start_daily_revenue(subscription, resolve_table(spark, target)))


def stream_weeks(
    spark: SparkSession, source: str, target: str, late: str, schedule: StreamOptions
) -> None:
    """Maintain weekly revenue per place and copy late-arriving bookings to a side table."""
    tables = resolve_catalog_table(spark, target, MONTH), resolve_catalog_table(
        spark, late, None
    )
    finish(
        *revenue.start_weekly_revenue(
            schedule.follow(resolve_table(spark, source)), *tables
        )
    )


def stream_distinct(
    spark: SparkSession, source: str, seen: str, target: str, schedule: StreamOptions
) -> None:
    """Maintain revenue totals, deduplicating re-sent bookings."""
    tables = resolve_table(spark, seen, DATE), resolve_catalog_table(
        spark, target, MONTH
    )
    finish(
        revenue.start_distinct_revenue(
            schedule.follow(resolve_table(spark, source)), *tables
        )
    )


def stream_changes(
    spark: SparkSession,
    changes: str,
    bookings: str,
    change_log: str,
    target: str,
    schedule: StreamOptions,
    buckets: int = CODE_BUCKETS,
) -> None:
    """Maintain net revenue for a booking table by applying a stream of changes."""
    subscription = schedule.follow(resolve_table(spark, changes, None))
    bookings_df = resolve_table(spark, bookings).read()
    tables = resolve_table(spark, change_log, CODE_BUCKET), resolve_catalog_table(
        spark, target, MONTH
    )
    finish(corrections.start_net_revenue(subscription, bookings_df, *tables, buckets))


def stream_merge(
    spark: SparkSession,
    changes: str,
    change_log: str,
    table: str,
    schedule: StreamOptions,
    buckets: int = CODE_BUCKETS,
) -> None:
    """Merge a stream of corrections and cancellations into the booking table, handling out-of-order changes."""
    subscription = schedule.follow(resolve_table(spark, changes, None))
    tables = resolve_table(spark, change_log, CODE_BUCKET), resolve_catalog_table(
        spark, table
    )
    finish(corrections.start_change_merge(subscription, *tables, buckets))


def stream_cancellations(
    spark: SparkSession,
    changes: str,
    bookings: str,
    target: str,
    schedule: StreamOptions,
    buckets: int = CODE_BUCKETS,
) -> None:
    """Join cancellations to their bookings as both tables receive new rows, regardless of arrival order."""
    subscription = schedule.follow(resolve_table(spark, changes, None))
    matches_table = resolve_catalog_table(spark, target, CODE_BUCKET)
    finish(
        cancellations.start_cancellation_matching(
            subscription, resolve_table(spark, bookings), matches_table, buckets
        )
    )


def stream_backfilled(
    spark: SparkSession,
    source: str,
    target: str,
    schedule: StreamOptions,
    through_load: int | None = None,
) -> None:
    """Backfill revenue from existing loads in a batch, then stream later loads incrementally."""
    subscription = schedule.follow(resolve_table(spark, source))
    finish(
        revenue.start_after_backfill(
            subscription, resolve_table(spark, target, MONTH), through_load
        )
    )


def stream_milestones(
    spark: SparkSession,
    source: str,
    outbox: str,
    checkpoint: str,
    cents: Sequence[int] = watching.MILESTONES_CENTS,
) -> None:
    """Append a notification to the outbox for each hotel that reached a revenue milestone. Run between loads."""
    subscription = StreamOptions(checkpoint).follow(resolve_table(spark, source))
    finish(
        watching.start_milestone_notifications(
            subscription, resolve_table(spark, outbox, None), cents
        )
    )


def stream_heavy_hotels(
    spark: SparkSession,
    source: str,
    target: str,
    schedule: StreamOptions,
    share: float = 0.01,
) -> None:
    """Track heavy hitters: hotels that account for at least a given share of all bookings."""
    subscription = schedule.follow(resolve_table(spark, source))
    finish(
        watching.start_hotel_heavy_hitters(
            subscription, resolve_table(spark, target, None), share, share / 10
        )
    )


def stream_snapshots(
    spark: SparkSession,
    source: str,
    target: str,
    schedule: StreamOptions,
    retention_hours: int = RETENTION_HOURS,
    start_ms: int | None = None,
) -> None:
    """Publish running revenue as timestamped snapshots to a lake table, which has no size limit."""
    store = SnapshotTable(spark, target, retention_hours)
    finish(
        feeds.start_snapshot_feed(
            schedule.follow(resolve_table(spark, source)), store, start_ms
        )
    )


def serve_snapshots(
    spark: SparkSession,
    source: str,
    serving: ServingOptions,
    rejects: str,
    schedule: StreamOptions,
    retention_hours: int = RETENTION_HOURS,
    start_ms: int | None = None,
) -> None:
    """Publish running revenue to the serving database as timestamped snapshots, partitioned by day."""
    store = serving.snapshots(spark, rejects, retention_hours)
    finish(
        feeds.start_snapshot_feed(
            schedule.follow(resolve_table(spark, source)), store, start_ms
        )
    )


def restore_snapshots(
    spark: SparkSession,
    source: str,
    serving: ServingOptions,
    rejects: str,
    retention_hours: int = RETENTION_HOURS,
    output: str | None = None,
) -> None:
    """Restore the serving database from a snapshot table, preserving update_ms, and report statement timings."""
    store = serving.snapshots(spark, rejects, retention_hours)
    emit(restore.restore_snapshots(resolve_table(spark, source).read(), store), output)


def serve_current(
    spark: SparkSession,
    source: str,
    serving: ServingOptions,
    rejects: str,
    schedule: StreamOptions,
) -> None:
    """Upsert each micro-batch's revenue changes into the serving database, keyed by hotel and date."""
    subscription = schedule.follow(resolve_table(spark, source))
    target = CurrentRevenue(serving.database(spark), serving.schema)
    finish(
        *feeds.start_revenue_upserts(
            subscription, target, resolve_catalog_table(spark, rejects, None)
        )
    )


def archive_snapshots(
    spark: SparkSession, serving: ServingOptions, target: str
) -> None:
    """Archive each day's final snapshot from the serving database before it expires."""
    store = SnapshotDatabase(serving.database(spark), schema=serving.schema)
    store.archive_to(resolve_table(spark, target, "update_day"))


def expire_snapshots(
    spark: SparkSession,
    serving: ServingOptions,
    retention_hours: int = RETENTION_HOURS,
    now_ms: int | None = None,
) -> None:
    """Drop expired day partitions from the serving database. Feeds only do this when they process a batch."""
    store = SnapshotDatabase(
        serving.database(spark), schema=serving.schema, retention_hours=retention_hours
    )
    store.expire(time.time_ns() // 1_000_000 if now_ms is None else now_ms)


def chain(
    spark: SparkSession,
    database: str,
    serving: ServingOptions,
    checkpoints: str,
    dialect: CsvDialect,
    csv: Sequence[str] = (),
    database_location: str | None = None,
    places: Sequence[str] = SERVED_PLACES,
    every_ms: int | None = None,
    files_per_batch: int | None = None,
    progress: str | None = None,
    rebuild: bool = False,
) -> None:
    """Run the end-to-end pipeline from CSV files to the revenue table and the serving database."""
    ensure_database(spark, database, database_location)
    rejects_table = SnapshotTable(spark, f"{database}.rejected_revenue")
    pipeline = RevenueChain(
        bookings=resolve_catalog_table(spark, f"{database}.bookings"),
        served_bookings=resolve_catalog_table(spark, f"{database}.served_bookings"),
        daily_revenue=resolve_catalog_table(spark, f"{database}.daily_revenue"),
        snapshots=SnapshotDatabase(
            serving.database(spark), rejects_table, serving.schema
        ),
        checkpoints=checkpoints,
        places=tuple(places),
    )
    if rebuild:
        pipeline.start_over()
    for csv_path in csv:
        pipeline.load(csv_path, dialect)
    progress_log = (
        ProgressLog(resolve_table(spark, progress, None)) if progress else None
    )
    if every_ms is None:
        pipeline.catch_up(files_per_batch, progress_log)
    else:
        pipeline.keep_up(every_ms, files_per_batch, progress_log)
