"""CLI commands for reading, publishing and maintaining tables."""

import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from staylake.cli.options import (
    resolve_table,
    with_detected_partitioning,
    emit,
    resolve_catalog_table,
)
from staylake.jobs import conversion, reading, summaries, upkeep
from staylake.jobs.star_schema import StarSchema
from staylake.jobs.versions import VersionHistory
from staylake.operators.bookings import filter_by_places
from staylake.operators.changes import CODE_BUCKET, CODE_BUCKETS
from staylake.operators.quality import reconcile
from staylake.operators.sketches import estimate_monthly_guests
from staylake.plans.index import get_all_plans, find_plan
from staylake.schemas import BOOKING_SCHEMA, SERVED_PLACES
from staylake.sources.scans import run_sql_over_view
from staylake.tables import clustering, manifest, rewrites


def show(
    spark: SparkSession, table: str, after_day: int, history: bool = False
) -> None:
    """Preview the bookings after a given day, optionally with the table's recent write history."""
    reading.show_after_day(resolve_table(spark, table), after_day, history)


def show_stored(
    spark: SparkSession, root: str, name: str, file_format: str = "parquet"
) -> None:
    """Preview any table under a storage root."""
    reading.show_stored(spark, root, name, file_format)


def sql(
    spark: SparkSession,
    table: str,
    query: str,
    view: str = "bookings",
    output: str | None = None,
) -> None:
    """Run a SQL query against a table exposed under the given view name."""
    emit(run_sql_over_view(resolve_table(spark, table).read(), view, query), output)


def plans(name: str | None = None) -> None:
    """List all plans with a one-line summary, or print the full description of one plan."""
    if name:
        print(inspect.getdoc(find_plan(name)))
    else:
        summaries = {
            plan_name: inspect.getdoc(plan).splitlines()[0]
            for plan_name, plan in get_all_plans().items()
        }
        print(
            "\n".join(
                f"{plan_name:30}{summary}" for plan_name, summary in summaries.items()
            )
        )


def plan(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a report or dry-run a job on a data extract."""
    emit(find_plan(name)(spark, data_dir), output)


def copy(spark: SparkSession, source: str, target: str, after_day: int) -> None:
    """Overwrite the target table with the source bookings after a given day."""
    reading.copy_after_day(
        resolve_table(spark, source), resolve_table(spark, target), after_day
    )


def register(
    spark: SparkSession, folder: str, table: str, database_location: str | None = None
) -> None:
    """Register a directory of bookings as an external table."""
    external_table = resolve_catalog_table(
        spark, table, database_location=database_location
    )
    external_table.register_external(BOOKING_SCHEMA, folder)


def refresh(spark: SparkSession, table: str) -> None:
    """Refresh the catalog to pick up day partitions added externally to a table's directory."""
    resolve_catalog_table(spark, table).refresh()


def write_manifest(spark: SparkSession, table: str, keep_current: bool = False) -> None:
    """Write a manifest of a table's data files for other engines, once or after every future write."""
    if keep_current:
        resolve_table(spark, table).set_auto_manifest(True)
    else:
        manifest.write_manifest(resolve_table(spark, table))


def merge(spark: SparkSession, table: str, changes: str) -> None:
    """Merge corrections, new bookings and cancellations into a table."""
    upkeep.merge_changes(
        resolve_catalog_table(spark, table), resolve_table(spark, changes).read()
    )


def erase(spark: SparkSession, table: str, changes: str) -> None:
    """Delete all bookings of guests who requested erasure from a live or archive table."""
    upkeep.erase_forgotten_guests(
        with_detected_partitioning(resolve_catalog_table(spark, table)),
        resolve_table(spark, changes).read(),
    )


def roll_back(
    spark: SparkSession, table: str, load: str, column: str = "load_no"
) -> None:
    """Delete the rows ingested by a given load."""
    upkeep.roll_back(resolve_catalog_table(spark, table), load, column)


def dedupe(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite the target table with the deduplicated source bookings and their occurrence counts."""
    upkeep.write_deduplicated(
        resolve_table(spark, source), resolve_table(spark, target)
    )


def compact(spark: SparkSession, table: str, file_megabytes: int = 128) -> None:
    """Compact each partition's small files into fewer, larger files."""
    rewrites.compact(
        with_detected_partitioning(resolve_table(spark, table)), file_megabytes * 2**20
    )


def archive(spark: SparkSession, table: str, target: str, through_day: int) -> None:
    """Move old day partitions to an archive table partitioned by month."""
    upkeep.archive_days(
        resolve_catalog_table(spark, table),
        resolve_table(spark, target, "month_key"),
        through_day,
    )


def convert(spark: SparkSession, table: str, file_format: str) -> None:
    """Store a managed table in another file format under the same name, after checking the copy."""
    if old_table := conversion.convert_format(
        resolve_catalog_table(spark, table), file_format
    ):
        print(
            f"{table} is now stored as {file_format}; drop {old_table.name} to free the old files"
        )


def cluster(
    spark: SparkSession,
    source: str,
    target: str,
    by: Sequence[str] = ("user_code", "hotel_name"),
    file_count: int = clustering.CLUSTERED_FILES,
    output: str | None = None,
) -> None:
    """Write a copy clustered by two columns for data skipping on either, and report per-file value ranges."""
    if len(by) != 2:
        raise ValueError("--by takes exactly two columns")
    clustered_table = resolve_table(spark, target, None)
    clustering.write_clustered(
        resolve_table(spark, source), clustered_table, *by, file_count
    )
    emit(clustering.file_ranges(clustered_table, *by), output)


def keep_versions(
    spark: SparkSession,
    bookings: str,
    changes: str,
    target: str,
    buckets: int = CODE_BUCKETS,
) -> None:
    """Apply changes to the booking version history table, initializing it from the bookings on the first run."""
    history = VersionHistory(resolve_table(spark, target, CODE_BUCKET))
    if not history.is_started():
        history.start(resolve_table(spark, bookings).read(), buckets)
    history.apply(resolve_table(spark, changes).read())


def extend_star(
    spark: SparkSession, source: str, places: str, root: str, from_load: int = 0
) -> None:
    """Append loads to the hotel and guest dimensions and the booking fact table under a storage root."""
    bookings_df = resolve_table(spark, source).read()
    StarSchema(spark, root).extend(
        bookings_df.filter(bookings_df.load_no >= from_load),
        resolve_table(spark, places).read(),
    )


def refresh_revenue(spark: SparkSession, source: str, target: str, load: int) -> None:
    """Recompute the revenue table's day partitions affected by a given load."""
    bookings_df = resolve_table(spark, source).read()
    upkeep.refresh_revenue(
        bookings_df,
        resolve_table(spark, target),
        bookings_df.filter(bookings_df.load_no == load),
    )


def count_guests(
    spark: SparkSession,
    source: str,
    target: str,
    from_load: int,
    output: str | None = None,
) -> None:
    """Merge new loads into the daily sketch table and report estimated distinct guests per place and month."""
    bookings_df = resolve_table(spark, source).read()
    sketch_table = resolve_table(spark, target, "month_key")
    summaries.extend_guest_sketches(
        sketch_table, bookings_df.filter(bookings_df.load_no >= from_load)
    )
    emit(estimate_monthly_guests(sketch_table.read()), output)


def check_stages(
    spark: SparkSession,
    bookings: str,
    served_bookings: str,
    daily_revenue: str,
    places: Sequence[str] = SERVED_PLACES,
    output: str | None = None,
) -> None:
    """Reconcile the filtered table and the revenue table against the source bookings, per day."""
    source_df, *stage_dfs = (
        resolve_table(spark, t).read()
        for t in (bookings, served_bookings, daily_revenue)
    )
    emit(reconcile(filter_by_places(source_df, places), *stage_dfs), output)
