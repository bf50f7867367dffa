"""Plans that read, preview and copy stored tables. Previews are printed to stderr."""

import sys
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staylake.jobs import reading
from staylake.operators.bookings import preview
from staylake.plans.shared_sql import BOOKING_COLUMNS_SQL
from staylake.plans.workspace import Workspace
from staylake.schemas import BOOKING_COLUMNS
from staylake.sources import scans
from staylake.streaming import finish
from staylake.streaming.revenue import start_replacing

# Exclusive lower bounds on day_key for the recurring read and copy jobs.
PATH_READ_CUTOFF_DAY = 20211010
CATALOG_READ_CUTOFF_DAY = 20201010
COPY_CUTOFF_DAY = 20210101

RECENT_BOOKINGS_SQL = (
    f"SELECT {BOOKING_COLUMNS_SQL} FROM bookings WHERE day_key > {PATH_READ_CUTOFF_DAY}"
)


def read_path_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bookings table by path, without a catalog.

    Prints the recent write history, to show data freshness, and a preview. Returns the bookings after
    ``PATH_READ_CUTOFF_DAY``; earlier partitions are pruned.
    """
    with Workspace(spark, data_dir) as workspace, redirect_stdout(sys.stderr):
        table = workspace.holding_bookings(workspace.folder("bookings"))
        return reading.show_after_day(table, PATH_READ_CUTOFF_DAY, with_history=True)


CATALOG_BOOKINGS_SQL = f"SELECT {BOOKING_COLUMNS_SQL} FROM bookings WHERE day_key > {CATALOG_READ_CUTOFF_DAY}"


def read_catalog_after_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bookings table by name, resolving its schema and location through the catalog.

    Prints a preview. Returns the bookings after ``CATALOG_READ_CUTOFF_DAY``; earlier partitions are
    pruned.
    """
    with Workspace(spark, data_dir) as workspace, redirect_stdout(sys.stderr):
        table = workspace.holding_bookings(workspace.table("bookings"))
        return reading.show_after_day(table, CATALOG_READ_CUTOFF_DAY)


COPIED_BOOKINGS_SQL = (
    f"SELECT {BOOKING_COLUMNS_SQL} FROM bookings WHERE day_key > {COPY_CUTOFF_DAY}"
)


def copy_bookings_after_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the days after ``COPY_AFTER`` to a managed table of their own.

    This gives a team a fixed slice to work on while the source goes on changing. The copy replaces
    whatever its table held. Returns the copied bookings.
    """
    with Workspace(spark, data_dir) as workspace:
        source = workspace.table("bookings")
        target = workspace.table(f"bookings_after_{COPY_CUTOFF_DAY}")
        reading.copy_after_day(
            workspace.holding_bookings(source), target, COPY_CUTOFF_DAY
        )
        return workspace.result(target)


DIMENSION_SQL = "SELECT * FROM part"


def read_store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``part`` dimension table given only the storage root and its name.

    The schema is inferred from the files, so this works for any table that another team publishes.
    Prints a preview and returns all rows.
    """
    with redirect_stdout(sys.stderr):
        return reading.show_stored(
            spark, data_dir, scans.get_extract_entry_name("part")
        )


def _truncate_text_sql(column: str) -> str:
    return f"CASE WHEN length({column}) > 20 THEN left({column}, 17) || '...' ELSE {column} END AS {column}"


BOOKINGS_PREVIEW_SQL = f"""
SELECT * REPLACE ({_truncate_text_sql("hotel_name")}, {_truncate_text_sql("place")})
FROM (SELECT {BOOKING_COLUMNS_SQL} FROM bookings ORDER BY ALL NULLS LAST LIMIT 10)
"""


def preview_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of ten bookings, with long strings truncated.

    Unlike Spark's ``show``, the result does not depend on file order, so two previews can be compared.
    Rows are sorted by all columns before the limit is applied.
    """
    return preview(
        scans.read_extract(spark, data_dir, "bookings").select(BOOKING_COLUMNS)
    )


def _place_summary_sql(view_name: str) -> str:
    return f"""
    SELECT place, count(*) AS row_count, CAST(sum(staying_days) AS BIGINT) AS nights,
           sum(CAST(total AS DOUBLE)) AS total
    FROM {view_name} WHERE day_key > {CATALOG_READ_CUTOFF_DAY} GROUP BY place
    """


PLACE_SUMMARIES_SQL = f"""
SELECT unnest(['batch', 'stream']) AS source_kind, * FROM ({_place_summary_sql("bookings")})
"""


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same SQL query over the bookings in batch and streaming mode.

    This lets a query be tested in batch before it is deployed as a stream. The query here aggregates
    rows, nights and revenue per place. Returns both results, labeled by ``source_kind``.
    """
    with Workspace(spark, data_dir) as workspace:
        view_name = workspace.name
        sql = _place_summary_sql(workspace.name)
        source = workspace.folder("bookings", None)
        sink = workspace.folder("summary", None)
        workspace.holding_bookings(source)
        batch_df = scans.run_sql_over_view(source.read(), view_name, sql)
        subscription = workspace.subscribe(source, "summary")
        finish(
            start_replacing(
                subscription,
                scans.run_sql_over_view(subscription.rows(), view_name, sql),
                sink,
            )
        )
        spark.catalog.dropTempView(view_name)
        labeled_batch_df = batch_df.select(lit("batch").alias("source_kind"), "*")
        return labeled_batch_df.union(sink.read().select(lit("stream"), "*"))
