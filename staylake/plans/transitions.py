"""Plans that migrate or rewrite the booking table while downstream streams depend on it."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staylake.jobs.chain import RevenueChain
from staylake.jobs.conversion import convert_format
from staylake.jobs.loading import announce_load, append_csv, show_first_rows
from staylake.jobs.upkeep import erase_forgotten_guests
from staylake.operators.joins import left_join
from staylake.operators.revenue import compute_partition_totals
from staylake.plans.shared_sql import (
    BOOKING_COLUMNS_SQL,
    EXPORTED_BOOKINGS_QUERY,
    IS_SERVED_SQL,
    SUM_TOTAL_SQL,
)
from staylake.plans.workspace import (
    LAST_HISTORICAL_LOAD,
    Workspace,
    split_historical_and_new,
)
from staylake.schemas import BOOKING_COLUMNS
from staylake.sources.csv_files import write_csv
from staylake.streaming.subscription import SourceRewritten
from staylake.tables import CatalogTable

TARGET_FORMAT = "orc"
_TRIGGER_MS = 500


def _build_revenue_chain(ws: Workspace, bookings: CatalogTable) -> RevenueChain:
    served, revenue = (
        ws.table(name, file_format=bookings.file_format)
        for name in ("served", "revenue")
    )
    return RevenueChain(
        bookings, served, revenue, snapshots=None, checkpoints=ws.path("checkpoints")
    )


def _compute_day_totals(table: CatalogTable) -> DataFrame:
    table.spark.catalog.refreshTable(table.sql_name)
    return compute_partition_totals(table.read(), "day_key")


MIGRATED_TOTALS_SQL = f"""
WITH loaded AS (SELECT {BOOKING_COLUMNS_SQL} FROM bookings UNION ALL SELECT {BOOKING_COLUMNS_SQL} FROM ({EXPORTED_BOOKINGS_QUERY})),
stages AS (
    SELECT 'bookings' AS stage, day_key, total::DOUBLE AS total FROM loaded
    UNION ALL SELECT 'filtered', day_key, total::DOUBLE FROM loaded WHERE {IS_SERVED_SQL}
    UNION ALL SELECT 'revenue', day_key, {SUM_TOTAL_SQL} FROM loaded WHERE {IS_SERVED_SQL}
    GROUP BY hotel_name, booking_date, day_key)
SELECT stage, day_key, '{TARGET_FORMAT}' AS table_format, count(*) AS row_count, {SUM_TOTAL_SQL} AS total
FROM stages GROUP BY stage, day_key
"""


def migrate_table_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the booking table to ORC, then load a CSV export and run the filter and revenue streams in ORC.

    Returns the file format and the daily row count and revenue of each of the three tables.
    """
    with Workspace(spark, data_dir) as ws:
        export_path = ws.path("export")
        bookings = ws.holding_bookings(ws.table("bookings"))
        convert_format(bookings, TARGET_FORMAT)
        dialect = write_csv(ws.extract("bookings_raw"), export_path)
        announce_load(
            append_csv(export_path, bookings, dialect, preview=show_first_rows).rows,
            bookings.name,
        )
        chain = _build_revenue_chain(ws, bookings)
        chain.catch_up()
        tables = {
            "bookings": bookings,
            "filtered": chain.served_bookings,
            "revenue": chain.daily_revenue,
        }
        totals = (
            _compute_day_totals(table).withColumns(
                {"stage": lit(stage), "table_format": lit(table.file_format)}
            )
            for stage, table in tables.items()
        )
        return ws.keep(
            reduce(DataFrame.union, totals).select(
                "stage", "day_key", "table_format", "row_count", "total"
            )
        )


REBUILT_TOTALS_SQL = f"""
WITH forgotten AS (SELECT DISTINCT user_code, true AS erased FROM booking_changes WHERE change_type = 'forget')
SELECT stage, day_key, count(*) AS filtered_rows, {SUM_TOTAL_SQL} AS total
FROM (SELECT *, unnest(['stopped', 'rebuilt', 'resumed']) AS stage FROM bookings LEFT JOIN forgotten USING (user_code))
WHERE {IS_SERVED_SQL}
  AND CASE WHEN load_no > {LAST_HISTORICAL_LOAD} THEN stage = 'resumed' ELSE stage = 'stopped' OR erased IS NULL END
GROUP BY stage, day_key
"""


def stream_rebuild_after_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase guests from the booking table while its streams run, then rebuild the downstream tables and resume.

    The filter stream fails instead of treating rewritten partitions as new rows. Returns the served row
    count and revenue per day at each ``stage``: stopped, rebuilt, and resumed with newer loads.
    """
    with Workspace(spark, data_dir) as ws:
        historical, new = (
            df.select(BOOKING_COLUMNS)
            for df in split_historical_and_new(ws.extract("bookings"))
        )
        chain = _build_revenue_chain(ws, ws.table("bookings"))

        def snapshot_totals(stage: str) -> DataFrame:
            counts = _compute_day_totals(chain.served_bookings).select(
                "day_key", col("row_count").alias("filtered_rows")
            )
            totals = left_join(
                counts,
                _compute_day_totals(chain.daily_revenue).drop("row_count"),
                ["day_key"],
            )
            return ws.keep(totals.select(lit(stage).alias("stage"), "*"))

        chain.bookings.append(historical)
        with suppress(SourceRewritten), chain.running(_TRIGGER_MS) as streams:
            streams.settle()
            if erase_forgotten_guests(chain.bookings, ws.extract("booking_changes")):
                streams.wait()
        stopped_totals = snapshot_totals("stopped")
        chain.start_over()
        chain.catch_up()
        rebuilt_totals = snapshot_totals("rebuilt")
        chain.bookings.append(new)
        chain.catch_up()
        return stopped_totals.union(rebuilt_totals).union(snapshot_totals("resumed"))
