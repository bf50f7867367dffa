"""Plans that store the bookings as a version history, a star schema, or a table clustered for lookups."""

from pyspark.sql import DataFrame, SparkSession

from staylake.jobs.star_schema import StarSchema
from staylake.jobs.versions import VersionHistory
from staylake.operators.changes import CODE_BUCKET
from staylake.plans.shared_sql import BOOKING_COLUMNS_SQL, RAW_COLUMNS_SQL, SENT_MS_SQL
from staylake.plans.workspace import (
    Workspace,
    split_at_midpoint,
    split_historical_and_new,
)
from staylake.schemas import BOOKING_COLUMNS
from staylake.tables.clustering import FILE_NO, file_ranges, write_clustered

VERSIONS_SQL = f"""
WITH events AS (
    SELECT DISTINCT ON (change_id) *, {SENT_MS_SQL} AS sent_ms FROM booking_changes
    WHERE travel_code IS NOT NULL AND change_type IN ('upsert', 'delete')),
ordered AS (
    SELECT *, row_number() OVER code AS nth, count(*) FILTER (change_type = 'upsert') OVER code AS version,
           lead(sent_ms) OVER code AS next_ms, lead(change_type) OVER code AS next_type
    FROM events WINDOW code AS (PARTITION BY travel_code ORDER BY sent_ms NULLS FIRST, change_id))
SELECT {RAW_COLUMNS_SQL}, version, sent_ms AS valid_from_ms, next_ms AS valid_to_ms, next_type AS ended_by
FROM ordered WHERE change_type = 'upsert'
UNION ALL
SELECT {RAW_COLUMNS_SQL}, 0, NULL, sent_ms, change_type
FROM bookings LEFT JOIN (SELECT travel_code, sent_ms, change_type FROM ordered WHERE nth = 1) USING (travel_code)
"""


def booking_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each booking, so that corrections and cancellations can be audited.

    The initially loaded booking is version 0. Each change closes the open versions of its travel code,
    and an upsert opens the next version. The later batch of changes is applied first. Returns one row
    per version, with its validity period.
    """
    with Workspace(spark, data_dir) as ws:
        history = VersionHistory(ws.folder("versions", CODE_BUCKET))
        history.start(ws.extract("bookings"))
        for batch_df in reversed(
            split_at_midpoint(ws.extract("booking_changes"), "change_id")
        ):
            history.apply(batch_df)
        return history.read()


# Excludes the surrogate keys, whose numbering is arbitrary.
FACTS_WITH_DIMENSIONS_SQL = f"SELECT {BOOKING_COLUMNS_SQL}, area_name FROM bookings LEFT JOIN places USING (place)"


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hotel and guest dimensions and a booking fact table, then load newer bookings incrementally.

    Surrogate keys are stable, so reports can rely on them. Returns each fact with its dimension attributes.
    """
    with Workspace(spark, data_dir) as ws:
        star_schema = StarSchema(spark, ws.path("reporting"))
        for batch_df in split_historical_and_new(ws.extract("bookings")):
            star_schema.extend(batch_df, ws.extract("places"))
        return star_schema.read()


# Excludes each row's file number, which depends on sampling.
CLUSTERED_BOOKINGS_SQL = f"SELECT {BOOKING_COLUMNS_SQL} FROM bookings"


def cluster_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the bookings clustered by guest and hotel, so lookups on either can skip most files.

    Per-file size and min/max statistics are stored alongside it. Returns the clustered rows with their
    file numbers.
    """
    with Workspace(spark, data_dir) as ws:
        source = ws.holding_bookings(ws.folder("bookings", None))
        clustered = ws.folder("clustered", None)
        write_clustered(source, clustered, "user_code", "hotel_name")
        ws.folder("file_ranges", None).append(
            file_ranges(clustered, "user_code", "hotel_name")
        )
        return clustered.read().select(FILE_NO, *BOOKING_COLUMNS)
