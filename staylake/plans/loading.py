"""Plans that load CSV deliveries and exports into the bookings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from staylake.jobs import loading
from staylake.operators.bookings import parse_bookings, filter_not_null
from staylake.operators.comparison import compare_days
from staylake.plans.shared_sql import (
    BOOKING_COLUMNS_SQL,
    DELIVERED_BOOKINGS_QUERY,
    EXPORTED_BOOKINGS_QUERY,
    NAME_WITHIN_LIMIT_SQL,
    RAW_COLUMNS_SQL,
    PARSE_EXPRS,
    delivered_fields_sql,
    matching_names_sql,
    parse_bookings_sql,
)
from staylake.plans.workspace import Workspace, split_at_midpoint
from staylake.schemas import BOOKING_COLUMNS, CSV_HEADER, RAW_COLUMNS
from staylake.sources.csv_files import csv_scan, write_csv
from staylake.sources.csv_lines import restore_files, parse_restored_file_id
from staylake.sources.scans import read_extract
from staylake.streaming import finish
from staylake.streaming.ingest import LandingFolder, start_csv_ingest

RAW_DELIVERIES_SQL = (
    f"SELECT file_id, {RAW_COLUMNS_SQL} FROM ({delivered_fields_sql(CSV_HEADER)})"
)


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files as string columns, mapping columns by each file's header.

    Column order varies by sender, and schema inference would drop leading zeros. Returns one row per
    data line, with its ``file_id``; empty and missing fields are null.
    """
    with Workspace(spark, data_dir) as workspace:
        delivery_dir = workspace.path("delivered")
        dialect = restore_files(workspace.extract("booking_lines"), delivery_dir)
        raw_df = csv_scan(spark, delivery_dir, dialect=dialect)
        return raw_df.select(
            parse_restored_file_id("source_file").alias("file_id"), *RAW_COLUMNS
        )


TYPED_EXPORT_SQL = EXPORTED_BOOKINGS_QUERY


def type_raw_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a raw export into the booking schema without writing anything.

    Use this as a dry run before a load. Returns one booking per export row, with null for each value
    that fails to parse.
    """
    return parse_bookings(read_extract(spark, data_dir, "bookings_raw"))


BOOKINGS_AND_DELIVERIES_SQL = (
    f"SELECT {BOOKING_COLUMNS_SQL} FROM bookings UNION ALL {DELIVERED_BOOKINGS_QUERY}"
)


def load_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV files and append them to the bookings table.

    This is the standard load. It keeps rows with invalid values and is not idempotent: loading a file
    twice duplicates its rows. Returns the table, with both existing and delivered bookings.
    """
    with Workspace(spark, data_dir) as workspace:
        delivery_dir = workspace.path("delivered")
        table = workspace.holding_bookings(workspace.table("bookings"))
        dialect = restore_files(workspace.extract("booking_lines"), delivery_dir)
        loading.append_csv(delivery_dir, table, dialect)
        return workspace.result(table)


def load_csv_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the managed bookings table with a full CSV export.

    This is a full refresh from the source system, so day partitions missing from the export are also
    removed. Returns the table, with one booking per export row.
    """
    with Workspace(spark, data_dir) as workspace:
        export_dir = workspace.path("export")
        table = workspace.holding_bookings(workspace.table("bookings"))
        dialect = write_csv(workspace.extract("bookings_raw"), export_dir)
        loading.overwrite_from_csv(export_dir, table, dialect)
        return workspace.result(table)


def load_csv_external_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a full CSV export into a folder and publish it for other query engines.

    The folder is registered as an external table with a file manifest that later writes keep up to
    date. Returns the bookings as read through the catalog.
    """
    with Workspace(spark, data_dir) as workspace:
        export_dir = workspace.path("export")
        table = workspace.table("bookings")
        dialect = write_csv(workspace.extract("bookings_raw"), export_dir)
        loading.publish_external(
            export_dir, workspace.folder("published"), table, dialect
        )
        return workspace.result(table)


RELOADED_DAYS_SQL = f"""
WITH delivered AS ({DELIVERED_BOOKINGS_QUERY})
SELECT {BOOKING_COLUMNS_SQL} FROM bookings b
WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.day_key IS NOT DISTINCT FROM b.day_key)
UNION ALL SELECT * FROM delivered
"""


def overwrite_delivered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the day partitions present in the deliveries.

    This lets a sender restate a few days without the cost of a full load; files in other partitions
    are untouched. Returns all bookings in the table.
    """
    with Workspace(spark, data_dir) as workspace:
        delivery_dir = workspace.path("delivered")
        table = workspace.holding_bookings(workspace.folder("bookings"))
        dialect = restore_files(workspace.extract("booking_lines"), delivery_dir)
        loading.reload_delivered_days(delivery_dir, table, dialect)
        return table.read()


_PARSE_FAILURE_CONDITIONS = {
    name: f"({expr}) IS NULL" for name, expr in PARSE_EXPRS.items()
}
_PARSE_FAILURE_CONDITIONS["hotel_name"] += f" OR NOT {NAME_WITHIN_LIMIT_SQL}"
QUARANTINED_ROWS_SQL = f"""
SELECT *, {matching_names_sql(_PARSE_FAILURE_CONDITIONS)} AS failed_columns FROM bookings_raw WHERE failed_columns <> ''
"""


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export's valid rows and quarantine the rest.

    Use this when a silent null would be worse than a missing booking. Returns the quarantine table:
    each rejected row in its raw form, with the names of its ``failed_columns``.
    """
    with Workspace(spark, data_dir) as workspace:
        quarantine = workspace.folder("quarantine", partition_column=None)
        loading.load_readable(
            workspace.extract("bookings_raw"), workspace.table("bookings"), quarantine
        )
        return quarantine.read()


def _repair_amount_sql(column: str) -> str:
    number_expr = rf"regexp_replace({column}, '^ *R\$', '')"
    decimal_comma_pattern = r" *[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{1,2} *"
    normalized_expr = f"replace(replace({number_expr}, '.', ''), ',', '.')"
    return f"CASE WHEN regexp_full_match({number_expr}, '{decimal_comma_pattern}') THEN {normalized_expr} ELSE {number_expr} END"


def _repair_integer_sql(column: str) -> str:
    return f"translate({column}, '０１２３４５６７８９', '0123456789')"


_REPAIR_EXPRS = {
    "travel_code": _repair_integer_sql("travel_code"),
    "user_code": _repair_integer_sql("user_code"),
    "staying_days": _repair_integer_sql("staying_days"),
    "price": _repair_amount_sql("price"),
    "total": _repair_amount_sql("total"),
    "booking_date": r"""trim(booking_date, ' ')
        .regexp_replace('[ T][0-9]?[0-9](:[0-9]{2}){1,2}$', '')
        .regexp_replace('^([0-9]{4})-([0-9]{2})-([0-9]{2})$', '\2/\3/\1')
        .regexp_replace('\b([0-9]/)', '0\1', 'g')""",
}
_REPAIRED_EXPORT_SQL = f"""(
    SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in _REPAIR_EXPRS.items())}),
           {matching_names_sql({name: f"{expr} <> {name}" for name, expr in _REPAIR_EXPRS.items()})} AS repaired_columns
    FROM bookings_raw)
"""
REPAIRED_BOOKINGS_SQL = f"""
SELECT {BOOKING_COLUMNS_SQL}, repaired_columns FROM ({parse_bookings_sql(_REPAIRED_EXPORT_SQL, "repaired_columns")})
WHERE COLUMNS(*) IS NOT NULL AND {NAME_WITHIN_LIMIT_SQL} AND repaired_columns <> ''
"""


def load_with_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, normalizing values that use an alternative format.

    A decimal comma or an ISO date would otherwise cause a valid booking to be quarantined. Returns
    the repaired bookings as stored, each with its ``repaired_columns``.
    """
    with Workspace(spark, data_dir) as workspace:
        table = workspace.folder("bookings")
        quarantine = workspace.folder("quarantine", partition_column=None)
        loading.load_readable(
            workspace.extract("bookings_raw"), table, quarantine, repair=True
        )
        return filter_not_null(table.read(), "repaired_columns").select(
            *BOOKING_COLUMNS, "repaired_columns"
        )


DELIVERY_LEDGER_SQL = """
WITH files AS (
    SELECT file_id, list(line_text ORDER BY line_no) AS content,
           count(*) FILTER (line_no <> 1 AND trim(line_text, ' ') <> '') AS data_lines
    FROM booking_lines GROUP BY file_id)
SELECT file_id, nullif(min(file_id) OVER (PARTITION BY content), file_id) AS duplicate_of,
       CASE WHEN duplicate_of IS NULL THEN data_lines ELSE 0 END AS loaded_rows
FROM files
"""


def load_deliveries_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries, deduplicating files by content.

    A ledger of processed files makes the load idempotent, even after a failure. Returns the ledger:
    one row per file, with the earlier file it duplicates or the number of rows loaded from it.
    """
    with Workspace(spark, data_dir) as workspace:
        ledger = workspace.folder("ledger", partition_column=None)
        loading.load_once(
            workspace.extract("booking_lines"), workspace.table("bookings"), ledger
        )
        return ledger.read().select("file_id", "duplicate_of", "loaded_rows")


NEW_BOOKINGS_SQL = f"""
SELECT {BOOKING_COLUMNS_SQL}
FROM ({parse_bookings_sql(f"({delivered_fields_sql(CSV_HEADER)})", "file_id", "line_no")})
ANTI JOIN bookings USING (travel_code)
WHERE travel_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY travel_code ORDER BY file_id, line_no) = 1
"""


def append_new_bookings_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the delivered bookings whose travel code is not already in the table.

    Use this for deliveries that overlap earlier ones. Rows are deduplicated by travel code, keeping
    the first, and rows without a valid code are skipped. Returns the inserted bookings.
    """
    with Workspace(spark, data_dir) as workspace:
        table = workspace.holding_bookings(workspace.table("bookings"))
        return loading.append_new_codes(workspace.extract("booking_lines"), table)


ROWS_PER_CHANNEL_SQL = f"""
SELECT channel, count(*) AS row_count
FROM (SELECT channel FROM ({delivered_fields_sql({"channel": "channel"})})
      UNION ALL SELECT NULL FROM bookings)
GROUP BY channel
"""


def append_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deliveries that have a new ``channel`` column, evolving the table schema.

    Existing files are not rewritten; their rows are null in the new column. Returns the table's row
    count per channel.
    """
    with Workspace(spark, data_dir) as workspace:
        delivery_dir = workspace.path("delivered")
        table = workspace.holding_bookings(workspace.table("bookings"))
        dialect = restore_files(workspace.extract("booking_lines"), delivery_dir)
        loading.append_csv(delivery_dir, table, dialect, new_columns=["channel"])
        return (
            workspace.result(table)
            .groupBy("channel")
            .agg(count("*").alias("row_count"))
        )


TYPED_DELIVERIES_SQL = DELIVERED_BOOKINGS_QUERY


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files from a landing folder, ingesting each exactly once.

    This removes the need to trigger loads manually. Here the files arrive in two batches, the second
    while the stream is stopped. Returns the table.
    """
    with Workspace(spark, data_dir) as workspace:
        landing = LandingFolder(spark, workspace.path("landing"))
        table = workspace.table("bookings")
        for batch_df in split_at_midpoint(
            workspace.extract("booking_lines"), "file_id"
        ):
            dialect = restore_files(batch_df, landing.location)
            finish(
                start_csv_ingest(
                    workspace.subscribe(landing, "bookings"), table, dialect
                )
            )
        return workspace.result(table).select(BOOKING_COLUMNS)


def _format_amount_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column}::DOUBLE::DECIMAL(38, 2)::VARCHAR END"


CSV_EXPORT_SQL = f"""
SELECT travel_code::VARCHAR AS travel_code, user_code::VARCHAR AS user_code,
       nullif(hotel_name, '') AS hotel_name, nullif(place, '') AS place,
       staying_days::VARCHAR AS staying_days,
       {_format_amount_sql("price")} AS price, {_format_amount_sql("total")} AS total,
       strftime(booking_date, '%m/%d/%Y') AS booking_date
FROM bookings
"""


def export_bookings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bookings as CSV files in the format that the loaders expect.

    Use this for downstream systems that only support CSV. Amounts are rounded to two decimal places.
    Returns the exported fields as strings.
    """
    with Workspace(spark, data_dir) as workspace:
        export_dir = workspace.path("export")
        dialect = loading.export_csv(workspace.extract("bookings"), export_dir)
        return csv_scan(spark, export_dir, dialect=dialect).select(RAW_COLUMNS)


def _values_differ_sql(expr: str) -> str:
    return f"list_sort(list({expr}) FILTER (own)) IS DISTINCT FROM list_sort(list({expr}) FILTER (NOT own))"


ROUND_TRIP_DIFFERENCES_SQL = f"""
SELECT day_key, count(*) FILTER (own) AS source_rows, count(*) FILTER (NOT own) AS copy_rows,
       NOT ({_values_differ_sql(f"({RAW_COLUMNS_SQL})")}) AS identical,
       {matching_names_sql({name: _values_differ_sql(name) for name in RAW_COLUMNS})} AS differing_columns
FROM (SELECT {BOOKING_COLUMNS_SQL}, true AS own FROM bookings
      UNION ALL SELECT *, false FROM ({parse_bookings_sql(f"({CSV_EXPORT_SQL})")}))
GROUP BY day_key
"""


def export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the bookings table survives a CSV round trip, to validate the export as a backup.

    The export does not distinguish an empty name from null and rounds amounts to cents. Returns one
    row per day: both row counts, whether the rows are ``identical``, and the ``differing_columns``.
    """
    with Workspace(spark, data_dir) as workspace:
        bookings_df = workspace.extract("bookings")
        export_dir = workspace.path("export")
        dialect = loading.export_csv(bookings_df, export_dir)
        return compare_days(
            bookings_df, loading.read_bookings(spark, export_dir, dialect)
        )
