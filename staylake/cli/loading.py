"""Commands for loading, validating and exporting booking data."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from staylake.cli.options import resolve_table, emit, resolve_catalog_table
from staylake.jobs import loading
from staylake.jobs.loading import announce_load, show_first_rows
from staylake.operators.deliveries import check_delivery_structure
from staylake.operators.quality import profile_columns
from staylake.sources.csv_files import CsvDialect, csv_scan
from staylake.sources.csv_lines import read_lines
from staylake.sources.scans import read_storage_table
from staylake.tables import FolderTable


def load_append(
    spark: SparkSession,
    csv: str,
    table: str,
    dialect: CsvDialect,
    database_location: str | None = None,
    new_columns: Sequence[str] = (),
    load_no: int | None = None,
) -> None:
    """Append CSV files to the booking table."""
    target = resolve_table(spark, table, database_location=database_location)
    announce_load(
        loading.append_csv(
            csv, target, dialect, new_columns, load_no, show_first_rows
        ).rows,
        table,
    )


def load_overwrite(
    spark: SparkSession,
    csv: str,
    table: str,
    dialect: CsvDialect,
    database_location: str | None = None,
    delivered_days_only: bool = False,
    load_no: int | None = None,
) -> None:
    """Overwrite the booking table from a CSV export, either fully or only the day partitions in the input."""
    target = resolve_table(spark, table, database_location=database_location)
    if delivered_days_only:
        write_result = loading.reload_delivered_days(
            csv, target, dialect, show_first_rows, load_no
        )
    elif load_no is None:
        write_result = loading.overwrite_from_csv(csv, target, dialect, show_first_rows)
    else:
        raise ValueError("--load-no goes with --delivered-days-only")
    announce_load(write_result.rows, table)


def load_publish(
    spark: SparkSession,
    csv: str,
    folder: str,
    table: str,
    dialect: CsvDialect,
    database_location: str | None = None,
) -> None:
    """Load a CSV export into a directory and publish it as an external table with a manifest."""
    external_table = resolve_catalog_table(
        spark, table, database_location=database_location
    )
    write_result = loading.publish_external(
        csv, FolderTable(spark, folder), external_table, dialect, show_first_rows
    )
    announce_load(write_result.rows, table)


def load_stored(
    spark: SparkSession,
    root: str,
    name: str,
    table: str,
    file_format: str = "parquet",
    rename: Sequence[str] = (),
) -> None:
    """Overwrite the booking table from a table in any file format, renaming columns given as OLD=NEW."""
    column_mapping = dict(pair.split("=") for pair in rename)
    write_result = loading.adopt(
        read_storage_table(spark, root, name, file_format),
        resolve_table(spark, table),
        column_mapping,
    )
    announce_load(write_result.rows, table)


def load_readable(
    spark: SparkSession,
    csv: str,
    table: str,
    quarantine: str,
    dialect: CsvDialect,
    repair: bool = False,
    load_no: int | None = None,
) -> None:
    """Append bookings that parse cleanly and quarantine the rest with their rejection reasons."""
    raw_df = csv_scan(spark, csv, dialect=dialect)
    tables = resolve_table(spark, table), resolve_table(spark, quarantine, None)
    announce_load(
        loading.load_readable(raw_df, *tables, repair, show_first_rows, load_no).rows,
        table,
    )


def load_once(
    spark: SparkSession, csv: str, table: str, ledger: str, load_no: int | None = None
) -> None:
    """Append files idempotently, skipping any whose name or content is already recorded in the ledger."""
    tables = resolve_table(spark, table), resolve_table(spark, ledger, None)
    announce_load(
        loading.load_once(read_lines(spark, csv), *tables, show_first_rows, load_no),
        table,
    )


def load_new_codes(
    spark: SparkSession, csv: str, table: str, load_no: int | None = None
) -> None:
    """Append only bookings whose travel code is not already in the table."""
    appended_df = loading.append_new_codes(
        read_lines(spark, csv), resolve_table(spark, table), load_no
    )
    show_first_rows(appended_df)
    announce_load(appended_df.count(), table)


def check_deliveries(spark: SparkSession, csv: str, output: str | None = None) -> None:
    """Report each CSV file's header and the malformed lines that do not match it."""
    emit(check_delivery_structure(read_lines(spark, csv)), output)


def check_values(
    spark: SparkSession, csv: str, dialect: CsvDialect, output: str | None = None
) -> None:
    """Report how many values in each column would be parsed as null on load."""
    emit(profile_columns(csv_scan(spark, csv, dialect=dialect)), output)


def export(spark: SparkSession, table: str, folder: str) -> None:
    """Export the booking table to a new directory as CSV files."""
    loading.export_csv(resolve_table(spark, table).read(), folder)
