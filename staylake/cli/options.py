"""Shared CLI option groups and helpers for resolving their values."""

import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staylake.serving.database import Database
from staylake.serving.snapshot_database import SERVING_SCHEMA, SnapshotDatabase
from staylake.serving.snapshot_table import SnapshotTable
from staylake.streaming.subscription import Source, Subscription
from staylake.tables import CatalogTable, FolderTable, Table
from staylake.tables.partitions import PARQUET

# JDBC property -> environment variable. Using the environment keeps credentials out of process listings.
CREDENTIAL_ENV_VARS = {"user": "STAYLAKE_DB_USER", "password": "STAYLAKE_DB_PASSWORD"}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location, trigger interval and batch size for a streaming query."""

    checkpoint: str
    every_ms: int | None = None
    files_per_batch: int | None = None

    def follow(self, source: Source) -> Subscription:
        return Subscription(
            source, self.checkpoint, self.every_ms, self.files_per_batch
        )


@dataclass(frozen=True)
class ReportOptions:
    """Input table and optional output path for a report."""

    table: str
    output: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return resolve_table(spark, self.table).read()

    def emit(self, df: DataFrame) -> None:
        emit(df, self.output)


@dataclass(frozen=True)
class ServingOptions:
    """Connection settings for the serving database."""

    jdbc_url: str
    schema: str = SERVING_SCHEMA
    connections: int = 8

    def database(self, spark: SparkSession) -> Database:
        credentials = {
            key: os.environ[env_var]
            for key, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return Database(spark, self.jdbc_url, credentials, self.connections)

    def snapshots(
        self, spark: SparkSession, rejects: str, retention_hours: int
    ) -> SnapshotDatabase:
        rejects_table = SnapshotTable(spark, rejects, retention_hours)
        return SnapshotDatabase(
            self.database(spark),
            rejects_table,
            self.schema,
            retention_hours=retention_hours,
        )


def resolve_table(
    spark: SparkSession,
    address: str,
    partition_column: str | None = "day_key",
    database_location: str | None = None,
) -> Table:
    """Return a path-based table if ``address`` contains a slash, otherwise a catalog table.

    For formats other than Parquet, prefix the address with the format, as in ``orc@/lake/bookings``.
    """
    file_format, location = _split_format(address)
    if "/" in location:
        return FolderTable(spark, location, partition_column, file_format)
    return resolve_catalog_table(spark, address, partition_column, database_location)


def resolve_catalog_table(
    spark: SparkSession,
    name: str,
    partition_column: str | None = "day_key",
    database_location: str | None = None,
) -> CatalogTable:
    """Return the named catalog table, for jobs that do not support path-based tables."""
    if "/" in name:
        raise ValueError(f"this job needs a catalog table, not the location {name}")
    file_format, name = _split_format(name)
    return CatalogTable(spark, name, partition_column, database_location, file_format)


def _split_format(address: str) -> tuple[str, str]:
    format_match = re.fullmatch(r"([a-z]+)@(.+)", address)
    return format_match.groups() if format_match else (PARQUET, address)


def with_detected_partitioning[T: Table](table: T) -> T:
    """Detect and set an existing table's partition column (e.g. day, month or area), and return the table."""
    table.partition_column = table.stored_partition_column()
    if table.partition_column is None:
        raise ValueError(f"{table.address} is not partitioned by one column")
    return table


def emit(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=40)
