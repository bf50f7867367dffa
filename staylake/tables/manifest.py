"""Symlink manifests that list a table's data files for engines that read it without the catalog.

Uses the layout supported by Presto, Trino and Hive: text files with one absolute path per line,
in ``_symlink_format_manifest/<partition>/``.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    substring_index,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from staylake import files
from staylake.functions.text import decode_path
from staylake.operators.joins import lookup_join
from staylake.scratch import materialize
from staylake.session import parallelism
from staylake.sources.scans import BINARY_FILE_SCHEMA
from staylake.tables.partitions import PARQUET, PartitionValue, read_folders

if TYPE_CHECKING:
    from staylake.tables.base import Table


def get_manifest_folder(table: Table) -> str:
    """Return the manifest folder, which external engines should use as the table location."""
    return files.join(table.location, "_symlink_format_manifest")


def has_manifest(table: Table) -> bool:
    """Return whether a manifest exists, even if it is stale."""
    return files.exists(table.spark, get_manifest_folder(table))


def list_data_files(
    table: Table, partition_values: Iterable[PartitionValue] | None = None
) -> DataFrame:
    """Return the partition, ``path`` and size in ``bytes`` of each data file without opening it."""
    if table.file_format != PARQUET:
        raise ValueError(
            f"{table.address} is stored as {table.file_format}; this job needs Parquet"
        )
    files_df = _read_partition_folders(
        table, table.location, "binaryFile", BINARY_FILE_SCHEMA, partition_values
    )
    return files_df.select(table.partition_column, "path", col("length").alias("bytes"))


def write_manifest(
    table: Table, partition_values: Iterable[PartitionValue] | None = None
) -> None:
    """Overwrite the manifest with the current data files, for all partitions or only the given ones."""
    partition_column = table.partition_column
    manifest_df = list_data_files(table, partition_values).select(
        partition_column, "path"
    )
    (
        manifest_df.repartition(parallelism(table.spark), partition_column)
        .write.mode("overwrite")
        .option(
            "partitionOverwriteMode",
            "static" if partition_values is None else "dynamic",
        )
        .partitionBy(partition_column)
        .text(get_manifest_folder(table))
    )


def read_manifest(table: Table) -> DataFrame:
    """Return the partition and ``path`` of each file listed in the manifest."""
    manifest_df = _read_partition_folders(
        table, get_manifest_folder(table), "text", "path string"
    )
    return manifest_df.select(table.partition_column, "path")


def check_manifest(table: Table) -> DataFrame:
    """Return file counts, sizes and manifest discrepancies per partition, without reading any data.

    External engines silently miss the rows in ``unlisted_files`` and fail on ``vanished_files``.
    """
    partition_column = table.partition_column
    manifest_df = read_manifest(table).withColumn("listed", lit(True))
    return (
        list_data_files(table)
        .unionByName(manifest_df, allowMissingColumns=True)
        .groupBy(partition_column, "path")
        .agg(F.max("bytes").alias("bytes"), F.max("listed").alias("listed"))
        .groupBy(partition_column)
        .agg(
            count("bytes").alias("files"),
            zeroifnull(F.sum("bytes")).alias("bytes"),
            count_if(isnull("listed")).alias("unlisted_files"),
            count_if(isnull("bytes")).alias("vanished_files"),
        )
        .withColumn("up_to_date", col("unlisted_files") + col("vanished_files") == 0)
    )


def read_through_manifest(table: Table) -> DataFrame:
    """Return only the rows in files listed in the manifest, as an external engine would see them.

    An external engine would fail on a listed file that no longer exists; only
    :func:`check_manifest` reports those.
    """
    partition_column = table.partition_column
    manifest_df = read_manifest(table).select(
        xxhash64(partition_column, substring_index("path", "/", -1)).alias("_file")
    )
    df = table.read().withColumn(
        "_file", xxhash64(partition_column, decode_path(col("_metadata.file_name")))
    )
    return lookup_join(df, materialize(manifest_df), ["_file"], "left_semi").drop(
        "_file"
    )


def _read_partition_folders(
    table: Table,
    root: str,
    file_format: str,
    schema_ddl: str,
    partition_values: Iterable[PartitionValue] | None = None,
) -> DataFrame:
    partition_field = table.schema()[table.partition_column]
    schema = StructType.fromDDL(schema_ddl).add(partition_field)
    return read_folders(
        table.spark, root, file_format, schema, partition_field.name, partition_values
    )
