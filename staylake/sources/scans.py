"""Helpers for reading stored data and querying it with SQL."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from staylake import files

# Schema of Spark's "binaryFile" source. Files are only opened if the content column is selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_storage_table(
    spark: SparkSession, root: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table under a storage root, using the schema of its files.

    ``root`` is any location for which the cluster has a connector, such as a bucket or container.
    """
    return spark.read.format(file_format).load(files.join(root, table))


def get_extract_entry_name(table: str) -> str:
    """Return the file or directory name of a table within an extract."""
    return f"{table}.parquet"


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from an extract, a directory containing a ``<table>.parquet`` for each table."""
    return read_storage_table(spark, data_dir, get_extract_entry_name(table))


def has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` has any rows. Unlike ``isEmpty``, this does not launch a task for every file."""
    return bool(df.select(lit(True)).take(1))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of numeric and string metadata without using a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def run_sql_over_view(df: DataFrame, view_name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql``. A streaming input produces a streaming result."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(sql)
