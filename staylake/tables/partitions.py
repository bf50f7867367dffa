"""Helpers for partition values, their SQL representation and their folders.

Collections of partition values scale with the number of partitions, not the number of rows.
"""

import json
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, collect_set, expr, flatten, to_json
from pyspark.sql.types import StructType

from staylake import files
from staylake.sources.scans import create_local_df

PartitionValue = int | str | None

PARQUET = "parquet"

# The folder name Spark uses for rows with a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# AQE coalesces small shuffle partitions and splits large ones. With many more shuffle partitions
# than days, a small day rarely shares one with a very large day, which would split it into many
# small files. Above this threshold, Spark tracks only the average size and misses a skewed day.
_HIGHLY_COMPRESS_THRESHOLD_CONF = "spark.shuffle.minNumPartitionsToHighlyCompress"
_DEFAULT_HIGHLY_COMPRESS_THRESHOLD = "2000"


def to_sql_literal(value: PartitionValue) -> str:
    """Format a partition value or location as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """Quote a simple or dot-qualified identifier for Spark SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def build_partition_filter(
    column: str, partition_values: Iterable[PartitionValue]
) -> Column:
    """Build a filter on the given values, including null, that supports partition pruning."""
    partition_values = set(partition_values)
    in_list = ", ".join(
        to_sql_literal(value) for value in sorted(partition_values - {None})
    )
    predicates = [f"{sql_name(column)} IN ({in_list})"] if in_list else []
    if None in partition_values:
        predicates.append(f"{sql_name(column)} IS NULL")
    return expr(" OR ".join(predicates) or "false")


def rebalance_by_partition(df: DataFrame, column: str) -> DataFrame:
    """Rebalance ``df`` so that each partition is written by as few tasks as its size allows.

    A skewed partition gets one task per ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` of data.
    """
    num_partitions = int(
        df.sparkSession.conf.get(
            _HIGHLY_COMPRESS_THRESHOLD_CONF, _DEFAULT_HIGHLY_COMPRESS_THRESHOLD
        )
    )
    return df.hint("rebalance", num_partitions, column)


def collect_key_set(column: str) -> Column:
    """Aggregate a column's distinct values into a JSON array for :func:`parse_key_set`."""
    return to_json(flatten(collect_set(array(column))))


def parse_key_set(gathered: str) -> set[PartitionValue]:
    """Parse the output of :func:`collect_key_set` into a set of values, including null."""
    return set(json.loads(gathered))


def get_partition_values(df: DataFrame, column: str) -> set[PartitionValue]:
    """Return the distinct partition values in ``df``."""
    return {row[0] for row in df.select(column).distinct().collect()}


def read_folders(
    spark: SparkSession,
    root: str,
    file_format: str,
    schema: StructType,
    column: str,
    partition_values: Iterable[PartitionValue] | None = None,
) -> DataFrame:
    """Read the ``column=<value>`` partition folders under ``root``.

    If ``partition_values`` is given, only files in the matching folders are listed and read.
    """
    schema = StructType(
        [*(field for field in schema if field.name != column), schema[column]]
    )
    folders = files.list_matches(spark, root, f"{column}=*")
    if partition_values is not None:
        requested_values = {
            NULL_PARTITION if value is None else str(value)
            for value in partition_values
        }
        folders = [
            folder
            for folder in folders
            if unquote(folder.rpartition("=")[2]) in requested_values
        ]
    if not folders:
        return create_local_df(spark, [], schema.toNullable().toDDL())
    return spark.read.load(
        list(map(files.literal, folders)), file_format, schema, basePath=root
    )
