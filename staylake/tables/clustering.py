"""Two-column clustering that enables file skipping for lookups on either column.

Rows are range-bucketed by the first column, and each bucket is split into files by the second, as in
sort-tile-recursive packing. A lookup on either column then reads about sqrt(n) of the n files.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_set,
    count,
    lit,
    spark_partition_id,
    struct,
)

from staylake.tables.base import Table, WriteResult

FILE_NO = "file_no"
CLUSTERED_FILES = 64

# Sampling only determines the bucket boundaries; every row is copied.
_SAMPLE_ROWS_PER_RANGE = 500
# Use an uncommon seed, since a random column generated with the same seed would bias the sample.
_SAMPLE_SEED = 982_451_653


def write_clustered(
    source: Table,
    target: Table,
    first_col: str,
    second_col: str,
    file_count: int = CLUSTERED_FILES,
) -> WriteResult:
    """Copy ``source``, in one shuffle, into at most ``file_count`` files of a new, unpartitioned table.

    Each row gets the ``file_no`` of its file. A skewed value in one column is split by the other;
    only rows that match on both columns are guaranteed to share a file.
    """
    if file_count < 1:
        raise ValueError("a clustered copy needs at least one file")
    if target.exists() or target.partition_column:
        raise ValueError(f"{target.address} has to be a new table without partitions")
    df = source.read()
    bucket = _assign_range_bucket(
        df.select(first_col, second_col), source.size(), math.isqrt(file_count)
    )
    clustered_df = df.repartitionByRange(
        file_count, bucket, second_col, first_col
    ).sortWithinPartitions(second_col, first_col)
    return target.append(clustered_df.withColumn(FILE_NO, spark_partition_id()))


def file_ranges(table: Table, *columns: str) -> DataFrame:
    """Return per-file statistics for a clustered table: ``row_count`` and the min and max of each column."""
    min_max_aggs = [
        agg_fn(name).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    # Using collect_set for the single file number lets Spark use hash-based aggregation. With plain
    # aggregates alone, min/max on a string column would sort all rows, each with its file path.
    file_no = array_min(collect_set(FILE_NO)).alias(FILE_NO)
    by_file = table.read().groupBy(col("_metadata.file_path").alias("path"))
    stats_df = by_file.agg(file_no, count("*").alias("row_count"), *min_max_aggs)
    return stats_df.select(FILE_NO, *stats_df.drop(FILE_NO).columns).orderBy(FILE_NO)


def _assign_range_bucket(
    keys_df: DataFrame, row_count: int, num_buckets: int
) -> Column:
    """Return each row's index among roughly equal-sized range buckets over the columns of ``keys_df``."""
    fraction = min(1.0, num_buckets * _SAMPLE_ROWS_PER_RANGE / max(row_count, 1))
    sample = keys_df.sample(fraction, _SAMPLE_SEED).orderBy(keys_df.columns).collect()
    boundaries = (
        [sample[i * len(sample) // num_buckets] for i in range(1, num_buckets)]
        if sample
        else []
    )

    def exceeds_boundary(boundary: tuple) -> Column:
        values = (
            lit(value).cast(field.dataType).alias(field.name)
            for value, field in zip(boundary, keys_df.schema)
        )
        return (struct(keys_df.columns) > struct(*values)).cast("int")

    return aggregate(
        array(lit(0), *map(exceeds_boundary, boundaries)),
        lit(0),
        lambda acc, x: acc + x,
    )
