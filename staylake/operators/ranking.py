"""Row numbering for groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def with_row_number(
    df: DataFrame,
    group_col: str,
    bucket_cols: Sequence[str],
    order_col: str,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number per group, ascending by ``bucket_cols`` and then ``order_col``.

    Each bucket is sorted independently, and its row numbers are offset by the total size of the
    preceding buckets. ``group_col`` and ``bucket_cols`` must not contain nulls.
    """
    bucket_key = [group_col, *bucket_cols]
    running_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(*bucket_cols)
    )
    offsets_df = (
        df.groupBy(bucket_key)
        .count()
        .select(*bucket_key, (running_count - col("count")).alias("_offset"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(bucket_key).orderBy(order_col)
    )
    numbered_df = df.withColumn(output_col, bucket_row_number).join(
        offsets_df, bucket_key
    )
    return numbered_df.withColumn(output_col, col("_offset") + col(output_col)).drop(
        "_offset"
    )
